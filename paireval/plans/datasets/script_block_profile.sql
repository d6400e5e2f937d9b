WITH blocks AS (
    SELECT corpus, split, (unicode(letter) // 128 * 128)::INT AS block_start, count(*) AS n_letters
    FROM (
        SELECT corpus, split, unnest(premise_letters || hypothesis_letters) AS letter FROM examples
    )
    GROUP BY ALL
)
SELECT
    *,
    n_letters / sum(n_letters) OVER (PARTITION BY corpus, split) AS share,
    rank() OVER (PARTITION BY corpus, split ORDER BY n_letters DESC, block_start) = 1 AS dominant
FROM blocks
