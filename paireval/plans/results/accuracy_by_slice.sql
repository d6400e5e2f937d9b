WITH slices AS (
    SELECT
        split, pair_id, 'length' AS dimension,
        CASE
            WHEN n_premise + n_hypothesis > 128 THEN 'truncated'
            WHEN n_premise + n_hypothesis > 64 THEN '65-128'
            WHEN n_premise + n_hypothesis > 32 THEN '33-64'
            ELSE '0-32'
        END AS slice_name
    FROM examples
    UNION ALL
    SELECT
        split, pair_id, 'script',
        if(premise_ratio > 0.9::DOUBLE AND hypothesis_ratio > 0.9::DOUBLE, 'pure', 'mixed')
    FROM examples
    UNION ALL
    SELECT 'native_test', pair_id, 'genre', coalesce(nullif(lower(bare), ''), 'unknown')
    FROM (
        SELECT pair_id, regexp_replace(genre, (SELECT padding FROM patterns), '', 'g') AS bare
        FROM native_pairs
    )
)
SELECT
    run_id, step, split, dimension, slice_name, count(*) AS n,
    count(*) FILTER (correct) AS n_correct, 100 * n_correct / n AS accuracy
FROM scored JOIN slices USING (split, pair_id)
GROUP BY run_id, step, split, dimension, slice_name
