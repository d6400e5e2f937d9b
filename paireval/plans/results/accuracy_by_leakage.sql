WITH exposures AS (
    SELECT
        split, pair_id,
        CASE
            WHEN bool_or(split = 'train') OVER (PARTITION BY corpus, premise, hypothesis)
                THEN 'pair'
            WHEN bool_or(split = 'train') OVER (PARTITION BY corpus, premise) THEN 'premise'
            ELSE 'none'
        END AS exposure
    FROM examples
)
SELECT
    run_id, step, split, exposure, count(*) AS n, count(*) FILTER (correct) AS n_correct,
    100 * n_correct / n AS accuracy
FROM scored JOIN exposures USING (split, pair_id)
GROUP BY run_id, step, split, exposure
