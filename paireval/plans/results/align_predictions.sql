WITH expected AS (
    SELECT run_id, step, split, pair_id
    FROM (SELECT DISTINCT run_id, step, split FROM model_logits)
    JOIN training_runs USING (run_id)
    JOIN raw_examples USING (corpus, split)
)
SELECT
    run_id, step, split, count(e.pair_id) AS n_expected, count(a.pair_id) AS n_predicted,
    count(*) FILTER (a.pair_id IS NULL) AS n_missing,
    count(*) FILTER (e.pair_id IS NULL) AS n_unexpected,
    count(*) FILTER (e.pair_id = a.pair_id AND predicted IS NULL) AS n_unusable,
    bool_and(e.pair_id IS NOT NULL AND predicted IS NOT NULL) AS aligned
FROM expected e FULL JOIN latest_attempts a USING (run_id, step, split, pair_id)
GROUP BY ALL
