WITH
last_entries AS (
    SELECT run_id, step, epoch
    FROM trainer_log
    WHERE isfinite(epoch) AND epoch > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY entry_id DESC) = 1
),
sizes AS (
    SELECT corpus, count(*) AS n_train FROM benchmark_pairs WHERE split = 'train' GROUP BY corpus
)
SELECT
    run_id, corpus, n_train, epoch AS epochs_run,
    step::BIGINT * batch_size / epoch AS rows_per_epoch,
    CASE
        WHEN rows_per_epoch IS NULL OR n_train IS NULL THEN 'unknown'
        WHEN rows_per_epoch <= 0 OR rows_per_epoch > 1.1 * n_train + batch_size THEN 'inconsistent'
        WHEN rows_per_epoch < 0.9 * n_train THEN 'smoke'
        ELSE 'full'
    END AS status,
    if(status IN ('smoke', 'full'), least(rows_per_epoch / n_train, 1), NULL) AS share_of_split,
    epoch / nullif(max_epochs, 0) AS share_of_epochs
FROM training_runs LEFT JOIN sizes USING (corpus) LEFT JOIN last_entries USING (run_id)
