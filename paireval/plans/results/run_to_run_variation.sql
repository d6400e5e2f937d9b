SELECT
    split, min(run_id) AS first_run_id, corpus, learning_rate, weight_decay, batch_size,
    count(*) AS n_runs, avg(accuracy) AS mean_accuracy, min(accuracy) AS min_accuracy,
    max(accuracy) AS max_accuracy, stddev_samp(accuracy) AS stddev_accuracy
FROM (FROM evaluations QUALIFY step = max(step) OVER (PARTITION BY run_id, split))
JOIN training_runs USING (run_id)
WHERE split IN ('test', 'native_test')
GROUP BY ALL
