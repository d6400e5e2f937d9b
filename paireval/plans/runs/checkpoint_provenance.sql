WITH
surviving AS (
    SELECT DISTINCT run_id, step, true AS survives
    FROM checkpoint_files
    WHERE file_name = 'model.safetensors' AND size_bytes > 0
),
chosen AS (
    SELECT run_id, first(step ORDER BY eval_accuracy DESC, step) AS chosen_step
    FROM validations JOIN surviving USING (run_id, step)
    GROUP BY run_id
)
SELECT
    run_id, step,
    [
        name FOR name IN [
            if(corpus IS NULL, 'corpus', NULL),
            if(random_state IS NULL, 'random_state', NULL),
            if(r.learning_rate IS NULL, 'learning_rate', NULL),
            if(weight_decay IS NULL, 'weight_decay', NULL),
            if(batch_size IS NULL, 'batch_size', NULL),
            if(max_epochs IS NULL, 'max_epochs', NULL),
            if(patience IS NULL, 'patience', NULL),
            if(fp16 IS NULL, 'fp16', NULL)
        ] IF name IS NOT NULL
    ] AS missing_settings,
    epoch, eval_accuracy, survives IS NOT NULL AS has_weights,
    step IS NOT DISTINCT FROM chosen_step AS best_surviving
FROM (SELECT DISTINCT run_id, step FROM model_logits WHERE split IN ('test', 'native_test'))
LEFT JOIN validations USING (run_id, step)
LEFT JOIN surviving USING (run_id, step)
LEFT JOIN chosen USING (run_id)
LEFT JOIN training_runs r USING (run_id)
