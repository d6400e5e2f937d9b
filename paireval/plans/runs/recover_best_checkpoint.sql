WITH chosen AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS n
    FROM validations
    SEMI JOIN (FROM checkpoint_files WHERE file_name = 'model.safetensors' AND size_bytes > 0)
        USING (run_id, step)
    QUALIFY rank() OVER (PARTITION BY run_id ORDER BY eval_accuracy DESC, step) = 1
)
SELECT
    run_id, b.step AS best_step, b.eval_accuracy AS best_accuracy,
    c.step AS chosen_step, c.eval_accuracy AS chosen_accuracy, coalesce(n, 0) AS n_surviving,
    100 * (b.eval_accuracy - c.eval_accuracy) AS points_lost
FROM best_validations b LEFT JOIN chosen c USING (run_id)
