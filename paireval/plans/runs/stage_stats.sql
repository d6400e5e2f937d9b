WITH
spans AS (
    SELECT run_id, (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 60e6 AS duration
    FROM trainer_log
    GROUP BY run_id, attempt
),
histories AS (
    SELECT run_id, list(step ORDER BY step) AS steps, list(eval_accuracy ORDER BY step) AS scores
    FROM validations
    GROUP BY run_id
)
SELECT
    run_id, coalesce(steps, []) AS eval_steps, coalesce(scores, []) AS eval_accuracies,
    step AS selected_step, epoch AS selected_epoch, eval_accuracy AS best_accuracy, runtime_minutes
FROM (SELECT run_id, sum(duration) AS runtime_minutes FROM spans GROUP BY run_id)
LEFT JOIN histories USING (run_id)
LEFT JOIN best_validations USING (run_id)
