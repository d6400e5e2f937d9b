WITH
runs AS (
    SELECT
        run_id, arg_max(step, entry_id) AS last_step, arg_max(attempt, entry_id) AS last_attempt,
        count(*) FILTER (isnan(loss) OR isnan(eval_loss)) > 0 AS saw_nan
    FROM trainer_log
    GROUP BY run_id
),
progress AS (
    SELECT
        run_id, b.step AS best_step, b.eval_accuracy AS best_accuracy, count(*) AS n,
        count(*) FILTER (v.step > b.step) AS waited
    FROM validations v JOIN best_validations b USING (run_id)
    GROUP BY ALL
)
SELECT
    run_id, last_step, last_attempt, coalesce(n, 0) AS n_validations, best_step, best_accuracy,
    coalesce(waited, 0) AS since_best,
    since_best >= if(patience >= 1, patience, 2) AS out_of_patience,
    saw_nan
FROM runs LEFT JOIN progress USING (run_id) LEFT JOIN training_runs USING (run_id)
