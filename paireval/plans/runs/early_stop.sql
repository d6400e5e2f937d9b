WITH
leaders AS (
    SELECT
        run_id, step, eval_accuracy, if(patience >= 1, patience, 2) AS patience,
        min({'loss': -eval_accuracy, 'step': step}) OVER (PARTITION BY run_id ORDER BY step) AS best
    FROM validations LEFT JOIN training_runs USING (run_id)
),
waits AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, best ORDER BY step) - 1 AS waited FROM leaders
),
stops AS (
    SELECT *, min(if(waited = patience, step, NULL)) OVER (PARTITION BY run_id) AS stop_step
    FROM waits
),
outcomes AS (
    SELECT
        run_id, patience, stop_step, max(step) AS last_step, max(eval_accuracy) AS highest,
        min(best) FILTER (stop_step IS NULL OR step <= stop_step) AS kept
    FROM stops
    GROUP BY ALL
)
SELECT
    run_id, patience, stop_step, kept.step AS kept_step, -kept.loss AS kept_accuracy,
    coalesce(last_step - stop_step, 0) AS steps_saved, highest > kept_accuracy AS missed_better
FROM outcomes
