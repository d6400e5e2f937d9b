SELECT
    entry_id, run_id, attempt, step, loss, eval_accuracy,
    row_number() OVER (PARTITION BY run_id ORDER BY step, entry_id) - 1 AS idx
FROM (SELECT DISTINCT * FROM trainer_log) entry
WHERE NOT EXISTS (
    FROM trainer_log later
    WHERE later.run_id = entry.run_id AND later.attempt > entry.attempt AND later.step <= entry.step
)
