WITH checkpoints AS (
    SELECT run_id, step, coalesce(list(file_name) FILTER (size_bytes > 0), []) AS files
    FROM checkpoint_files
    GROUP BY run_id, step
)
SELECT
    run_id, count(*) AS n_checkpoints, max(step) AS last_step,
    coalesce(list(step ORDER BY step) FILTER (NOT list_contains(files, 'model.safetensors')), [])
        AS lost_steps,
    max(step) FILTER (
        list_has_all(files, ['model.safetensors', 'optimizer.pt', 'trainer_state.json'])
    ) AS resume_step,
    coalesce(last_step - resume_step, last_step) AS steps_to_redo
FROM checkpoints
GROUP BY run_id
