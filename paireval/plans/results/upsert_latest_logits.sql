SELECT run_id, step, split, pair_id, attempt, logits, scored_at, predicted AS predicted_label
FROM latest_attempts
