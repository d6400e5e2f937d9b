SELECT run_id, step, split, pair_id, corpus, gold AS gold_label_id, predicted AS pred_label_id
FROM latest_attempts
LEFT JOIN raw_examples USING (split, pair_id)
