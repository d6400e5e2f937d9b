SELECT
    run_id, step, pair_id, nullif(n.corpus, '') AS corpus, nullif(n.premise, '') AS premise,
    nullif(n.hypothesis, '') AS hypothesis, nullif(label, '') AS label,
    nullif(n.genre, '') AS genre, nullif(annotator, '') AS annotator, annotated_at, gold,
    predicted AS predicted_label
FROM latest_attempts JOIN raw_examples USING (split, pair_id) JOIN native_pairs n USING (pair_id)
WHERE split = 'native_test'
