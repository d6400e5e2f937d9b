SELECT
    run_id, step, class_id AS label_id, b.f1_score AS benchmark_f1, v.f1_score AS native_f1,
    b.f1_score - v.f1_score AS f1_gap,
    100 * (b.hits / b.n - v.hits / v.n) AS gap_contribution
FROM class_scores b JOIN class_scores v USING (run_id, step, class_id)
WHERE b.split = 'test' AND v.split = 'native_test'
