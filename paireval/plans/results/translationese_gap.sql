SELECT
    run_id, step, b.accuracy AS benchmark_accuracy, v.accuracy AS native_accuracy,
    b.accuracy - v.accuracy AS gap,
    196 * sqrt(b.variance + v.variance) AS gap_margin,
    abs(gap) > gap_margin AS beyond_margin
FROM (FROM evaluations WHERE split = 'test') b
LEFT JOIN (FROM evaluations WHERE split = 'native_test') v USING (run_id, step)
