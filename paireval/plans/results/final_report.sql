SELECT
    run_id, b.step, b.n AS n_test, b.rounded_accuracy::DOUBLE AS benchmark_accuracy,
    (b.rounded_accuracy - 72.6)::DOUBLE AS difference_from_target,
    abs(b.rounded_accuracy - 72.6) <= 2 AS within_tolerance,
    v.n AS n_native, v.rounded_accuracy::DOUBLE AS native_accuracy,
    (b.rounded_accuracy - v.rounded_accuracy)::DOUBLE AS gap,
    round_even((100 * eval_accuracy)::DECIMAL(18, 11), 2)::DOUBLE AS best_validation_accuracy,
    epoch AS selected_epoch
FROM (FROM evaluations WHERE split = 'test') b
LEFT JOIN (FROM evaluations WHERE split = 'native_test') v USING (run_id, step)
LEFT JOIN best_validations USING (run_id)
