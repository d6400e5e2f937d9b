SELECT
    run_id, step, format('{:,}', b.n) AS size_text,
    printf('%.2f%%', b.rounded_accuracy::DOUBLE) AS benchmark_text,
    printf('%+.2f pts', (b.rounded_accuracy - 72.6)::DOUBLE) AS difference_text,
    if(abs(b.rounded_accuracy - 72.6) <= 2, 'WITHIN', 'OUTSIDE') AS tolerance_text,
    coalesce(printf('%.2f%%', v.rounded_accuracy::DOUBLE), '_pending_') AS native_text,
    coalesce(printf('%+.2f pts', (b.rounded_accuracy - v.rounded_accuracy)::DOUBLE), '_pending_')
        AS gap_text
FROM (FROM evaluations WHERE split = 'test') b
LEFT JOIN (FROM evaluations WHERE split = 'native_test') v USING (run_id, step)
