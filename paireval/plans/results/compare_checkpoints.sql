SELECT
    split, a.run_id AS run_a, a.step AS step_a, b.run_id AS run_b, b.step AS step_b,
    count(*) AS n_shared,
    count(*) FILTER (a.predicted = b.predicted) AS n_agree,
    count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
    count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right,
    100 * (only_a_right - only_b_right) / n_shared AS difference_pts,
    (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM scored a JOIN scored b USING (split, pair_id)
WHERE (a.run_id, a.step) < (b.run_id, b.step)
GROUP BY split, a.run_id, a.step, b.run_id, b.step
