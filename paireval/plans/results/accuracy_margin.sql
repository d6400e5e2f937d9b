SELECT
    run_id, step, split, n, n_correct, accuracy, 196 * sqrt(variance) AS margin_pts,
    if(split = 'test', accuracy - 72.6, NULL) AS difference_pts,
    if(split = 'test', 1000 * n_correct BETWEEN 706 * n AND 746 * n, NULL) AS within_tolerance
FROM evaluations
