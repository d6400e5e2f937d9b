SELECT
    run_id, step, split, class_id AS label_id, n_gold, n_predicted,
    100 * (n_predicted - n_gold) / n AS shift_pts,
    sum(sign(n_predicted)) OVER whole = 1 AND sum(sign(n_gold)) OVER whole > 1 AS collapsed
FROM class_scores
WINDOW whole AS (PARTITION BY run_id, step, split)
