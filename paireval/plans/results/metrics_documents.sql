WITH f1 AS (
    SELECT
        run_id, step, split, list(f1_score ORDER BY class_id) AS class_f1,
        avg(100 * f1_score) FILTER (occurs) AS mean_f1
    FROM class_scores
    GROUP BY ALL
)
SELECT
    run_id, step, split, n AS n_examples, rounded_accuracy::DOUBLE AS accuracy,
    round_even(mean_f1::DECIMAL(18, 11), 2)::DOUBLE AS macro_f1, class_f1, confusion
FROM evaluations NATURAL JOIN f1
