WITH
losses AS (
    SELECT run_id, step, split, avg(ln(list_sum([exp(x) FOR x IN z])) - z[gold + 1]) AS eval_loss
    FROM (SELECT *, [x::DOUBLE - list_max(logits) FOR x IN logits] AS z FROM scored)
    GROUP BY ALL
),
f1 AS (
    SELECT run_id, step, split, avg(f1_score) FILTER (occurs) AS eval_macro_f1
    FROM class_scores
    GROUP BY ALL
),
tests AS (SELECT run_id, step, n_correct / n AS on_test FROM evaluations WHERE split = 'test')
SELECT
    run_id, step, n, n_correct / n AS eval_accuracy, eval_macro_f1, eval_loss,
    rank() OVER (PARTITION BY run_id ORDER BY eval_accuracy DESC, step) = 1 AS selected,
    if(selected, on_test, NULL) AS test_accuracy
FROM evaluations NATURAL JOIN losses NATURAL JOIN f1 NATURAL LEFT JOIN tests
WHERE split = 'validation'
