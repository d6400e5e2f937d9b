SELECT
    run_id, step, split, class_name AS row_name, precision_score, recall_score, f1_score,
    n_gold AS support
FROM class_scores JOIN classes USING (class_id)
UNION ALL
SELECT run_id, step, split, 'accuracy', NULL, NULL, n_correct / n, n FROM evaluations
UNION ALL
SELECT run_id, step, split, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), n
FROM class_scores
WHERE occurs
GROUP BY run_id, step, split, n
UNION ALL
SELECT
    run_id, step, split, 'weighted avg', sum(precision_score * n_gold) / n,
    sum(recall_score * n_gold) / n, sum(f1_score * n_gold) / n, n
FROM class_scores
GROUP BY run_id, step, split, n
