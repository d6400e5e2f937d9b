SELECT
    corpus, split, pair_id, gold AS gold_label_id, any_value(predicted) AS pred_label_id,
    count(DISTINCT run_id) AS n_runs, count(*) AS n_evaluations
FROM scored
GROUP BY corpus, split, pair_id, gold
HAVING n_runs >= 2 AND count(DISTINCT predicted) = 1 AND NOT bool_or(correct)
