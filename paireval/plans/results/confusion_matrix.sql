SELECT
    run_id, step, split, g.class_id AS gold_label_id, p.class_id AS pred_label_id,
    confusion[g.class_id + 1][p.class_id + 1] AS n,
    g.occurs AND p.occurs AS observed
FROM evaluations
JOIN class_scores g USING (run_id, step, split)
JOIN class_scores p USING (run_id, step, split)
