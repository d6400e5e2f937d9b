SELECT
    run_id, step, split, pair_id,
    row_number() OVER (PARTITION BY run_id, step, split ORDER BY pair_id) - 1 AS idx,
    e.premise, e.hypothesis, s.gold AS gold_label_id, g.class_name AS gold_label,
    predicted AS pred_label_id, p.class_name AS pred_label, correct,
    odds[1] / list_sum(odds) AS prob_entailment,
    odds[2] / list_sum(odds) AS prob_neutral,
    odds[3] / list_sum(odds) AS prob_contradiction
FROM (SELECT *, [exp(x::DOUBLE - list_max(logits)) FOR x IN logits] AS odds FROM scored) s
JOIN examples e USING (split, pair_id)
JOIN classes g ON g.class_id = s.gold
JOIN classes p ON p.class_id = predicted
