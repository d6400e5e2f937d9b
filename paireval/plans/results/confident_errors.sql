SELECT
    run_id, step, split,
    (rank() OVER (PARTITION BY run_id, step, split ORDER BY lead DESC, pair_id))::INT AS place,
    pair_id, premise, hypothesis, gold AS gold_label_id, predicted AS pred_label_id,
    lead AS logit_margin
FROM (SELECT *, logits[predicted + 1]::DOUBLE - logits[gold + 1] AS lead FROM scored)
WHERE NOT correct
QUALIFY place <= 20
