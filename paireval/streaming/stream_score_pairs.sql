SELECT
    pair_id, corpus, class_name AS pred_label,
    [1 / list_sum([exp(least(y - x, 700)) FOR y IN logits]) FOR x IN logits] AS probabilities
FROM model_answers JOIN classes ON class_id = predicted
WHERE form = 'normalised' AND split = 'native_test'
