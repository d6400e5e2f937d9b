SELECT split, pair_id, logits, predicted AS predicted_label
FROM model_answers
WHERE form = 'normalised'
