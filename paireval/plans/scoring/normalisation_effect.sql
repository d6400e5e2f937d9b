SELECT
    corpus, split, count(*) AS n,
    count(*) FILTER (a.logits <> b.logits) AS n_logits_changed,
    count(*) FILTER (a.predicted <> b.predicted) AS n_prediction_changed,
    avg(if(a.predicted = gold, 100, 0)) AS accuracy_raw,
    avg(if(b.predicted = gold, 100, 0)) AS accuracy_normalised
FROM model_answers a JOIN model_answers b USING (corpus, split, pair_id, gold)
WHERE a.form = 'raw' AND b.form = 'normalised' AND split <> 'train'
GROUP BY corpus, split
