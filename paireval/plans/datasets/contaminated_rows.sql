SELECT corpus, e.split, e.pair_id, count(*) AS n_train_rows, min(t.pair_id) AS first_train_id
FROM examples e JOIN examples t USING (corpus, premise, hypothesis)
WHERE e.split <> 'train' AND t.split = 'train'
GROUP BY ALL
