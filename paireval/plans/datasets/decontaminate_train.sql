SELECT pair_id, corpus, premise, hypothesis, label
FROM benchmark_pairs
WHERE split = 'train' AND pair_id NOT IN (
    SELECT t.pair_id
    FROM examples t JOIN examples e USING (corpus, premise, hypothesis)
    WHERE t.split = 'train' AND e.split <> 'train'
)
