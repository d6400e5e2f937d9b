SELECT
    corpus,
    min(pair_id) FILTER (split = 'train') AS first_train_id,
    min(pair_id) FILTER (split <> 'train') AS first_eval_id,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'validation') AS n_validation,
    count(*) FILTER (split = 'test') AS n_test
FROM examples
WHERE split <> 'native_test'
GROUP BY corpus, premise, hypothesis
HAVING n_train > 0 AND n_validation + n_test > 0
