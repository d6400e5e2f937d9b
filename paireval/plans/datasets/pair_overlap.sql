WITH
texts AS (SELECT DISTINCT corpus, split, premise, hypothesis FROM examples),
splits AS (
    SELECT DISTINCT
        corpus, split, list_position(['train', 'validation', 'test', 'native_test'], split) AS place
    FROM texts
),
shared AS (
    SELECT corpus, a.split AS split_a, b.split AS split_b, count(*) AS n
    FROM texts a JOIN texts b USING (corpus, premise, hypothesis)
    GROUP BY ALL
)
SELECT
    corpus, split_a, split_b, coalesce(n, 0) AS n_shared,
    split_a = 'train' AND n_shared > 0 AS contaminating,
    if(bool_or(contaminating) OVER (PARTITION BY corpus), 'FAIL', 'PASS') AS verdict
FROM (
    SELECT corpus, a.split AS split_a, b.split AS split_b
    FROM splits a JOIN splits b USING (corpus)
    WHERE a.place < b.place
)
LEFT JOIN shared USING (corpus, split_a, split_b)
