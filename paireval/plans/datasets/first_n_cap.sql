SELECT
    corpus, pair_id, row_number() OVER (PARTITION BY corpus ORDER BY pair_id) - 1 AS idx,
    premise, hypothesis, label
FROM benchmark_pairs
WHERE split = 'train'
QUALIFY idx < 2000
