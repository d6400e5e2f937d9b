SELECT
    corpus, split, count(*) AS n_rows, coalesce(expected_rows, 0) - n_rows AS rows_outstanding,
    count(*) FILTER (gold IS NULL) AS n_bad_labels,
    count(*) FILTER (is_empty) AS n_empty,
    avg(pair_ratio) AS mean_ratio,
    rows_outstanding = 0 AND n_bad_labels = 0 AND n_empty = 0
        AND round_even(mean_ratio::DECIMAL(18, 13), 4) >= 0.9 AS ready
FROM examples LEFT JOIN published_sizes USING (corpus, split)
WHERE split <> 'native_test'
GROUP BY corpus, split, expected_rows
