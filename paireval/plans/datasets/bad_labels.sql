SELECT
    corpus, split, count(*) AS n_rows,
    count(*) FILTER (label IS NULL) AS n_null,
    count(*) FILTER (label NOT BETWEEN 0 AND 2) AS n_out_of_range,
    coalesce(list_sort(list(DISTINCT label) FILTER (label NOT BETWEEN 0 AND 2)), []) AS bad_values,
    n_null = 0 AND n_out_of_range = 0 AS passed
FROM benchmark_pairs
GROUP BY corpus, split
