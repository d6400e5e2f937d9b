SELECT
    corpus, split, count(*) AS n_rows, expected_rows,
    count(*) FILTER (gold = 0) AS n_entailment,
    count(*) FILTER (gold = 1) AS n_neutral,
    count(*) FILTER (gold = 2) AS n_contradiction,
    count(*) FILTER (gold IS NULL) AS n_unlabelled,
    count(DISTINCT (premise, hypothesis)) AS unique_pairs,
    if(split = 'train', NULL, count(DISTINCT (premise, hypothesis)) FILTER (in_train))
        AS pairs_in_train,
    avg(pair_ratio) AS mean_ratio
FROM (
    SELECT *, bool_or(split = 'train') OVER (PARTITION BY corpus, premise, hypothesis) AS in_train
    FROM examples
)
LEFT JOIN published_sizes USING (corpus, split)
GROUP BY corpus, split, expected_rows
