SELECT
    corpus, split, pair_id,
    row_number() OVER (PARTITION BY corpus, split ORDER BY pair_id) - 1 AS idx,
    premise, hypothesis, gold AS label_id, class_name AS label_name
FROM raw_examples LEFT JOIN classes ON gold = class_id
