SELECT
    corpus, count(*) AS n_rows,
    count(*) FILTER (class_id IS NULL) AS n_unmapped,
    count(DISTINCT label) FILTER (class_id IS NULL) AS n_spellings,
    coalesce(list(pair_id ORDER BY pair_id) FILTER (class_id IS NULL), [])[1:5] AS example_ids,
    coalesce(list(label ORDER BY pair_id) FILTER (class_id IS NULL), [])[1:5] AS example_labels
FROM native_pairs LEFT JOIN classes ON label = class_name
GROUP BY corpus
