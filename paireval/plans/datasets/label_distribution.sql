SELECT
    corpus, split, class_id AS label_id, class_name AS label_name,
    count(*) FILTER (gold = class_id) AS n,
    n / nullif(count(gold), 0) AS share
FROM (SELECT *, unnest([0, 1, 2]) AS class_id FROM raw_examples)
JOIN classes USING (class_id)
GROUP BY corpus, split, class_id, class_name
