SELECT
    corpus, split, min(pair_id) AS first_pair_id, premise || chr(9247) || hypothesis AS pair_key,
    count(*) AS n_rows,
    list_sort(list_distinct(list(gold))) AS gold_labels,
    count(DISTINCT gold) > 1 AS conflicting
FROM examples
GROUP BY corpus, split, premise, hypothesis
HAVING count(*) > 1
