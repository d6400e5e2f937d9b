WITH
answers AS (
    SELECT corpus, split, gold, predicted
    FROM model_answers
    WHERE form = 'raw' AND split = 'test' AND gold IS NOT NULL
    UNION ALL
    SELECT corpus, split, class_id, predicted
    FROM model_answers
    JOIN native_pairs USING (corpus, pair_id)
    LEFT JOIN classes ON label = class_name
    WHERE form = 'raw' AND split = 'native_test'
),
sets AS (
    SELECT
        corpus, split, count(*) AS n, count(*) - count(gold) AS n_unmapped,
        list_sort(list_distinct(list(gold) || list(predicted))) AS occurring,
        histogram(3 * gold + predicted) AS cells,
        [[coalesce(cells[3 * g + p], 0)::BIGINT FOR p IN occurring] FOR g IN occurring] AS matrix,
        if(n_unmapped = 0, avg(if(gold = predicted, 100, 0)), NULL) AS accuracy
    FROM answers
    GROUP BY corpus, split
)
SELECT
    b.corpus, b.n AS n_test, b.accuracy AS benchmark_accuracy, b.accuracy - 72.6 AS difference_pts,
    b.matrix AS benchmark_confusion,
    coalesce(v.n, 0) AS n_native,
    coalesce(v.n_unmapped, 0) AS n_unmapped,
    v.accuracy AS native_accuracy,
    b.accuracy - v.accuracy AS gap,
    if(v.n_unmapped = 0, v.matrix, NULL) AS native_confusion
FROM sets b LEFT JOIN sets v ON v.corpus = b.corpus AND v.split = 'native_test'
WHERE b.split = 'test'
