WITH
gate AS (
    SELECT
        corpus, count(*) AS n_examples,
        CASE
            WHEN bool_or(gold IS NULL) THEN 'bad_labels'
            WHEN count(*) <> coalesce(expected_rows, 0) THEN 'wrong_size'
            WHEN round_even(avg(pair_ratio)::DECIMAL(18, 13), 4) < 0.9 THEN 'wrong_script'
            ELSE 'ok'
        END AS status
    FROM examples LEFT JOIN published_sizes USING (corpus, split)
    WHERE split = 'test'
    GROUP BY corpus, expected_rows
),
answers AS (
    FROM model_answers JOIN gate USING (corpus)
    WHERE form = 'normalised' AND split = 'test' AND status = 'ok'
),
f1 AS (
    SELECT corpus, class_id, avg(if(gold = predicted, 100, 0)) AS f1
    FROM (SELECT *, unnest([gold, predicted]) AS class_id FROM answers)
    GROUP BY ALL
),
scores AS (
    SELECT
        corpus, histogram(3 * gold + predicted) AS cells,
        [[coalesce(cells[3 * g + p], 0)::BIGINT FOR p IN [0, 1, 2]] FOR g IN [0, 1, 2]] AS matrix,
        round_even(avg(if(gold = predicted, 100, 0))::DECIMAL(18, 11), 2) AS percent_right
    FROM answers
    GROUP BY corpus
)
SELECT
    corpus, n_examples, status, percent_right::DOUBLE AS accuracy,
    round_even(mean_f1::DECIMAL(18, 11), 2)::DOUBLE AS macro_f1,
    matrix AS confusion,
    (percent_right - 72.6)::DOUBLE AS difference_from_target,
    abs(percent_right - 72.6) <= 2 AS within_tolerance
FROM gate
LEFT JOIN scores USING (corpus)
LEFT JOIN (SELECT corpus, avg(f1) AS mean_f1 FROM f1 GROUP BY ALL) USING (corpus)
