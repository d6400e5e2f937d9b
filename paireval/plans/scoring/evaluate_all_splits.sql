WITH
answers AS (
    SELECT
        corpus, split, e.gold, predicted, pair_ratio,
        e.gold IS NOT NULL AND NOT is_empty AS counts,
        if(e.gold = predicted, 100, 0) AS points
    FROM examples e JOIN model_answers USING (form, corpus, split, pair_id)
    WHERE split <> 'train'
),
f1 AS (
    SELECT corpus, split, class_id, avg(points) AS f1
    FROM (SELECT *, unnest([gold, predicted]) AS class_id FROM answers WHERE counts)
    GROUP BY ALL
),
totals AS (
    SELECT
        corpus, split,
        count(*) FILTER (counts) AS n_examples,
        count(*) FILTER (NOT counts) AS n_rejected,
        avg(points) FILTER (counts) AS percent_right,
        avg(pair_ratio) FILTER (counts) AS mean_ratio,
        histogram(gold) FILTER (counts) AS by_gold,
        histogram(predicted) FILTER (counts) AS by_prediction
    FROM answers
    GROUP BY ALL
)
SELECT
    corpus, split, n_examples, n_rejected,
    round_even(percent_right::DECIMAL(18, 11), 2)::DOUBLE AS accuracy,
    round_even(mean_f1::DECIMAL(18, 11), 2)::DOUBLE AS macro_f1,
    [coalesce(by_gold[k], 0)::BIGINT FOR k IN [0, 1, 2]] AS gold_counts,
    [coalesce(by_prediction[k], 0)::BIGINT FOR k IN [0, 1, 2]] AS predicted_counts,
    round_even(mean_ratio::DECIMAL(18, 13), 4) >= 0.9 AS script_ok
FROM totals
NATURAL LEFT JOIN (SELECT corpus, split, avg(f1) AS mean_f1 FROM f1 GROUP BY ALL)
