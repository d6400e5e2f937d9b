WITH
splits AS (
    SELECT corpus, split, count(*) AS n_rows, avg(pair_ratio) AS mean_ratio
    FROM examples
    GROUP BY ALL
),
violations AS (
    SELECT corpus, 'labels' AS check_name FROM examples WHERE gold IS NULL
    UNION ALL
    SELECT corpus, 'empty_text' FROM examples WHERE is_empty
    UNION ALL
    SELECT corpus, 'size'
    FROM splits FULL JOIN published_sizes USING (corpus, split)
    WHERE split <> 'native_test' AND coalesce(n_rows, 0) <> coalesce(expected_rows, 0)
    UNION ALL
    SELECT corpus, 'script' FROM splits WHERE round_even(mean_ratio::DECIMAL(18, 13), 4) < 0.9
    UNION ALL
    SELECT corpus, 'leakage'
    FROM examples
    GROUP BY corpus, premise, hypothesis
    HAVING bool_or(split = 'train') AND bool_or(split <> 'train')
),
checks AS (
    SELECT corpus, unnest(['labels', 'empty_text', 'size', 'script', 'leakage']) AS check_name
    FROM (SELECT DISTINCT corpus FROM splits)
)
SELECT
    c.corpus, c.check_name, count(v.corpus) AS violations, count(v.corpus) = 0 AS passed,
    c.corpus NOT IN (SELECT corpus FROM violations) AS corpus_passed
FROM checks c LEFT JOIN violations v USING (corpus, check_name)
GROUP BY c.corpus, c.check_name
