WITH batches AS (
    SELECT corpus, split, coalesce(n, 0) AS actual, coalesce(expected_rows, 0) AS expected
    FROM (SELECT corpus, split, batch_id, count(*) AS n FROM benchmark_pairs GROUP BY ALL)
    FULL JOIN batch_manifest USING (corpus, split, batch_id)
)
SELECT
    corpus, split, sum(actual)::BIGINT AS actual_rows, sum(expected)::BIGINT AS expected_rows,
    actual_rows = expected_rows AS sizes_match,
    count(*) FILTER (actual < expected) AS short_batches,
    count(*) FILTER (actual > expected) AS surplus_batches
FROM batches
GROUP BY corpus, split
