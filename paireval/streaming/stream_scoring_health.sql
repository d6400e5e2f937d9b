SELECT
    run_id, to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start, count(*) AS n_rows,
    count(*) - count(predicted) AS n_unusable,
    [
        count(*) FILTER (predicted = 0),
        count(*) FILTER (predicted = 1),
        count(*) FILTER (predicted = 2)
    ] AS predicted_counts
FROM attempts
GROUP BY run_id, hour_start
