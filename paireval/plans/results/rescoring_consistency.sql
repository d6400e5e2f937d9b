WITH rescored AS (
    SELECT
        run_id, step, split, pair_id,
        arg_min(logits, attempt)::DOUBLE[] AS earliest,
        arg_max(logits, attempt)::DOUBLE[] AS latest,
        arg_min(predicted, attempt) <> arg_max(predicted, attempt) AS flipped
    FROM attempts
    WHERE predicted IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT
    run_id, step, split, count(pair_id) AS n_rescored,
    count(*) FILTER (earliest <> latest) AS n_logits_changed,
    count(*) FILTER (flipped) AS n_prediction_changed,
    max(list_max([abs(earliest[k] - latest[k]) FOR k IN [1, 2, 3]])) AS max_change
FROM (SELECT DISTINCT run_id, step, split FROM model_logits) NATURAL LEFT JOIN rescored
GROUP BY run_id, step, split
