WITH cells AS (
    SELECT
        run_id, step, split, gold, predicted, count(*) AS n,
        (sum(count(*)) OVER (PARTITION BY run_id, step, split, gold))::BIGINT AS n_gold
    FROM scored
    GROUP BY run_id, step, split, gold, predicted
)
SELECT
    run_id, step, split,
    (rank() OVER (PARTITION BY run_id, step, split ORDER BY n DESC, gold, predicted))::INT AS place,
    g.class_name AS gold_label, p.class_name AS pred_label, n, n_gold, n / n_gold AS share
FROM cells JOIN classes g ON g.class_id = gold JOIN classes p ON p.class_id = predicted
WHERE gold <> predicted
QUALIFY place <= 3
