WITH
counted AS (
    SELECT run_id, step, split, gold, list_position(logits, list_max(logits)) - 1 AS guess
    FROM latest_attempts
    JOIN (
        SELECT split, pair_id, label AS gold FROM benchmark_pairs
        UNION ALL
        SELECT split, pair_id, gold FROM raw_examples WHERE split = 'native_test'
    ) USING (split, pair_id)
    WHERE gold IS NOT NULL AND len([x FOR x IN logits IF isfinite(x)]) = greatest(len(logits), 1)
),
occurring AS (
    SELECT DISTINCT run_id, step, split, unnest([gold, guess])::BIGINT AS label_id FROM counted
),
per_class AS (
    SELECT
        run_id, step, split, label_id,
        count(*) FILTER (gold = label_id) AS support,
        count(*) FILTER (guess = label_id) AS n_guessed,
        count(*) FILTER (gold = label_id AND guess = gold) AS hits,
        histogram(guess) FILTER (gold = label_id) AS guesses,
        avg((guess = gold)::INT) AS accuracy
    FROM counted JOIN occurring USING (run_id, step, split)
    GROUP BY ALL
)
SELECT
    run_id, step, split, label_id, support,
    coalesce(map_keys(guesses), [])::INT[] AS predicted_as,
    coalesce(map_values(guesses), [])::BIGINT[] AS predicted_counts,
    if(hits = 0, 0, hits / n_guessed) AS precision_score,
    if(hits = 0, 0, hits / support) AS recall_score,
    if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score,
    accuracy,
    avg(f1_score) OVER (PARTITION BY run_id, step, split) AS macro_f1
FROM per_class
