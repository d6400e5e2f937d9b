SELECT
    e.corpus, split, count(*) AS n_rows,
    count(DISTINCT (coalesce(r.premise, ''), coalesce(r.hypothesis, ''))) AS unique_raw,
    count(DISTINCT (e.premise, e.hypothesis)) AS unique_pairs,
    count(DISTINCT e.premise) AS unique_premises,
    n_rows - unique_pairs AS n_repeats
FROM examples e JOIN raw_examples r USING (split, pair_id)
GROUP BY e.corpus, split
