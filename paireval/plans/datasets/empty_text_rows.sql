SELECT
    e.corpus, split, pair_id,
    if(r.premise IS NULL, 'null', if(e.premise = '', 'blank', 'ok')) AS premise_state,
    if(r.hypothesis IS NULL, 'null', if(e.hypothesis = '', 'blank', 'ok')) AS hypothesis_state
FROM examples e JOIN raw_examples r USING (split, pair_id)
WHERE is_empty
