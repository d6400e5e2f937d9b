SELECT
    split, pair_id, e.premise, e.hypothesis,
    e.premise IS DISTINCT FROM r.premise OR e.hypothesis IS DISTINCT FROM r.hypothesis AS changed
FROM examples e JOIN raw_examples r USING (split, pair_id)
