SELECT
    split, pair_id,
    coalesce(array_to_string(kept_premise, ' '), '') AS premise,
    coalesce(array_to_string(kept_hypothesis, ' '), '') AS hypothesis,
    n_premise::INT AS premise_words,
    n_hypothesis::INT AS hypothesis_words,
    n_premise + n_hypothesis > len(kept_premise) + len(kept_hypothesis) AS truncated
FROM examples
