SELECT
    corpus, split, count(*) AS n_rows,
    avg(n_premise) AS mean_premise_words,
    avg(n_hypothesis) AS mean_hypothesis_words,
    max(n_premise + n_hypothesis)::INT AS max_pair_words,
    count(*) FILTER (n_premise + n_hypothesis > 128) AS n_truncated,
    n_truncated / n_rows AS share_truncated,
    sum(n_premise + n_hypothesis - len(kept_premise) - len(kept_hypothesis))::BIGINT AS words_lost
FROM examples
GROUP BY corpus, split
