SELECT
    corpus, split, pair_id, premise_ratio, hypothesis_ratio,
    premise_ratio > 0.9::DOUBLE AND hypothesis_ratio > 0.9::DOUBLE AS in_script
FROM examples
