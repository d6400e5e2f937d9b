SELECT
    corpus, split, count(*) // 2 AS n_rows,
    round_even(avg(ratio)::DECIMAL(18, 13), 4)::DOUBLE AS mean_ratio,
    round_even(median(ratio)::DECIMAL(18, 13), 4)::DOUBLE AS median_ratio,
    round_even(min(ratio)::DECIMAL(18, 13), 4)::DOUBLE AS min_ratio,
    round_even(avg(if(ratio > 0.9::DOUBLE, 100, 0))::DECIMAL(18, 11), 2)::DOUBLE AS pct_above,
    mean_ratio >= 0.9::DOUBLE AS passed
FROM (SELECT corpus, split, unnest([premise_ratio, hypothesis_ratio]) AS ratio FROM examples)
GROUP BY corpus, split
