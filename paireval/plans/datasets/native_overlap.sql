SELECT
    corpus, other AS split, count(*) AS n_native,
    count(*) FILTER (list_contains(with_premise, other)) AS premise_matches,
    count(*) FILTER (list_contains(with_pair, other)) AS pair_matches
FROM (
    SELECT corpus, premise, hypothesis, unnest(['train', 'validation', 'test']) AS other
    FROM examples
    WHERE split = 'native_test'
)
NATURAL JOIN (
    SELECT corpus, premise, list(DISTINCT split) AS with_premise FROM examples GROUP BY ALL
)
NATURAL JOIN (
    SELECT corpus, premise, hypothesis, list(DISTINCT split) AS with_pair FROM examples GROUP BY ALL
)
GROUP BY corpus, other
