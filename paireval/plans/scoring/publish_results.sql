SELECT
    corpus, 1 AS release_no, failure, n_test, n_native,
    benchmark_accuracy::DOUBLE AS benchmark_accuracy,
    native_accuracy::DOUBLE AS native_accuracy,
    (benchmark_accuracy - native_accuracy)::DOUBLE AS gap
FROM tested_corpora
WHERE failure IS NULL
UNION ALL
SELECT corpus, NULL, failure, 0, 0, NULL, NULL, NULL FROM tested_corpora WHERE failure IS NOT NULL
