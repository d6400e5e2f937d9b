SELECT
    corpus,
    if(is_redone, 2, 1) AS release_no,
    failure,
    n_test,
    if(is_redone, n_native, 0) AS n_native,
    benchmark_accuracy::DOUBLE AS benchmark_accuracy,
    if(is_redone, native_accuracy, NULL)::DOUBLE AS native_accuracy,
    if(is_redone, benchmark_accuracy - native_accuracy, NULL)::DOUBLE AS gap
FROM (SELECT *, n_native > 0 AND failure IS NULL AS is_redone FROM tested_corpora)
