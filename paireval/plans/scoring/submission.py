"""Evaluate models on raw text with an explicit label map, and write unrounded results."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CORPUS_SPLIT_KEY, PAIR_COLUMNS, TEST
from paireval.functions.labels import class_from_label_map, class_from_integer
from paireval.functions.literals import literal
from paireval.functions.numbers import percent
from paireval.models.frozen import PairModel, predict
from paireval.models.trained import load_model
from paireval.operators.basics import (
    aggregate,
    run_concurrently,
    checkpoint_dataframe,
    project,
)
from paireval.operators.conform import (
    ACCEPTED,
    Reading,
    assess_files,
    records_of,
    rejections,
)
from paireval.operators.joins import broadcast_if_small
from paireval.operators.metrics import to_metrics_results, compute_metrics
from paireval.settings import DEFAULT_LABEL_MAP, Target
from paireval.sources import sinks
from paireval.sources.decoding import decode_files
from paireval.sources.given_files import borrowed_files, chosen_reading
from paireval.sources.ranges import RANGE_BYTES
from paireval.sources.releases import Release
from paireval.sources.split_files import SplitFiles
from paireval.sources.tables import Tables
from paireval.storage import exists, resolve_output_dir


def predict_both_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: PairModel | str | None = None,
    label_map: str = DEFAULT_LABEL_MAP,
    target: Target = Target(),
) -> DataFrame:
    """Evaluate a model on each corpus's benchmark and native test sets, and write submission files.

    Writes predictions to ``predictions_benchmark`` and ``predictions_native``, results with
    classification reports to ``benchmark_results`` and ``native_results``, and test rows without a
    valid label to ``quarantine``. A corpus's native evaluation is skipped if any of its native
    labels is unmapped.
    """
    tables = Tables(spark, data_dir)
    frozen_model = load_model(tables, model)
    output_dir = resolve_output_dir(spark, out_dir, "predict_both_sets")
    test_df = tables.read("benchmark_pairs").where(f"split = '{TEST}'")
    test_df = project(test_df, "*", gold=class_from_integer("label", tables.n_classes))
    native_df = tables.read_if_present("native_pairs")
    label_map = tables.label_set.label_map(label_map)
    native_df = project(
        native_df, "*", gold=class_from_label_map("label", label_map, tables.n_classes)
    )
    label_coverage = aggregate(
        native_df, ["corpus"], n_native="count(*)", n_unmapped="count_if(gold IS NULL)"
    )

    def predict_and_evaluate(
        examples: DataFrame, dataset_name: str, columns: Sequence[str]
    ) -> DataFrame:
        scored = checkpoint_dataframe(predict(frozen_model, examples, tables.n_classes))
        # Partition by a copy of the corpus column so that the files keep every source column.
        predictions = project(
            scored, columns, predicted_label="predicted", of_corpus="corpus"
        )
        sinks.write(
            predictions,
            f"{output_dir}/predictions_{dataset_name}",
            "csv",
            by=["of_corpus"],
        )
        return to_metrics_results(
            compute_metrics(scored, ["corpus"], tables.classes), "corpus"
        )

    def evaluate_benchmark() -> DataFrame:
        results = predict_and_evaluate(
            test_df.where("gold IS NOT NULL"), "benchmark", PAIR_COLUMNS
        )
        results = project(
            results, "*", difference_pts=f"accuracy - {literal(target.accuracy)}"
        )
        return sinks.write_and_read(
            results, f"{output_dir}/benchmark_results", "json", by=["corpus"]
        )

    def evaluate_native() -> DataFrame:
        mapped_corpora = broadcast_if_small(label_coverage.where("n_unmapped = 0"))
        return predict_and_evaluate(
            native_df.join(mapped_corpora, "corpus", "left_semi"),
            "native",
            native_df.columns,
        )

    unlabelled = project(
        test_df.where("gold IS NULL").drop("gold"), "*", reason="'bad_label'"
    )
    benchmark_results, native_results, _ = run_concurrently(
        spark,
        evaluate_benchmark,
        evaluate_native,
        lambda: sinks.write(unlabelled, f"{output_dir}/quarantine"),
    )
    benchmark_summary = project(
        benchmark_results,
        "corpus",
        n_test="n_examples",
        benchmark_accuracy="accuracy",
        difference_pts="difference_pts",
        benchmark_confusion="confusion",
    )
    comparison = native_results.join(
        benchmark_summary.select("corpus", "benchmark_accuracy"), "corpus", "left"
    )
    results_with_gap = project(comparison, "*", gap="benchmark_accuracy - accuracy")
    saved_results = sinks.write_and_read(
        results_with_gap, f"{output_dir}/native_results", "json", by=["corpus"]
    )
    native_summary = label_coverage.join(
        saved_results.drop("benchmark_accuracy"), "corpus", "left"
    )
    return project(
        benchmark_summary.join(native_summary, "corpus", "left"),
        benchmark_summary.columns,
        n_native="coalesce(n_native, 0)",
        n_unmapped="coalesce(n_unmapped, 0)",
        native_accuracy="accuracy",
        gap="gap",
        native_confusion="confusion",
    )


def evaluate_native_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: PairModel | str | None = None,
    premise_column: str = "sentence1",
    hypothesis_column: str = "sentence2",
    label_column: str = "gold_label",
    label_map: str | None = DEFAULT_LABEL_MAP,
    benchmark_result: str | None = None,
) -> DataFrame:
    """Evaluate each upload that has the given columns, and compute its gap to a benchmark result.

    ``benchmark_result`` is the path of a saved result; if none exists there, the gap is null.
    By default, the pooled test split is evaluated and saved first. Without a label map, labels must
    be class indices. Writes one JSON document per evaluated file to ``native_results``, and lists
    the remaining files, with their columns and unmapped labels, in ``skipped_files``.
    """
    tables = Tables(spark, data_dir)
    frozen_model = load_model(tables, model)
    output_dir = resolve_output_dir(spark, out_dir, "evaluate_native_files")
    columns = [premise_column, hypothesis_column, label_column]
    read_options = Reading.named(
        columns, tables.label_set.label_map(label_map), tables.n_classes
    )

    def evaluate(examples: DataFrame, *group_keys: str) -> DataFrame:
        return compute_metrics(
            predict(frozen_model, examples, tables.n_classes),
            group_keys,
            tables.classes,
        )

    def get_benchmark_accuracy() -> float | None:
        path = benchmark_result or f"{output_dir}/benchmark_result"
        if benchmark_result is None:
            test_df = tables.examples([TEST]).where("gold IS NOT NULL")
            sinks.write(to_metrics_results(evaluate(test_df)), path, "json")
        return _read_saved_accuracy(spark, path)

    assessed_files, benchmark_accuracy = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(
            assess_files(decode_files(tables.uploads()), read_options)
        ),
        get_benchmark_accuracy,
    )
    benchmark_expr = (
        "double(NULL)" if benchmark_accuracy is None else literal(benchmark_accuracy)
    )
    comparison_exprs = {
        "benchmark_accuracy": benchmark_expr,
        "gap": f"{benchmark_expr} - accuracy",
    }
    records = project(
        records_of(assessed_files.where(ACCEPTED), "file_id", "path"), "*", gold="label"
    )
    results = to_metrics_results(
        evaluate(records, "file_id", "path"), "file_id", "path", **comparison_exprs
    )
    saved_results, _ = run_concurrently(
        spark,
        lambda: sinks.write_and_read(results, f"{output_dir}/native_results", "json"),
        lambda: sinks.write(
            rejections(assessed_files), f"{output_dir}/skipped_files", "json"
        ),
    )
    counts = project(
        assessed_files.where("has_columns"),
        "file_id",
        n_examples="n_records",
        n_unmapped="n_records - size(array_compact(examples.gold))",
    )
    joined = counts.join(saved_results.select("file_id", "accuracy"), "file_id", "left")
    return project(
        joined, counts.columns, native_accuracy="accuracy", **comparison_exprs
    )


def evaluate_corpus_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files: Sequence[str] = (),
    model: PairModel | str | None = None,
    columns: Sequence[str] = (),
    label_map: str | None = None,
    benchmark_result: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Evaluate files of any size in place, and compute each file's gap to its corpus's test files.

    Pass ``files`` as CORPUS:SPLIT:PATH; by default, the files in ``corpus_files`` are evaluated.
    ``columns`` optionally names the premise, hypothesis and label columns, and a JSON ``label_map``
    the labels; by default, any known alias is accepted. Files with a rejection ``reason`` are
    skipped. ``benchmark_result`` is the path of a saved result to compare against instead.

    Publishes one release atomically: ``predictions`` as CSV with the source columns, ``results``
    with classification reports, each file's validation result in ``files``, and ``bad_labels``.
    """
    tables = Tables(spark, data_dir)
    frozen_model = load_model(tables, model)
    read_options = chosen_reading(tables, columns, label_map, allow_empty_text=True)
    saved_accuracy = benchmark_result and _read_saved_accuracy(spark, benchmark_result)
    output_dir = resolve_output_dir(spark, out_dir, "evaluate_corpus_files")
    with borrowed_files(tables, files) as (file_listing, stored_files), Release(
        spark, output_dir
    ) as release:
        split_files = SplitFiles(
            spark, stored_files, range_bytes, reading=read_options, keep_others=True
        )
        assessment = split_files.assess()
        records = split_files.records(assessment.file_ids())
        examples = project(records, "*", gold=read_options.class_of("label"))
        scored = checkpoint_dataframe(
            predict(frozen_model, examples, tables.n_classes).drop("logits")
        )
        scored = scored.join(file_listing.hint("broadcast"), "file_id")
        predictions = project(
            scored,
            [
                *CORPUS_SPLIT_KEY,
                "file_id",
                "idx",
                *PAIR_COLUMNS,
                "to_json(others) AS others",
                "gold",
            ],
            predicted_label="predicted",
        )
        file_metrics = checkpoint_dataframe(
            compute_metrics(scored, file_listing.columns, tables.classes)
        )
        comparison = _with_benchmark_accuracy(
            file_metrics, benchmark_result is None, saved_accuracy
        )
        comparison_exprs = {
            "benchmark_accuracy": "benchmark_accuracy",
            "gap": "benchmark_accuracy - accuracy",
        }
        results = to_metrics_results(
            comparison, *file_listing.columns, **comparison_exprs
        )
        validation_results = file_listing.join(assessment.verdicts, "file_id")
        release_dir = release.folder
        run_concurrently(
            spark,
            partial(sinks.write, results, f"{release_dir}/results", "json"),
            partial(
                sinks.write,
                predictions,
                f"{release_dir}/predictions",
                "csv",
                by=CORPUS_SPLIT_KEY,
            ),
            partial(sinks.write, validation_results, f"{release_dir}/files", "json"),
            partial(
                sinks.write, assessment.bad_labels, f"{release_dir}/bad_labels", "json"
            ),
        )
    scores = project(
        comparison, ["file_id", "accuracy"], **comparison_exprs, confusion="confusion"
    )
    file_statuses = validation_results.select(
        "file_id", *CORPUS_SPLIT_KEY, "reason", "n_records"
    )
    return file_statuses.join(scores, "file_id", "left")


def _with_benchmark_accuracy(
    file_metrics: DataFrame, use_test_files: bool, saved_accuracy: float | None
) -> DataFrame:
    """Add ``benchmark_accuracy``, either pooled over the corpus's test files or a saved value."""
    if not use_test_files:
        accuracy_expr = (
            "double(NULL)" if saved_accuracy is None else literal(saved_accuracy)
        )
        return project(file_metrics, "*", benchmark_accuracy=accuracy_expr)
    pooled_accuracy_expr = percent("sum(n_correct)", "sum(n)")
    test_accuracies = aggregate(
        file_metrics.where(f"split = '{TEST}'"),
        ["corpus"],
        benchmark_accuracy=pooled_accuracy_expr,
    )
    return file_metrics.join(test_accuracies, "corpus", "left")


def _read_saved_accuracy(spark: SparkSession, path: str) -> float | None:
    """Read the accuracy of the single result in a JSON document, array, JSON Lines or directory."""
    if not exists(spark, path):
        return None
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    results, decoder = [], json.JSONDecoder()
    for (text,) in files.where(r"value RLIKE r'\S'").take(2):
        while len(results) < 2 and (text := text.lstrip()):
            value, end = decoder.raw_decode(text)
            results += value if isinstance(value, list) else [value]
            text = text[end:]
    if len(results) > 1:
        raise ValueError(f"{path} holds several results: name the one to compare with")
    accuracy = results[0].get("accuracy") if results else None
    return None if accuracy is None else float(accuracy)
