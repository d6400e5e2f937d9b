"""Streaming jobs that validate and score incoming pairs."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import BENCHMARK_SPLITS, CORPUS_SPLIT_KEY, TEXT_COLUMNS, TRAIN
from paireval.functions.labels import (
    class_from_alias,
    class_from_integer,
    class_name,
    example_rejection_reason,
)
from paireval.functions.logits import softmax
from paireval.functions.times import utc_date
from paireval.models.frozen import PairModel, predict
from paireval.models.trained import load_model
from paireval.operators.basics import aggregate, project
from paireval.operators.integrity import published_sizes
from paireval.operators.overlap import PAIR_DIGEST_EXPR
from paireval.operators.script import MEAN_RATIO_EXPR, passes, with_script_ratios
from paireval.operators.text import normalise
from paireval.settings import ScriptRule
from paireval.sources import sinks
from paireval.sources.keyed_table import hash_partitioning
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir
from paireval.streaming.runner import (
    build_append_writer,
    run_streams,
    build_update_writer,
    versioned_table,
)


def stream_native_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming hand-labelled pairs, and return the union of accepted and rejected rows.

    Valid rows are appended to ``accepted``. Rows with an invalid label or empty text go to
    ``quarantine``, where the ``raw`` column holds the original record.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "stream_native_intake")
    labelled_df = project(
        tables.stream("native_pairs"),
        ["pair_id", "corpus", *TEXT_COLUMNS],
        label_id=class_from_alias("label", tables.label_aliases),
        annotated_on=utc_date("annotated_at"),
        raw="struct(*)",
    )
    validated_df = project(
        labelled_df,
        "*",
        status=f"coalesce({example_rejection_reason('label_id')}, 'accepted')",
    )
    accepted_df = normalise(validated_df.where("status = 'accepted'")).drop("raw")
    rejected_df = normalise(validated_df.where("status <> 'accepted'"))
    run_streams(
        spark,
        output_dir,
        every,
        accepted=build_append_writer(accepted_df, f"{output_dir}/accepted"),
        quarantine=build_append_writer(rejected_df, f"{output_dir}/quarantine"),
    )
    saved_accepted_df = sinks.read(spark, f"{output_dir}/accepted", accepted_df.schema)
    return saved_accepted_df.union(
        sinks.read(spark, f"{output_dir}/quarantine", accepted_df.schema)
    )


def stream_score_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: PairModel | str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming native pairs, appending the class and probabilities to ``predictions``."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "stream_score_pairs")
    pairs_df = normalise(tables.stream("native_pairs"))
    predictions_df = project(
        predict(load_model(tables, model), pairs_df, tables.n_classes),
        ["pair_id", "corpus"],
        pred_label=class_name("predicted", tables.classes),
        probabilities=softmax("logits", tables.n_classes),
    )
    run_streams(
        spark,
        output_dir,
        every,
        predictions=build_append_writer(predictions_df, f"{output_dir}/predictions"),
    )
    return sinks.read(spark, f"{output_dir}/predictions", predictions_df.schema)


def stream_split_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    script: ScriptRule = ScriptRule(),
    every: str | None = None,
) -> DataFrame:
    """Upsert each split's row count, label, text and script check results into ``split_status``.

    A split is ``ready`` once its row count matches the manifest and all checks pass.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "stream_split_gate")
    split_stats_df = aggregate(
        with_script_ratios(_read_benchmark_stream(tables), script),
        CORPUS_SPLIT_KEY,
        n_rows="count(*)",
        n_bad_labels=f"count_if({class_from_integer('label', tables.n_classes)} IS NULL)",
        n_empty="count_if(premise = '' OR hypothesis = '')",
        mean_ratio=MEAN_RATIO_EXPR,
    )

    def with_readiness(stats_df: DataFrame) -> DataFrame:
        expected_counts_df = published_sizes(tables.read("batch_manifest"))
        return project(
            stats_df.join(expected_counts_df, list(CORPUS_SPLIT_KEY), "left"),
            stats_df.columns,
            rows_outstanding="coalesce(expected_rows, 0) - n_rows",
            ready=f"""n_rows <=> expected_rows AND n_bad_labels + n_empty = 0
                AND {passes("mean_ratio", script)}""",
        )

    partitioning = {"corpus": "corpus"}
    status_table = versioned_table(
        with_readiness(split_stats_df),
        f"{output_dir}/split_status",
        CORPUS_SPLIT_KEY,
        partitioning,
    )
    writer = build_update_writer(
        split_stats_df, lambda batch_df: status_table.merge(with_readiness(batch_df))
    )
    run_streams(spark, output_dir, every, split_status=writer)
    metric_columns = (
        "n_rows",
        "rows_outstanding",
        "n_bad_labels",
        "n_empty",
        "mean_ratio",
    )
    return status_table.read().selectExpr(*CORPUS_SPLIT_KEY, *metric_columns, "ready")


def stream_leakage_watch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert a pair into ``leaks`` as soon as it appears in both train and an evaluation split.

    The state holds a digest and five numbers per distinct pair, and is never evicted. Unless
    ``buckets`` is given, the bucket count is sized for 0.1% of the current input size.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "stream_leakage_watch")
    pair_counts_df = aggregate(
        _read_benchmark_stream(tables),
        ["corpus", f"{PAIR_DIGEST_EXPR} AS digest"],
        first_train_id=f"min(IF(split = '{TRAIN}', pair_id, NULL))",
        first_eval_id=f"min(IF(split <> '{TRAIN}', pair_id, NULL))",
        **{f"n_{split}": f"count_if(split = '{split}')" for split in BENCHMARK_SPLITS},
    )
    leaked_df = pair_counts_df.where(
        "first_train_id IS NOT NULL AND first_eval_id IS NOT NULL"
    )
    partitioning = hash_partitioning(
        "digest", tables.size("benchmark_pairs") // 1000, buckets
    )
    leaks_table = versioned_table(
        leaked_df, f"{output_dir}/leaks", ["corpus", "digest"], partitioning
    )
    run_streams(
        spark,
        output_dir,
        every,
        leaks=build_update_writer(leaked_df, leaks_table.merge),
    )
    return leaks_table.read().drop("digest", "batch_id")


def _read_benchmark_stream(tables: Tables) -> DataFrame:
    return normalise(tables.stream("benchmark_pairs", spread=True))
