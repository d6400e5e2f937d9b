"""Jobs that upsert, validate and export per-example predictions."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import (
    CHECKPOINT_KEY,
    CORPUS_SPLIT_KEY,
    EVALUATION_KEY,
    EVALUATION_SPLITS,
    NATIVE_TEST,
    TEXT_COLUMNS,
)
from paireval.functions.labels import class_from_alias
from paireval.functions.logits import (
    argmax,
    is_valid_logits,
    aggregate_logits_by,
    prediction,
)
from paireval.operators.basics import aggregate, project
from paireval.operators.ordered import ORDER_BY_PAIR_ID, with_row_index_for_wide_rows
from paireval.operators.predictions import (
    to_prediction_details,
    get_latest_attempts,
    get_scored_pairs,
)
from paireval.operators.text import normalise
from paireval.sources import sinks
from paireval.sources.aligned import JOIN_KEYS, AlignedStore, AlignedTables, open_tables
from paireval.sources.keyed_table import (
    KeyedTable,
    range_partitioning,
    split_into_increments,
)
from paireval.sources.tables import SCHEMAS, Tables
from paireval.storage import resolve_output_dir

_NATIVE_PREDICTIONS_SCHEMA = (
    f"run_id BIGINT, step INT, {SCHEMAS['native_pairs']}, gold INT, predicted_label INT"
)


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts, gold and predicted classes, and probabilities of each scored pair.

    ``idx`` is the row index within each evaluation, ordered by ``pair_id``.
    """
    tables = open_tables(spark, data_dir)
    labelled = tables.examples(EVALUATION_SPLITS, spread=True).where("gold IS NOT NULL")
    scored = get_scored_pairs(
        tables.read("model_logits"), normalise(labelled), tables.n_classes
    )
    indexed = with_row_index_for_wide_rows(scored, EVALUATION_KEY, ORDER_BY_PAIR_ID)
    return to_prediction_details(
        indexed, tables.classes, *EVALUATION_KEY, "pair_id", "idx"
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each evaluation has exactly one valid prediction per expected example.

    The expected examples are the evaluated split of the run's registered corpus. An unregistered
    run has no expected examples.
    """
    tables = open_tables(spark, data_dir)
    examples = tables.pairs(EVALUATION_SPLITS).selectExpr(*CORPUS_SPLIT_KEY, "pair_id")
    latest_attempts = get_latest_attempts(tables.read("model_logits"), tables.n_classes)
    counts_by_corpus = aggregate(
        latest_attempts.join(examples, ["split", "pair_id"], "left"),
        [*EVALUATION_KEY, "corpus AS origin"],
        n="count(*)",
        n_unusable="count_if(predicted IS NULL)",
    )
    evaluations = aggregate(
        counts_by_corpus.join(tables.read("training_runs"), "run_id", "left"),
        [*EVALUATION_KEY, "corpus"],
        n_predicted="sum(n)",
        n_matched="sum(IF(origin = corpus, n, 0))",
        n_unusable="sum(IF(origin = corpus, n_unusable, 0))",
    )
    split_sizes = aggregate(examples, CORPUS_SPLIT_KEY, set_size="count(*)")
    counts = project(
        evaluations.join(split_sizes, list(CORPUS_SPLIT_KEY), "left"),
        EVALUATION_KEY,
        n_expected="coalesce(set_size, 0)",
        n_predicted="n_predicted",
        n_missing="coalesce(set_size, 0) - n_matched",
        n_unexpected="n_predicted - n_matched",
        n_unusable="n_unusable",
    )
    return project(counts, "*", aligned="n_missing + n_unexpected + n_unusable = 0")


def store_aligned_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write logits and examples bucketed by pair, so downstream joins avoid a shuffle.

    If ``out_dir`` is the data directory, all jobs in this package read its ``aligned`` store while
    it is up to date. A rerun appends only new logits files. Returns each pair's latest prediction
    and gold label, read from the store; either is null if missing.
    """
    output_dir = resolve_output_dir(spark, out_dir, "store_aligned_predictions")
    store = AlignedStore(Tables(spark, data_dir), output_dir)
    store.refresh(n_buckets)
    tables = AlignedTables(store)
    latest_attempts = get_latest_attempts(tables.read("model_logits"), tables.n_classes)
    return project(
        latest_attempts.join(tables.examples(EVALUATION_SPLITS), JOIN_KEYS, "left"),
        [
            *EVALUATION_KEY,
            "pair_id",
            "corpus",
            "gold AS gold_label_id",
            "predicted AS pred_label_id",
        ],
    )


def rescoring_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logits and predictions of each pair's first and last valid scoring attempts."""
    tables = open_tables(spark, data_dir)
    valid_attempt_expr = (
        f"IF({is_valid_logits('logits', tables.n_classes)}, attempt, NULL)"
    )
    pairs = aggregate(
        project(tables.read("model_logits"), "*", usable_attempt=valid_attempt_expr),
        [*EVALUATION_KEY, "pair_id"],
        rescored="min(usable_attempt) < max(usable_attempt)",
        earliest=aggregate_logits_by("min_by", "usable_attempt", tables.n_classes),
        latest=aggregate_logits_by("max_by", "usable_attempt", tables.n_classes),
    )
    abs_diffs_expr = "zip_with(latest, earliest, (new, old) -> abs(new - old))"
    return aggregate(
        project(pairs, "*", change=f"IF(rescored, array_max({abs_diffs_expr}), NULL)"),
        EVALUATION_KEY,
        n_rescored="count_if(rescored)",
        n_logits_changed="count_if(change > 0)",
        n_prediction_changed=f"count_if(rescored AND {argmax('earliest')} <> {argmax('latest')})",
        max_change="max(change)",
    )


def upsert_latest_logits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_increments: int = 3,
) -> DataFrame:
    """Incrementally upsert logits, keeping the highest attempt for each evaluation and pair.

    The ``latest_logits`` table is partitioned by evaluation and pair ID range. Each increment
    appends files to the affected partitions without rewriting existing files.
    """
    tables = Tables(spark, data_dir)
    prediction_expr = prediction("logits", tables.n_classes)
    predictions = project(
        tables.read("model_logits"), "*", predicted_label=prediction_expr
    )
    target_table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'upsert_latest_logits')}/latest_logits",
        predictions.schema,
        keys=[*EVALUATION_KEY, "pair_id"],
        version=["attempt"],
        folders={column: column for column in EVALUATION_KEY}
        | range_partitioning("pair_id", bits=24),
    )
    for increment in split_into_increments(predictions, "scored_at", n_increments):
        target_table.merge(increment)
    return target_table.read()


def export_native_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each checkpoint's native predictions to CSV, including all source columns.

    Writes ``native_predictions``, partitioned by checkpoint, and returns the rows read back from
    it. Source values survive the round trip, except that empty strings are read back as null.
    """
    predictions = native_predictions(open_tables(spark, data_dir))
    path = f"{resolve_output_dir(spark, out_dir, 'export_native_predictions')}/native_predictions"
    sinks.write(predictions, path, "csv", by=CHECKPOINT_KEY)
    return sinks.read(spark, path, _NATIVE_PREDICTIONS_SCHEMA, "csv", by=CHECKPOINT_KEY)


def native_predictions(tables: Tables) -> DataFrame:
    """Return each native pair's source columns followed by its latest prediction per checkpoint."""
    logits = tables.read("model_logits").where(f"split = '{NATIVE_TEST}'")
    latest_attempts = get_latest_attempts(logits, tables.n_classes)
    metadata_columns = ["genre", "annotator", "annotated_at"]
    return project(
        latest_attempts.join(tables.collection([NATIVE_TEST]), JOIN_KEYS),
        [
            *CHECKPOINT_KEY,
            "pair_id",
            "corpus",
            *TEXT_COLUMNS,
            "typed_label AS label",
            *metadata_columns,
        ],
        gold=class_from_alias("typed_label", tables.label_aliases),
        predicted_label="predicted",
    )
