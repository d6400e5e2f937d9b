"""Jobs that combine, export, limit and sample splits."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paireval.domain import CORPUS_SPLIT_KEY, PAIR_COLUMNS, TEXT_COLUMNS, TRAIN
from paireval.functions.labels import class_from_integer, example_rejection_reason
from paireval.functions.literals import literal
from paireval.operators.basics import run_concurrently, collect_bounded, project
from paireval.operators.ordered import (
    ORDER_BY_PAIR_ID,
    first_n_per_group,
    with_row_index,
)
from paireval.operators.sampling import sample_per_group
from paireval.operators.text import normalise
from paireval.sources import sinks
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir

MAX_EXPORTED_SPLITS = 100_000

_EXPORT_SCHEMA = (
    "corpus STRING, split STRING, premise STRING, hypothesis STRING, label BIGINT"
)


def combine_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all splits and the native set, adding a row index and class names.

    ``idx`` is a contiguous, zero-based index ordered by ``pair_id`` within each corpus and split.
    """
    tables = Tables(spark, data_dir)
    tables.check_columns("benchmark_pairs", "native_pairs")
    indexed = with_row_index(tables.examples(), CORPUS_SPLIT_KEY, ORDER_BY_PAIR_ID)
    examples = project(
        indexed, [*CORPUS_SPLIT_KEY, "pair_id", "idx", *TEXT_COLUMNS], label_id="gold"
    )
    return tables.label_set.named(examples, label_name="label_id")


def export_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the benchmark as normalised three-column Parquet, ready for training.

    Output goes to ``splits``, partitioned by corpus and split. An existing partition is replaced
    only once the new one is complete. Rows with an invalid label or an empty text are written
    unchanged to ``quarantine``. Returns the exported splits, read back from storage. Fails before
    writing anything if there are more than ``MAX_EXPORTED_SPLITS`` partitions.
    """
    tables = Tables(spark, data_dir)
    splits = tables.read("benchmark_pairs").select(*CORPUS_SPLIT_KEY).distinct()
    splits = collect_bounded(
        splits, MAX_EXPORTED_SPLITS, "the list of splits"
    ).to_pylist()
    output_dir = resolve_output_dir(spark, out_dir, "export_splits")
    splits_path = f"{output_dir}/splits"
    reason_expr = example_rejection_reason(
        class_from_integer("label", tables.n_classes)
    )
    valid = tables.read("benchmark_pairs", spread=True).where(f"{reason_expr} IS NULL")
    rejected = project(tables.read("benchmark_pairs"), "*", reason=reason_expr).dropna(
        subset="reason"
    )
    exported = normalise(valid).selectExpr(*CORPUS_SPLIT_KEY, *PAIR_COLUMNS)

    observation = Observation()
    observed = exported.observe(
        observation, F.expr("collect_set(array(corpus, split)) AS splits")
    )
    run_concurrently(
        spark,
        lambda: sinks.write(
            observed, splits_path, by=CORPUS_SPLIT_KEY, keep_others=True
        ),
        lambda: sinks.write(rejected, f"{output_dir}/quarantine"),
    )
    written_splits = set(map(tuple, observation.get["splits"]))
    for split in splits:
        if tuple(split.values()) not in written_splits:
            sinks.clear_partition(exported, splits_path, split)
    return read_exported_splits(spark, output_dir, written_splits)


def read_exported_splits(
    spark: SparkSession, out_dir: str, splits: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read the given ``(corpus, split)`` partitions of an export into one DataFrame."""
    exported = sinks.read(
        spark, f"{out_dir}/splits", _EXPORT_SCHEMA, by=CORPUS_SPLIT_KEY
    )
    predicates = (
        f"corpus = {literal(corpus)} AND split = {literal(split)}"
        for corpus, split in splits
    )
    return exported.where(" OR ".join(predicates) or "false")


def first_n_cap(spark: SparkSession, data_dir: str, *, size: int = 2_000) -> DataFrame:
    """Return each corpus's first ``size`` training rows by ``pair_id``, for a smoke test."""
    train = Tables(spark, data_dir).read("benchmark_pairs").where(f"split = '{TRAIN}'")
    capped = first_n_per_group(train, ["corpus"], ORDER_BY_PAIR_ID, size)
    return capped.selectExpr("corpus", "pair_id", "idx", *PAIR_COLUMNS)


def seeded_sample(
    spark: SparkSession, data_dir: str, *, size: int = 1_000, seed: int = 42
) -> DataFrame:
    """Draw a deterministic, fixed-size sample from each benchmark split, without replacement."""
    pairs = Tables(spark, data_dir).read("benchmark_pairs")
    sampled = sample_per_group(pairs, CORPUS_SPLIT_KEY, size, seed)
    return sampled.selectExpr(*CORPUS_SPLIT_KEY, "pair_id", *PAIR_COLUMNS)
