"""Individual data quality checks that locate the violations the quality gate only counts."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CORPUS_SPLIT_KEY, TEXT_COLUMNS
from paireval.functions.labels import (
    class_from_alias,
    class_from_label_map,
    parse_integer_label,
)
from paireval.functions.text import is_blank
from paireval.operators.basics import aggregate, project
from paireval.operators.confusions import group_window_spec, fill_missing_classes
from paireval.operators.ordered import top_n_per_group
from paireval.settings import DEFAULT_LABEL_MAP
from paireval.sources.tables import Tables


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's count and share of the labelled examples in each split."""
    tables = Tables(spark, data_dir)
    # Unlabelled examples are not counted, but are kept so a fully unlabelled split still appears.
    keys = [*CORPUS_SPLIT_KEY, "coalesce(gold, 0) AS label_id"]
    counts_df = aggregate(tables.examples(), keys, n="count(gold)")
    counts_df = fill_missing_classes(
        counts_df, CORPUS_SPLIT_KEY, tables.n_classes, n="0"
    )
    return project(
        tables.label_set.named(counts_df, label_name="label_id"),
        [*CORPUS_SPLIT_KEY, "label_id", "label_name", "n"],
        share=f"try_divide(n, sum(n) {group_window_spec(CORPUS_SPLIT_KEY)})",
    )


def bad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each benchmark split's null and out-of-range labels, and list the invalid values."""
    tables = Tables(spark, data_dir)
    out_of_range = f"label NOT BETWEEN 0 AND {tables.n_classes - 1}"
    counts_df = aggregate(
        tables.read("benchmark_pairs"),
        CORPUS_SPLIT_KEY,
        n_rows="count(*)",
        n_null="count_if(label IS NULL)",
        n_out_of_range=f"count_if({out_of_range})",
        bad_values=f"sort_array(collect_set(label) FILTER (WHERE {out_of_range}))",
    )
    return project(counts_df, "*", passed="n_null + n_out_of_range = 0")


def empty_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs with an empty text, marking each text as ``null``, ``blank`` or ``ok``."""
    state_exprs = {
        f"{column}_state": f"IF({column} IS NULL, 'null', IF({is_blank(column)}, 'blank', 'ok'))"
        for column in TEXT_COLUMNS
    }
    invalid_df = (
        Tables(spark, data_dir).pairs().where(" OR ".join(map(is_blank, TEXT_COLUMNS)))
    )
    return project(invalid_df, [*CORPUS_SPLIT_KEY, "pair_id"], **state_exprs)


def split_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each split's row count with the manifest, and count short and surplus batches.

    A missing batch counts as short and a batch absent from the manifest as surplus. The two can
    cancel out in the split total.
    """
    tables = Tables(spark, data_dir)
    batch_key = [*CORPUS_SPLIT_KEY, "batch_id"]
    actual_df = project(
        tables.read("benchmark_pairs"), batch_key, actual="1L", expected="0L"
    )
    expected_df = project(
        tables.read("batch_manifest"), batch_key, actual="0L", expected="expected_rows"
    )
    batch_counts_df = aggregate(
        actual_df.union(expected_df),
        batch_key,
        actual="sum(actual)",
        expected="sum(expected)",
    )
    return aggregate(
        batch_counts_df,
        CORPUS_SPLIT_KEY,
        actual_rows="sum(actual)",
        expected_rows="sum(expected)",
        sizes_match="sum(actual) = sum(expected)",
        short_batches="count_if(actual < expected)",
        surplus_batches="count_if(actual > expected)",
    )


def label_spellings(
    spark: SparkSession, data_dir: str, *, label_map: str = DEFAULT_LABEL_MAP
) -> DataFrame:
    """List each distinct native label and how it parses by alias, by exact map and as an integer."""
    tables = Tables(spark, data_dir)
    spellings_df = aggregate(
        tables.read("native_pairs"),
        ["coalesce(label, '') AS spelling"],
        n_rows="count(*)",
    )
    return project(
        spellings_df,
        "*",
        by_alias=class_from_alias("spelling", tables.label_aliases),
        by_map=class_from_label_map(
            "spelling", tables.label_set.label_map(label_map), tables.n_classes
        ),
        by_integer=parse_integer_label("spelling"),
    )


def unmapped_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    label_map: str = DEFAULT_LABEL_MAP,
    examples: int = 5,
) -> DataFrame:
    """Count each corpus's native labels not covered by a JSON label map, and list the first few."""
    tables = Tables(spark, data_dir)
    label_map = tables.label_set.label_map(label_map)
    is_unmapped = (
        f"{class_from_label_map('label', label_map, tables.n_classes)} IS NULL"
    )
    native_df = tables.read("native_pairs").selectExpr("corpus", "pair_id", "label")
    counts_df = aggregate(
        native_df,
        ["corpus"],
        n_rows="count(*)",
        n_unmapped=f"count_if({is_unmapped})",
        n_spellings=f"count(DISTINCT IF({is_unmapped}, label, NULL))",
    )
    examples_df = aggregate(
        top_n_per_group(native_df.where(is_unmapped), ["corpus"], "pair_id", examples),
        ["corpus"],
        shown="sort_array(collect_list(struct(pair_id, label)))",
    )
    return project(
        counts_df.join(examples_df, "corpus", "left"),
        counts_df.columns,
        example_ids="coalesce(shown.pair_id, array())",
        example_labels="coalesce(shown.label, array())",
    )
