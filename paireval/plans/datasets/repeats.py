"""Duplicate pair detection and distinct counts within each split."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CORPUS_SPLIT_KEY, MAX_UNROLLED_CLASSES
from paireval.functions.text import pair_key
from paireval.operators.basics import aggregate, project
from paireval.operators.joins import broadcast_if_small
from paireval.operators.overlap import PAIR_DIGEST_EXPR, PREMISE_DIGEST_EXPR
from paireval.operators.text import normalise
from paireval.sources.tables import Tables

# The relative standard error is 1 / sqrt(_NUM_REGISTERS), about 0.4%.
_NUM_REGISTERS = 1 << 16


def unique_pairs(
    spark: SparkSession, data_dir: str, *, corpus: str | None = None
) -> DataFrame:
    """Count distinct raw pairs, normalised pairs and premises per split."""
    pairs = Tables(spark, data_dir, corpus).pairs(spread=True)
    counts = aggregate(
        normalise(project(pairs, "*", raw_digest=PAIR_DIGEST_EXPR)),
        CORPUS_SPLIT_KEY,
        n_rows="count(*)",
        unique_raw="count(DISTINCT raw_digest)",
        unique_pairs=f"count(DISTINCT {PAIR_DIGEST_EXPR})",
        unique_premises=f"count(DISTINCT {PREMISE_DIGEST_EXPR})",
    )
    return project(counts, "*", n_repeats="n_rows - unique_pairs")


def approx_unique_pairs(
    spark: SparkSession, data_dir: str, *, corpus: str | None = None
) -> DataFrame:
    """Estimate distinct pairs and premises per split, and per corpus as split ``all``.

    Each text is hashed to a register and a value in [0, 1), and each register keeps its minimum.
    With ``k`` non-empty registers, and empty ones counted as 1, the maximum likelihood estimate is
    ``k`` divided by the mean register value. Only registers are shuffled. They depend only on the
    set of distinct texts, so duplicates and input partitioning do not affect the estimate.
    """
    pairs = Tables(spark, data_dir, corpus).pairs(normalised=True)
    hashes_expr = (
        "stack(2, true, xxhash64(premise, hypothesis), false, xxhash64(premise))"
    )
    hashed = pairs.selectExpr(*CORPUS_SPLIT_KEY, f"{hashes_expr} AS (of_pair, hash)")
    register_key = ["of_pair", f"pmod(hash, {_NUM_REGISTERS}) AS register"]
    min_hash_expr = "min(shiftrightunsigned(hash, 32))"
    split_registers = aggregate(
        hashed, [*CORPUS_SPLIT_KEY, *register_key], n="count(*)", lowest=min_hash_expr
    )
    registers = aggregate(
        project(split_registers, "*", scope="explode(array(split, 'all'))"),
        ["corpus", "scope AS split", "of_pair", "register"],
        n="sum(n)",
        lowest="min(lowest)",
    )

    def cardinality_expr(condition: str) -> str:
        n_used = f"count_if({condition})"
        value_sum = f"sum(IF({condition}, lowest, 0)) / {1 << 32}"
        return f"bigint(rint({_NUM_REGISTERS} * {n_used} / ({value_sum} + {_NUM_REGISTERS} - {n_used})))"

    return aggregate(
        registers,
        CORPUS_SPLIT_KEY,
        n_rows="sum(IF(of_pair, n, 0))",
        unique_pairs=cardinality_expr("of_pair"),
        unique_premises=cardinality_expr("NOT of_pair"),
    )


def duplicate_pairs(
    spark: SparkSession, data_dir: str, *, corpus: str | None = None
) -> DataFrame:
    """List duplicate pairs within each split, and flag those with conflicting labels.

    Duplicates are grouped by digest, and texts are joined back only for each group's first pair.
    """
    tables = Tables(spark, data_dir, corpus)
    if tables.n_classes <= MAX_UNROLLED_CLASSES:
        classes_agg = "coalesce(bit_or(shiftleft(1, gold)), 0)"
        labels_expr = f"filter(sequence(0, {MAX_UNROLLED_CLASSES - 1}), k -> getbit(classes_seen, k) = 1)"
    else:
        classes_agg = "collect_set(gold)"
        labels_expr = "sort_array(classes_seen)"
    groups = aggregate(
        tables.examples(normalised=True),
        [*CORPUS_SPLIT_KEY, f"{PAIR_DIGEST_EXPR} AS digest"],
        pair_id="min(pair_id)",
        n_rows="count(*)",
        classes_seen=classes_agg,
    )
    duplicates = broadcast_if_small(groups.where("n_rows > 1").drop("corpus", "digest"))
    return project(
        normalise(tables.pairs().join(duplicates, ["split", "pair_id"])),
        CORPUS_SPLIT_KEY,
        first_pair_id="pair_id",
        pair_key=pair_key("premise", "hypothesis"),
        n_rows="n_rows",
        gold_labels=labels_expr,
        conflicting=f"size({labels_expr}) > 1",
    )
