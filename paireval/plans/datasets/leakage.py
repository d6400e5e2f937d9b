"""Detect and remove leakage between splits.

Pairs are matched on normalised text within each corpus, ignoring labels.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from paireval import storage
from paireval.domain import (
    BENCHMARK_SPLITS,
    CORPUS_SPLIT_KEY,
    EVALUATION_SPLITS,
    NATIVE_TEST,
    PAIR_COLUMNS,
    SPLITS,
    TRAIN,
)
from paireval.operators import bloom
from paireval.operators.basics import aggregate, project
from paireval.operators.joins import broadcast_if_small
from paireval.operators.overlap import (
    PAIR_DIGEST_EXPR,
    SPLIT_MASK_EXPR,
    unpivot_digests,
    find_overlapping_ids,
    mask_contains_splits,
    find_matching_pairs,
    with_digests,
)
from paireval.sources import sinks
from paireval.sources.tables import Tables

_PREFILTER_KEY_EXPR = "xxhash64(corpus, premise, hypothesis)"


def pair_overlap(
    spark: SparkSession, data_dir: str, *, corpus: str | None = None
) -> DataFrame:
    """Count distinct pairs shared by every two splits. Any overlap with train fails the corpus."""
    pairs = Tables(spark, data_dir, corpus).pairs(normalised=True)
    split_masks_df = aggregate(
        pairs, ["corpus", PAIR_DIGEST_EXPR], seen=SPLIT_MASK_EXPR
    )
    overlap_structs = ", ".join(f"""struct(
            '{a}' AS split_a, '{b}' AS split_b, count_if({mask_contains_splits("seen", a, b)}) AS n_shared,
            {mask_contains_splits("bit_or(seen)", a, b)} AS both_exist
        )""" for a, b in combinations(SPLITS, 2))
    corpora_df = aggregate(
        split_masks_df,
        ["corpus"],
        overlaps=f"array({overlap_structs})",
        leaks=f"bool_or({mask_contains_splits('seen', TRAIN)} AND bit_count(seen) > 1)",
    )
    return project(
        corpora_df.selectExpr("corpus", "leaks", "inline(overlaps)").where(
            "both_exist"
        ),
        ["corpus", "split_a", "split_b", "n_shared"],
        contaminating=f"split_a = '{TRAIN}' AND n_shared > 0",
        verdict="IF(leaks, 'FAIL', 'PASS')",
    )


def native_overlap(
    spark: SparkSession, data_dir: str, *, corpus: str | None = None
) -> DataFrame:
    """Count, per benchmark split, the native rows whose premise or full pair also occurs in it."""
    digests_df = aggregate(
        unpivot_digests(
            with_digests(Tables(spark, data_dir, corpus).pairs(normalised=True)),
            "split",
        ),
        ["corpus", "level", "key"],
        seen=SPLIT_MASK_EXPR,
        n_native=f"count_if(split = '{NATIVE_TEST}')",
    )

    def count_matches(level: str, split: str) -> str:
        return f"sum(IF(level = '{level}' AND {mask_contains_splits('seen', split)}, n_native, 0))"

    split_structs = ", ".join(f"""struct(
            '{split}' AS split, {count_matches("pair", NATIVE_TEST)} AS n_native,
            {count_matches("premise", split)} AS premise_matches, {count_matches("pair", split)} AS pair_matches
        )""" for split in BENCHMARK_SPLITS)
    corpora_df = aggregate(
        digests_df.where("n_native > 0"), ["corpus"], splits=f"array({split_structs})"
    )
    return corpora_df.selectExpr("corpus", "inline(splits)")


def contaminated_rows(
    spark: SparkSession, data_dir: str, *, corpus: str | None = None
) -> DataFrame:
    """List evaluation rows whose pair also occurs in train, with the lowest matching train id."""
    tables = Tables(spark, data_dir, corpus)
    leaked_df = find_matching_pairs(
        tables.pairs(EVALUATION_SPLITS, normalised=True),
        tables.pairs([TRAIN], normalised=True),
    )
    column_aliases = {"n_train_rows": "n_matches", "first_train_id": "first_match_id"}
    return project(leaked_df, [*CORPUS_SPLIT_KEY, "pair_id"], **column_aliases)


def decontaminate_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    corpus: str | None = None,
) -> DataFrame:
    """Remove all training rows whose pair occurs in an evaluation split, leaving those splits intact.

    Writes the unmodified rows to ``train/outcome=kept`` and ``train/outcome=removed``, partitioned
    by corpus, and returns the kept rows. Matching uses digests, so texts are shuffled only if there
    are too many leaked ids to broadcast. If ``corpus`` is set, only its partitions are overwritten.
    """
    tables = Tables(spark, data_dir, corpus)
    leaked_ids_df = find_overlapping_ids(
        tables.pairs([TRAIN], normalised=True),
        tables.pairs(EVALUATION_SPLITS, normalised=True),
    )
    leak_flags_df = broadcast_if_small(project(leaked_ids_df, "pair_id", leaked="true"))
    train_df = tables.read("benchmark_pairs").where(f"split = '{TRAIN}'")
    flagged_df = project(
        train_df.join(leak_flags_df, "pair_id", "left"),
        ["pair_id", "corpus", *PAIR_COLUMNS],
        outcome="IF(leaked, 'removed', 'kept')",
    )
    path = f"{storage.resolve_output_dir(spark, out_dir, 'decontaminate_train')}/train"
    saved_df = sinks.write_and_read(
        flagged_df, path, by=["outcome", "corpus"], only=tables.scope
    )
    return saved_df.where("outcome = 'kept'").drop("outcome")


def approx_leakage_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    summary: str | None = None,
) -> DataFrame:
    """Flag evaluation rows that may occur in train, using a Bloom filter that stores no text.

    There are no false negatives, and the false positive rate is about 3 in 10,000. The filter uses
    under three bytes per training row and is saved to ``train_summary``. Pass that directory as
    ``summary`` to reuse the filter without reading the training rows.
    """
    tables = Tables(spark, data_dir)
    if summary is None:
        summary = f"{storage.resolve_output_dir(spark, out_dir, 'approx_leakage_screen')}/train_summary"
        n_blocks = bloom.estimate_num_blocks(tables.pairs([TRAIN]).count())
        train_keys_df = project(
            tables.pairs([TRAIN], normalised=True), key=_PREFILTER_KEY_EXPR
        )
        sinks.write(
            bloom.build_filter(train_keys_df, n_blocks), f"{summary}/blocks-{n_blocks}"
        )
        storage.write_json_file(
            spark, f"{summary}/summary.json", {"n_blocks": n_blocks}
        )

    n_blocks = storage.read_json_file(spark, f"{summary}/summary.json")["n_blocks"]
    bloom_filter = spark.read.parquet(f"{summary}/blocks-{n_blocks}")
    pairs = tables.pairs(EVALUATION_SPLITS, normalised=True)
    probe_df = project(pairs, [*CORPUS_SPLIT_KEY, "pair_id"], key=_PREFILTER_KEY_EXPR)
    flagged_df = bloom.probe_filter(probe_df, bloom_filter, n_blocks)
    return project(flagged_df, [*CORPUS_SPLIT_KEY, "pair_id"], suspect="maybe_present")
