"""Language checks based on the Unicode script of each text's letters."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CORPUS_SPLIT_KEY
from paireval.functions.text import SCRIPT_BLOCK_SIZE, letter_runs
from paireval.operators.basics import aggregate, project
from paireval.operators.sampling import sample_per_group
from paireval.operators.script import (
    is_pure,
    compute_script_statistics,
    with_script_ratios,
)
from paireval.operators.text import normalise
from paireval.settings import ScriptRule
from paireval.sources.tables import Tables


def script_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus: str | None = None,
    script: ScriptRule = ScriptRule(),
) -> DataFrame:
    """Compute each text's fraction of letters in the expected script, to find untranslated rows."""
    ratios = with_script_ratios(
        Tables(spark, data_dir, corpus).pairs(normalised=True), script
    )
    return project(
        ratios,
        [*CORPUS_SPLIT_KEY, "pair_id", "premise_ratio", "hypothesis_ratio"],
        in_script=is_pure(script),
    )


def script_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus: str | None = None,
    script: ScriptRule = ScriptRule(),
) -> DataFrame:
    """Check that each split is written in the expected script, using all rows."""
    pairs = Tables(spark, data_dir, corpus).pairs(normalised=True)
    return compute_script_statistics(pairs, CORPUS_SPLIT_KEY, script)


def sampled_script_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus: str | None = None,
    script: ScriptRule = ScriptRule(),
    size: int = 3_000,
    seed: int = 42,
) -> DataFrame:
    """Check each split's script on a deterministic sample; only sampled texts are processed."""
    sampled = sample_per_group(
        Tables(spark, data_dir, corpus).pairs(), CORPUS_SPLIT_KEY, size, seed
    )
    statistics = compute_script_statistics(normalise(sampled), CORPUS_SPLIT_KEY, script)
    return statistics.withColumnRenamed("n_rows", "sampled_rows")


def script_block_profile(
    spark: SparkSession, data_dir: str, *, corpus: str | None = None
) -> DataFrame:
    """Count each split's letters by block of 128 code points, to identify its dominant script."""
    pairs = Tables(spark, data_dir, corpus).pairs(normalised=True)
    runs = project(
        pairs, CORPUS_SPLIT_KEY, run=f"explode({letter_runs('premise || hypothesis')})"
    )
    block_start = f"ascii(run) - ascii(run) % {SCRIPT_BLOCK_SIZE} AS block_start"
    block_counts = aggregate(
        runs, [*CORPUS_SPLIT_KEY, block_start], n_letters="sum(length(run))"
    )
    split_window = "PARTITION BY corpus, split"
    return project(
        block_counts,
        "*",
        share=f"n_letters / sum(n_letters) OVER ({split_window})",
        dominant=f"row_number() OVER ({split_window} ORDER BY n_letters DESC, block_start) = 1",
    )
