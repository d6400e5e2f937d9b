"""Error analysis: common confusions, misclassified pairs and accuracy breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import (
    CORPUS_SPLIT_KEY,
    EVALUATION_KEY,
    EVALUATION_SPLITS,
    LENGTH_BUDGET,
    NATIVE_TEST,
    TEXT_COLUMNS,
    TRAIN,
)
from paireval.functions.numbers import percent
from paireval.functions.text import trim_and_lower, word_count
from paireval.operators.basics import aggregate, project
from paireval.operators.joins import broadcast_if_small
from paireval.operators.ordered import top_n_per_group
from paireval.operators.overlap import unpivot_digests, with_digests
from paireval.operators.predictions import get_scored_pairs
from paireval.operators.script import is_pure, with_script_ratios
from paireval.plans.results.scored import read_class_scores, read_scored_pairs
from paireval.settings import ScriptRule
from paireval.sources.aligned import open_tables

_COUNT_AGGREGATES = {"n": "count(*)", "n_correct": "count_if(predicted = gold)"}


def top_confusions(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """Return each evaluation's most frequent confusions, with their share of the gold class."""
    tables = open_tables(spark, data_dir)
    cells = project(read_class_scores(tables), ["*", "inline(confusions)"])
    error_cells = cells.where("label_id <> predicted")
    top_cells = top_n_per_group(
        error_cells, EVALUATION_KEY, "n DESC, label_id, predicted", top
    )
    return project(
        tables.label_set.named(
            top_cells, gold_label="label_id", pred_label="predicted"
        ),
        [
            *EVALUATION_KEY,
            "place",
            "gold_label",
            "pred_label",
            "n",
            "support AS n_gold",
        ],
        share="n / support",
    )


def confident_errors(spark: SparkSession, data_dir: str, *, top: int = 20) -> DataFrame:
    """Return each evaluation's most confident misclassifications, with their texts.

    Confidence is the predicted class's logit minus the gold class's. Texts are joined only after
    the top rows have been selected.
    """
    tables = open_tables(spark, data_dir)
    errors = project(
        read_scored_pairs(tables).where("predicted <> gold"),
        [*EVALUATION_KEY, "pair_id"],
        gold_label_id="gold",
        pred_label_id="predicted",
        logit_margin="logits[predicted] - logits[gold]",
    )
    top_errors = broadcast_if_small(
        top_n_per_group(errors, EVALUATION_KEY, "logit_margin DESC, pair_id", top)
    )
    with_texts = tables.pairs(EVALUATION_SPLITS).join(top_errors, ["split", "pair_id"])
    error_columns = ["gold_label_id", "pred_label_id", "logit_margin"]
    return with_texts.selectExpr(
        *EVALUATION_KEY, "place", "pair_id", *TEXT_COLUMNS, *error_columns
    )


def always_wrong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs where all checkpoints, across at least two runs, predict the same wrong class.

    Such pairs are more likely mistranslated or mislabelled than hard.
    """
    consensus = aggregate(
        read_scored_pairs(open_tables(spark, data_dir)),
        [*CORPUS_SPLIT_KEY, "pair_id", "gold AS gold_label_id"],
        pred_label_id="IF(min(predicted) = max(predicted), min(predicted), NULL)",
        n_runs="count(DISTINCT run_id)",
        n_evaluations="count(*)",
    )
    return consensus.where("n_runs >= 2 AND pred_label_id <> gold_label_id")


def accuracy_by_slice(
    spark: SparkSession, data_dir: str, *, script: ScriptRule = ScriptRule()
) -> DataFrame:
    """Break down each evaluation's accuracy by pair length, script purity and native-set genre."""
    tables = open_tables(spark, data_dir)
    slice_features = project(
        with_script_ratios(tables.examples(EVALUATION_SPLITS, normalised=True), script),
        ["split", "pair_id", "gold"],
        n_words=f"{word_count('premise')} + {word_count('hypothesis')}",
        is_pure=is_pure(script),
        genre=trim_and_lower("genre"),
    )
    slices_expr = f"""stack(3,
        'length', CASE
            WHEN n_words <= 32 THEN '0-32'
            WHEN n_words <= 64 THEN '33-64'
            WHEN n_words <= {LENGTH_BUDGET} THEN '65-{LENGTH_BUDGET}'
            ELSE 'truncated'
        END,
        'script', IF(is_pure, 'pure', 'mixed'),
        'genre', IF(split = '{NATIVE_TEST}', IF(genre <> '', genre, 'unknown'), NULL)
    ) AS (dimension, slice_name)"""
    scored = get_scored_pairs(
        tables.read("model_logits"), slice_features, tables.n_classes
    )
    sliced = scored.selectExpr("*", slices_expr)
    counts = aggregate(
        sliced.where("slice_name IS NOT NULL"),
        [*EVALUATION_KEY, "dimension", "slice_name"],
        **_COUNT_AGGREGATES,
    )
    return project(counts, "*", accuracy=percent("n_correct", "n"))


def accuracy_by_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down accuracy by overlap with the training split: full pair, premise only, or none.

    Predictions are aggregated by text digest before the join with the training digests, so even a
    heavily skewed premise yields one row per evaluation. A leaked pair implies a leaked premise,
    so the three exposure levels can be derived by subtraction.
    """
    tables = open_tables(spark, data_dir)
    join_key = ["corpus", "level", "key"]
    train_digests = unpivot_digests(
        with_digests(tables.pairs([TRAIN], normalised=True))
    ).distinct()
    examples = with_digests(tables.examples(EVALUATION_SPLITS, normalised=True))
    scored = get_scored_pairs(tables.read("model_logits"), examples, tables.n_classes)
    digest_counts = aggregate(
        unpivot_digests(scored, *EVALUATION_KEY, "gold", "predicted"),
        [*EVALUATION_KEY, *join_key],
        **_COUNT_AGGREGATES,
    )
    flagged = digest_counts.join(
        project(train_digests, "*", seen="true"), join_key, "left"
    )
    exposures_expr = """stack(3,
        'pair', IF(seen AND level = 'pair', 1, 0),
        'premise', IF(seen, IF(level = 'premise', 1, -1), 0),
        'none', IF(seen IS NULL AND level = 'premise', 1, 0)
    ) AS (exposure, sign)"""
    counts = aggregate(
        flagged.selectExpr("*", exposures_expr),
        [*EVALUATION_KEY, "exposure"],
        n="sum(sign * n)",
        n_correct="sum(sign * n_correct)",
    )
    return project(counts.where("n > 0"), "*", accuracy=percent("n_correct", "n"))
