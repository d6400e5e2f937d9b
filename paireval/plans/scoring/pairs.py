"""Jobs that score pairs and run quick diagnostics on a model's predictions."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CORPUS_SPLIT_KEY, EVALUATION_SPLITS, TEST
from paireval.functions.numbers import percent
from paireval.models.frozen import JoinedWeightsModel, PairModel, predict
from paireval.models.trained import load_model, resolve_model_source, read_word_weights
from paireval.operators.basics import aggregate
from paireval.operators.metrics import class_counts
from paireval.operators.sampling import sample_per_group
from paireval.operators.text import normalise
from paireval.sources.tables import Tables


def score_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus: str | None = None,
    model: PairModel | str | None = None,
) -> DataFrame:
    """Return each pair's logits and predicted class from a frozen model.

    ``model`` is the path to a saved model or any ``PairModel``, and defaults to ``frozen_model``
    in the data directory. The other scoring jobs interpret it the same way.
    """
    tables = Tables(spark, data_dir, corpus)
    scored = predict(
        load_model(tables, model), tables.pairs(normalised=True), tables.n_classes
    )
    return scored.selectExpr(
        "split", "pair_id", "logits", "predicted AS predicted_label"
    )


def score_pairs_by_join(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score each pair by joining to the word weights table, which need not fit on one machine.

    Returns the same result as ``score_pairs``, which switches to this strategy automatically above
    two million words. Call it directly when executors lack the memory for a smaller table.
    """
    tables = Tables(spark, data_dir)
    weights = read_word_weights(spark, resolve_model_source(tables, model))
    join_model = JoinedWeightsModel(weights, n_classes=tables.n_classes)
    return score_pairs(spark, data_dir, corpus=corpus, model=join_model)


def sampled_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    model: PairModel | str | None = None,
    size: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate a model's accuracy on a deterministic sample of each corpus's raw test rows."""
    tables = Tables(spark, data_dir)
    test_examples = tables.examples([TEST]).where("gold IS NOT NULL")
    sample = sample_per_group(test_examples, ["corpus"], size, seed)
    sample_metrics = aggregate(
        predict(load_model(tables, model), sample, tables.n_classes),
        ["corpus"],
        sampled_rows="count(*)",
        accuracy=percent("count_if(predicted = gold)", "count(*)"),
        predicted_counts=class_counts("predicted", tables.n_classes),
    )
    return aggregate(test_examples, ["corpus"], n_test="count(*)").join(
        sample_metrics, "corpus"
    )


def normalisation_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    corpus: str | None = None,
    model: PairModel | str | None = None,
) -> DataFrame:
    """Compare predictions and accuracy on raw and normalised text for each evaluation split."""
    tables = Tables(spark, data_dir, corpus)
    frozen_model = load_model(tables, model)
    examples = tables.examples(EVALUATION_SPLITS).where("gold IS NOT NULL")
    raw_predictions = predict(
        frozen_model, examples, tables.n_classes
    ).withColumnsRenamed({"logits": "raw_logits", "predicted": "raw_predicted"})
    return aggregate(
        predict(frozen_model, normalise(raw_predictions), tables.n_classes),
        CORPUS_SPLIT_KEY,
        n="count(*)",
        n_logits_changed="count_if(NOT logits <=> raw_logits)",
        n_prediction_changed="count_if(NOT predicted <=> raw_predicted)",
        accuracy_raw=percent("count_if(raw_predicted = gold)", "count(*)"),
        accuracy_normalised=percent("count_if(predicted = gold)", "count(*)"),
    )
