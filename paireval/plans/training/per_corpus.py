"""Train one model per corpus, in bounded groups (waves) to scale to any number of corpora."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import LENGTH_BUDGET, TEST, TRAIN, VALIDATION
from paireval.functions.literals import array_literal, literal, is_in
from paireval.functions.numbers import percent
from paireval.models.checkpoints import Run
from paireval.models.frozen import predict
from paireval.models.linear import WordClassifier
from paireval.models.matrices import StoredMatrix
from paireval.models.trained import ModelPerGroup, TrainedModel
from paireval.models.trainer import Trainer, save_selected
from paireval.operators.basics import (
    aggregate,
    run_concurrently,
    empty_frame,
    local_frame,
    checkpoint_dataframe,
    project,
)
from paireval.operators.text import normalise
from paireval.plans.runs import early_stop, stage_stats
from paireval.plans.training.records import RunBook
from paireval.settings import Target, TrainingConfig
from paireval.sources import sinks
from paireval.sources.tables import Tables
from paireval.storage import to_path_segment, resolve_output_dir

MODELS_PER_WAVE = 16

_TRANSFER_SCHEMA = """source_corpus STRING, pair_id BIGINT, corpus STRING, label INT, zero_shot BOOLEAN,
    predicted_label INT"""


class CorpusModels:
    """Per-corpus models saved under ``models`` in an output directory.

    Implements ``PairModel`` by scoring each row with the model for its corpus.
    """

    def __init__(self, tables: Tables, folder: str, classifier: WordClassifier) -> None:
        self._tables, self._folder = tables, folder
        self._network = classifier.for_classes(tables.classes)
        self._waves: list[list[str]] = []
        self._left_in_files: dict[str, TrainedModel] = {}
        self.length_budget = classifier.length_budget

    def train(
        self, corpora: DataFrame, training: TrainingConfig
    ) -> Iterator[dict[str, Run]]:
        """Train and save a model for every ``corpus``, and yield the runs of each wave."""
        spark = self._tables.spark
        pending = corpora = checkpoint_dataframe(corpora.select("corpus"))
        while wave := [
            row.corpus for row in pending.orderBy("corpus").take(MODELS_PER_WAVE)
        ]:
            examples = self._tables.examples([TRAIN, VALIDATION], spread=True)
            examples = normalise(examples.where(is_in("corpus", wave)))
            with Trainer(
                examples, self._network, training, wave, model_of="corpus"
            ) as trainer:
                runs = trainer.fit(self._folder)
            save_tasks = (
                partial(save_selected, spark, runs[name], self._place(name))
                for name in wave
            )
            for name, model in zip(wave, run_concurrently(spark, *save_tasks)):
                if isinstance(model.weights, StoredMatrix):
                    self._left_in_files[name] = model
            self._waves.append(wave)
            yield runs
            pending = corpora.where(f"corpus > {literal(wave[-1])}")

    def load(self, corpora: Sequence[str], model_key_expr: str) -> ModelPerGroup:
        """Load a wave's saved models. ``model_key_expr`` is SQL that selects each row's model."""
        return ModelPerGroup(
            {corpus: self._saved_model(corpus) for corpus in corpora}, model_key_expr
        )

    def with_logits(self, pairs: DataFrame) -> DataFrame:
        """Add ``logits`` from each corpus's model, dropping pairs whose corpus has no model."""
        if len(self._waves) > 1:
            pairs = checkpoint_dataframe(pairs)
        scored_dfs = (
            self.load(wave, "corpus").with_logits(pairs.where(is_in("corpus", wave)))
            for wave in self._waves
        )
        empty_df = project(pairs.limit(0), "*", logits="CAST(NULL AS ARRAY<DOUBLE>)")
        return reduce(DataFrame.union, scored_dfs, empty_df)

    def _saved_model(self, corpus: str) -> TrainedModel:
        path = f"{self._place(corpus)}/model"
        return self._left_in_files.get(corpus) or TrainedModel.load(
            self._tables.spark, path
        )

    def _place(self, corpus: str) -> str:
        return f"{self._folder}/models/{to_path_segment(corpus)}"


def record_training_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train one model per corpus, and record the runs in the format the run analysis jobs expect.

    Writes ``models``, the ``training_runs`` and ``trainer_log`` tables, and the ``stage_stats`` and
    ``early_stop`` outputs derived from them. Returns the saved log: for each epoch, a train row
    with the mean loss followed by a validation row with the metrics. ``step`` counts the model's
    weight updates.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "record_training_runs")
    models = CorpusModels(tables, output_dir, WordClassifier(word_budget=LENGTH_BUDGET))
    run_recorder = RunBook()
    for runs in models.train(_get_trainable_corpora(tables), training):
        for corpus, run in runs.items():
            run_recorder.enter(run, corpus)
    run_recorder.write(spark, output_dir)
    run_concurrently(
        spark,
        lambda: stage_stats(spark, output_dir, output_dir),
        lambda: sinks.write(
            early_stop(spark, output_dir), f"{output_dir}/early_stop", "json"
        ),
    )
    run_schema = "run_id BIGINT, corpus STRING, n_train BIGINT, n_validation BIGINT, selected_step INT"
    trainer_log = Tables(spark, output_dir).read("trainer_log")
    is_validation_row = "eval_accuracy IS NOT NULL"
    return trainer_log.join(
        local_frame(spark, run_recorder.runs, run_schema), "run_id"
    ).selectExpr(
        "corpus",
        "int(ceil(epoch)) AS epoch",
        f"IF({is_validation_row}, '{VALIDATION}', '{TRAIN}') AS split",
        f"IF({is_validation_row}, n_validation, n_train) AS n_rows",
        *(
            "run_id",
            "entry_id",
            "step",
            "loss",
            "eval_loss",
            "eval_accuracy",
            "eval_macro_f1",
        ),
        "logged_at",
        f"{is_validation_row} AND step = selected_step AS selected",
    )


def zero_shot_transfer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training: TrainingConfig = TrainingConfig(),
    target: Target = Target(),
) -> DataFrame:
    """Train a model on each corpus, and evaluate it on every corpus, including its own.

    A published accuracy may come from a model that was not trained on the test corpus; this job
    measures the resulting accuracy drop. Writes ``models`` and ``transfer``, which holds, for each
    pair of corpora, the accuracy, the protocol, and the differences from the target and from the
    test corpus's own model. Returns each model's prediction for every labelled test row.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "zero_shot_transfer")
    models = CorpusModels(tables, output_dir, WordClassifier(word_budget=LENGTH_BUDGET))
    test_df = normalise(tables.examples([TEST], spread=True).where("gold IS NOT NULL"))
    predictions = empty_frame(spark, _TRANSFER_SCHEMA)
    for runs in models.train(_get_trainable_corpora(tables), training):
        model_inputs = project(
            test_df, "*", source_corpus=f"explode({array_literal(runs)})"
        )
        wave_predictions = project(
            predict(
                models.load(list(runs), "source_corpus"), model_inputs, tables.n_classes
            ),
            ["source_corpus", "pair_id", "corpus"],
            label="gold",
            zero_shot="source_corpus <> corpus",
            predicted_label="predicted",
        )
        predictions = predictions.union(checkpoint_dataframe(wave_predictions))

    accuracies = aggregate(
        predictions,
        [
            "source_corpus",
            "corpus",
            "IF(zero_shot, 'zero_shot', 'same_corpus') AS protocol",
        ],
        n_test="count(*)",
        accuracy=percent("count_if(predicted_label = label)", "count(*)"),
    )
    same_corpus_accuracy_expr = (
        "max(IF(source_corpus = corpus, accuracy, NULL)) OVER (PARTITION BY corpus)"
    )
    comparison = project(
        accuracies,
        "*",
        difference_from_target=f"accuracy - {literal(target.accuracy)}",
        difference_from_own_model=f"accuracy - {same_corpus_accuracy_expr}",
    )
    sinks.write(comparison, f"{output_dir}/transfer", "json")
    return predictions


def _get_trainable_corpora(tables: Tables) -> DataFrame:
    """Return the corpora that have labelled rows in both the train and validation splits."""
    labelled = tables.examples([TRAIN, VALIDATION]).where("gold IS NOT NULL")
    return aggregate(labelled, ["corpus"], has_both="min(split) < max(split)").where(
        "has_both"
    )
