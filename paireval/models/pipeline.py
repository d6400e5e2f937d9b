"""A TF-IDF pair classifier as a Spark ML pipeline that any Spark application can load and apply.

It takes ``premise`` and ``hypothesis`` and runs entirely in the JVM. Shared and novel hypothesis
words are weighted by their inverse document frequency in the training data.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, ClassVar, Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    RegexTokenizer,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from paireval import storage
from paireval.domain import CLASS_NAMES, TEXT_COLUMNS
from paireval.functions.text import WORD_PATTERN
from paireval.models.linear import NOVEL_WORDS_EXPR, WordClassifier, feature_hash_exprs
from paireval.models.regression import convergence_of, softmax_regression
from paireval.operators.basics import cached, project

# IDF scales up rare words, so they need stronger regularisation than unweighted features do.
DEFAULT_PENALTY = 150.0

_MIN_DOC_FREQ = 2
_NUMERIC_HASH_BUCKETS = 1 << 10


@dataclass(frozen=True)
class PipelineClassifier:
    """A fitted pipeline, with its convergence summary in ``fit``."""

    pipeline: PipelineModel
    fit: Mapping[str, Any] = field(default_factory=dict)
    class_names: tuple[str, ...] = CLASS_NAMES

    length_budget: ClassVar[str] = "none"

    def with_logits(self, pairs: DataFrame) -> DataFrame:
        """Add ``logits``, padded with zeros for trailing classes not seen in training."""
        scored_df = self.pipeline.transform(_select_texts(pairs, given="struct(*)"))
        scored_df = scored_df.select(
            "given", vector_to_array("rawPrediction").alias("raw")
        )
        padding_expr = f"array_repeat(0D, {len(self.class_names)} - size(raw))"
        return project(scored_df, "given.*", logits=f"concat(raw, {padding_expr})")

    def saved(self, spark: SparkSession, folder: str) -> Self:
        """Save the pipeline to a new subfolder, record it in ``model.json``, and reload it."""
        pipeline_path = storage.ScratchDir(spark, folder, "pipeline").path
        self.pipeline.save(pipeline_path)
        metadata = {
            "kind": "PipelineModel",
            "folder": pipeline_path.rpartition("/")[2],
            "fit": self.fit,
        }
        metadata["class_names"] = self.class_names
        storage.write_json_file(spark, f"{folder}/model.json", metadata)
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a classifier written by ``saved``."""
        metadata = storage.read_json_file(spark, f"{folder}/model.json")
        class_names = tuple(metadata.get("class_names", CLASS_NAMES))
        return cls(
            PipelineModel.load(f"{folder}/{metadata['folder']}"),
            metadata["fit"],
            class_names,
        )


def fit_pipeline(
    train_df: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    n_features: int = 1 << 16,
    class_names: tuple[str, ...] = CLASS_NAMES,
) -> PipelineClassifier:
    """Fit the document frequencies and model weights on the training pairs only.

    ``train_df`` must contain at least one pair with a ``gold`` label. It is scanned several times,
    so it should be materialised. To avoid retokenizing, replace the texts with the ``terms`` that
    ``WordClassifier`` computes for untruncated pairs. See ``softmax_regression`` for ``penalty``.
    """
    tokenizers = [
        RegexTokenizer(
            inputCol=column,
            outputCol=f"{column}_words",
            pattern=WORD_PATTERN,
            gaps=False,
        )
        for column in TEXT_COLUMNS
    ]
    words_expr, numeric_expr = feature_hash_exprs("pair")
    terms_sql = f"""SELECT *, {words_expr} AS terms, {numeric_expr} AS measures
        FROM (SELECT *, {NOVEL_WORDS_EXPR} AS novel_words FROM __THIS__)"""
    term_stages = [
        *(tokenizer.setToLowercase(False) for tokenizer in tokenizers),
        SQLTransformer(statement=terms_sql),
    ]
    word_tf = HashingTF(inputCol="terms", outputCol="counts", numFeatures=n_features)
    idf = IDF(inputCol="counts", outputCol="weighted", minDocFreq=_MIN_DOC_FREQ)
    numeric_tf = HashingTF(
        inputCol="measures", outputCol="measured", numFeatures=_NUMERIC_HASH_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=["weighted", "measured"], outputCol="features"
    )

    featurizer = WordClassifier("pair")
    terms_df = (
        train_df if "terms" in train_df.columns else featurizer.with_terms(train_df)
    )
    terms_df = featurizer.with_measures_apart(terms_df.select("gold", "terms"))
    with cached(word_tf.transform(terms_df).drop("terms")) as counts_df:
        feature_model = Pipeline(stages=[idf, numeric_tf, assembler]).fit(counts_df)
        with cached(
            feature_model.transform(counts_df).select("gold", "features")
        ) as features_df:
            lr_model = softmax_regression(penalty, counts_df.count()).fit(features_df)
    stages = [*term_stages, word_tf, *feature_model.stages]
    pipeline_model = PipelineModel(
        [*stages, _strip_training_summary(train_df.sparkSession, lr_model)]
    )
    return PipelineClassifier(pipeline_model, convergence_of(lr_model), class_names)


def _strip_training_summary(
    spark: SparkSession, lr_model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload a fitted model to drop its training summary.

    The summary references the SparkSession, which cannot always be serialized for tasks.
    """
    scratch_dir = storage.ScratchDir(spark, storage.get_shared_dir(spark), "regression")
    try:
        lr_model.save(scratch_dir.path)
        return LogisticRegressionModel.load(scratch_dir.path)
    finally:
        scratch_dir.remove()


def _select_texts(pairs: DataFrame, /, **extra_columns: str) -> DataFrame:
    return project(
        pairs,
        **{column: f"coalesce({column}, '')" for column in TEXT_COLUMNS},
        **extra_columns,
    )
