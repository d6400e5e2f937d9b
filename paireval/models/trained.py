"""Fit, apply and save trained models, and load any supported type of saved model."""

from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import cache
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from paireval import storage
from paireval.models.batches import to_feature_bags, to_list_array
from paireval.models.encoder import SubwordEncoder
from paireval.models.frozen import JoinedWeightsModel, PairModel, WordWeightsModel
from paireval.models.linear import WordClassifier
from paireval.models.matrices import (
    Matrix,
    StoredMatrix,
    fetch_matrix_bytes,
    to_broadcast_value,
    save_matrix,
    deserialize_matrix,
)
from paireval.models.pipeline import PipelineClassifier
from paireval.models.regression import convergence_of, softmax_regression
from paireval.models.subwords import load_vocabulary
from paireval.models.transformer import OnnxModel
from paireval.operators.basics import TooManyRowsError, cached
from paireval.sources.tables import SCHEMAS, Tables

Network = WordClassifier | SubwordEncoder

DEFAULT_PENALTY = 5.0

_NETWORK_CLASSES = {
    network_cls.__name__: network_cls
    for network_cls in (WordClassifier, SubwordEncoder)
}
_MODEL_CONFIG_FILE = "model.json"
_WEIGHTS_FILE = "weights.npz"
_MOST_BYTES_SHARED = 512 << 20
# Word weight tables larger than this are joined without attempting a broadcast.
_MAX_FETCH_BYTES = 64 << 20


@dataclass(frozen=True)
class TrainedModel:
    """A network and its weights. ``fit`` holds convergence details if Spark ML trained it."""

    network: Network
    weights: Matrix
    fit: Mapping[str, Any] = field(default_factory=dict)

    @property
    def length_budget(self) -> str:
        """A description of the model's maximum input length per pair."""
        return self.network.length_budget

    @property
    def class_names(self) -> tuple[str, ...]:
        """The class names, in logit order."""
        return self.network.class_names

    def with_logits(self, pairs: DataFrame) -> DataFrame:
        """Add the ``logits`` column."""
        return ModelPerGroup({"all": self}, "'all'").with_logits(pairs)

    def saved(self, spark: SparkSession, folder: str) -> Self:
        """Save the weights and config, including the class names, and return the reloaded model.

        Weights written by an executor task are read back directly by the scoring tasks.
        """
        saved_weights, _ = save_matrix(spark, self.weights, f"{folder}/{_WEIGHTS_FILE}")
        config = {**get_network_config(self.network), "fit": self.fit}
        storage.write_json_file(spark, f"{folder}/{_MODEL_CONFIG_FILE}", config)
        return self.load(
            spark,
            folder,
            saved_weights if isinstance(saved_weights, StoredMatrix) else None,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, stored: StoredMatrix | None = None
    ) -> Self:
        """Load a model written by ``saved``. If ``stored`` is given, the weights stay on disk."""
        config = storage.read_json_file(spark, f"{folder}/{_MODEL_CONFIG_FILE}")
        params = {
            name: tuple(v) if isinstance(v, list) else v for name, v in config.items()
        }
        network_type = params.pop("kind")
        fit = params.pop("fit", {})
        weights = stored or deserialize_matrix(
            storage.read_bytes(spark, f"{folder}/{_WEIGHTS_FILE}")
        )
        return cls(_NETWORK_CLASSES[network_type](**params), weights, fit)


@dataclass(frozen=True)
class ModelPerGroup:
    """Models that share a network, applied in one pass. ``choice`` is SQL naming a row's model."""

    models: Mapping[str, TrainedModel]
    choice: str

    def with_logits(self, pairs: DataFrame) -> DataFrame:
        """Add the ``logits`` column."""
        (network,) = {model.network for model in self.models.values()}
        weights = broadcast_weights(pairs.sparkSession, self.models)
        logits = logits_column(network, weights, self.choice)
        return (
            network.with_features(pairs).withColumn("logits", logits).drop("features")
        )


def fit_regression(
    train: DataFrame, network: WordClassifier, penalty: float = DEFAULT_PENALTY
) -> TrainedModel:
    """Fit the word classifier on the full training set with ``softmax_regression``.

    ``train`` must have the label column ``gold`` and the ``terms`` produced by the network. It is
    read several times, so it should be materialised. If it is empty, all weights are 0.
    """
    weights = network.initial_weights(seed=0)
    if not (n_rows := train.count()):
        return TrainedModel(network, weights)
    hashing_tf = HashingTF(
        numFeatures=network.n_features, inputCol="terms", outputCol="features"
    )
    with cached(hashing_tf.transform(train).select("gold", "features")) as features_df:
        fitted_model = softmax_regression(penalty, n_rows).fit(features_df)
    weights[:, : fitted_model.numClasses] = fitted_model.coefficientMatrix.toArray().T
    return TrainedModel(network, weights, convergence_of(fitted_model))


def broadcast_weights(
    spark: SparkSession, models: Mapping[str, TrainedModel]
) -> Broadcast:
    """Broadcast serialised weights or their file references by model name; raise if too large."""
    payloads = {
        name: to_broadcast_value(model.weights) for name, model in models.items()
    }
    size_bytes = sum(
        len(payload) for payload in payloads.values() if isinstance(payload, bytes)
    )
    if size_bytes > _MOST_BYTES_SHARED:
        raise ValueError(
            f"{len(models)} models of {size_bytes:,} bytes are too many to use at once"
        )
    return spark.sparkContext.broadcast(payloads)


def logits_column(
    network: Network, shared_weights: Broadcast, model_name_expr: str
) -> Column:
    """Compute logits from ``features``, using the weights selected by ``model_name_expr``."""

    def read_weights(name: str) -> np.ndarray:
        # Workers cache broadcast values, so each worker reads a file once for all of its tasks.
        shared_weights.value[name] = content = fetch_matrix_bytes(
            shared_weights.value[name]
        )
        return deserialize_matrix(content)

    @F.arrow_udf(ArrayType(DoubleType()))
    def network_logits(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_weights = cache(read_weights)
        for model_names, features in batches:
            logits = np.zeros((len(model_names), len(network.class_names)))
            for name in model_names.unique().to_pylist():
                indices = pc.indices_nonzero(pc.equal(model_names, name)).to_numpy()
                logits[indices] = network.logits(
                    get_weights(name), to_feature_bags(features.take(indices))
                )
            yield to_list_array(logits)

    return network_logits(F.expr(model_name_expr), "features")


def resolve_model_source(tables: Tables, model: PairModel | str | None = None) -> str:
    """Return the path that ``load_model`` reads, or a description of an in-memory model."""
    if hasattr(model, "with_logits"):
        return f"a {type(model).__name__} given by the caller"
    return str(model or tables.path("frozen_model"))


def load_model(tables: Tables, model: PairModel | str | None = None) -> PairModel:
    """Return the given model, or load one from a path (default: the ``frozen_model`` table).

    The path may point to a model saved by a training job, a Parquet table of word weights, or an
    ``.onnx`` model that uses the data folder's ``subword_vocab``. Word weights are broadcast if
    small enough and joined otherwise. A trained model is rejected if its classes or their order
    differ from the data folder's.
    """
    if hasattr(model, "with_logits"):
        return model
    spark = tables.spark
    path = resolve_model_source(tables, model)
    if not (
        storage.exists(spark, path)
        and (size_bytes := storage.size_in_bytes(spark, path))
    ):
        raise FileNotFoundError(
            f"There is no saved model at {path}: train one or name another"
        )
    if path.endswith(".onnx"):
        vocabulary = load_vocabulary(tables.read("subword_vocab"))
        return OnnxModel(path, vocabulary, n_classes=tables.n_classes)
    if not storage.is_file(spark, path) and storage.exists(
        spark, f"{path}/{_MODEL_CONFIG_FILE}"
    ):
        model_type = storage.read_json_file(spark, f"{path}/{_MODEL_CONFIG_FILE}")[
            "kind"
        ]
        loaded_model = (
            TrainedModel if model_type in _NETWORK_CLASSES else PipelineClassifier
        ).load(spark, path)
        if loaded_model.class_names != tables.classes:
            raise ValueError(
                f"{path} was trained for other classes than those of {tables.folder}"
            )
        return loaded_model
    if size_bytes <= _MAX_FETCH_BYTES:
        with suppress(TooManyRowsError):
            return WordWeightsModel(
                read_word_weights(spark, path), n_classes=tables.n_classes
            )
    return JoinedWeightsModel(
        read_word_weights(spark, path), n_classes=tables.n_classes
    )


def read_word_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of word weights with the ``frozen_model`` schema."""
    return spark.read.schema(SCHEMAS["frozen_model"]).parquet(path)


def get_network_config(network: Network) -> dict[str, Any]:
    """Return the type and parameters needed to reconstruct the network."""
    return {"kind": type(network).__name__, **asdict(network)}
