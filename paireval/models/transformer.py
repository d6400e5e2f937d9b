"""Inference with an externally trained BERT-style classifier exported to ONNX."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from paireval.domain import LENGTH_BUDGET, N_CLASSES
from paireval.models.batches import to_list_array
from paireval.models.subwords import PADDING, with_encoding

_EXECUTION_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")


@dataclass(frozen=True)
class OnnxModel:
    """A model that maps ``input_ids``, ``attention_mask`` and ``token_type_ids`` to logits.

    The last two inputs are optional. Spark copies the model file once to each executor, which must
    have ``onnxruntime`` installed. Models used in the same session need distinct file names.
    """

    path: str
    vocabulary: Mapping[str, int]
    batch_size: int = 128
    token_budget: int = LENGTH_BUDGET
    n_classes: int = N_CLASSES

    @property
    def length_budget(self) -> str:
        """A description of the model's maximum input length per pair."""
        return f"{self.token_budget} sub-word tokens"

    def with_logits(self, pairs: DataFrame) -> DataFrame:
        """Add the ``logits`` column, batching pairs by length to minimise padding."""
        pairs.sparkSession.sparkContext.addFile(self.path)
        file_name = PurePosixPath(self.path).name
        batch_size = self.batch_size
        padding_id = self.vocabulary[PADDING]
        n_classes = self.n_classes

        @F.arrow_udf(ArrayType(DoubleType()))
        def run_model(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            session = _create_inference_session(SparkFiles.get(file_name))
            input_names = [model_input.name for model_input in session.get_inputs()]
            for token_ids, first_segment in batches:
                logits = np.zeros((len(token_ids), n_classes))
                sorted_indices = np.argsort(
                    token_ids.value_lengths().to_numpy(), kind="stable"
                )
                for indices in np.split(
                    sorted_indices, range(batch_size, len(sorted_indices), batch_size)
                ):
                    inputs = _pad_batch(
                        token_ids.take(indices), first_segment.take(indices), padding_id
                    )
                    logits[indices] = session.run(
                        None, {name: inputs[name] for name in input_names}
                    )[0]
                yield to_list_array(logits)

        encoded_df = with_encoding(pairs, self.vocabulary, self.token_budget)
        scored_df = encoded_df.withColumn(
            "logits", run_model("token_ids", "first_segment")
        )
        return scored_df.selectExpr(*pairs.columns, "logits")


def _create_inference_session(path: str) -> Any:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = TaskContext.get().cpus()
    providers = [
        name
        for name in _EXECUTION_PROVIDERS
        if name in onnxruntime.get_available_providers()
    ]
    return onnxruntime.InferenceSession(path, options, providers)


def _pad_batch(
    token_ids: pa.ListArray, first_segment: pa.Array, padding_id: int
) -> dict[str, np.ndarray]:
    """Build the model's input matrices, padded to the longest sequence in the batch."""
    lengths = token_ids.value_lengths().to_numpy()
    positions = np.arange(lengths.max())
    is_token = positions < lengths[:, None]
    input_ids = np.full(is_token.shape, padding_id, np.int64)
    input_ids[is_token] = token_ids.flatten().to_numpy()
    in_hypothesis = is_token & (positions >= first_segment.to_numpy()[:, None])
    return {
        "input_ids": input_ids,
        "attention_mask": is_token.astype(np.int64),
        "token_type_ids": in_hypothesis.astype(np.int64),
    }
