"""A linear classification head over a frozen model's logits, fitted with Newton's method."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paireval.functions.literals import literal
from paireval.models.batches import log_softmax
from paireval.models.frozen import PairModel
from paireval.operators.basics import aggregate, with_columns, checkpoint_dataframe
from paireval.storage import read_json_file

# The Hessian grows as O(n_classes^4) and has about a million entries at this limit.
MAX_HEAD_CLASSES = 32

_CONVERGENCE_TOLERANCE = 1e-11
_MAX_PASSES = 200


class LinearHead(NamedTuple):
    """A fitted head. ``parameters`` has one row per class: the bias, then a weight per logit."""

    n_train: int
    parameters: np.ndarray
    objective: float


@dataclass(frozen=True)
class RefittedModel:
    """A frozen base model combined with the head that ``refit_model_head`` saved to ``head.json``."""

    base: PairModel
    head_file: str

    def with_logits(self, pairs: DataFrame) -> DataFrame:
        """Add ``logits``."""
        layer = read_json_file(pairs.sparkSession, self.head_file)["layer"]
        logit_exprs = []
        for class_params in layer:
            products = (
                f"{literal(weight)} * logits[{k}]"
                for k, weight in enumerate(class_params["weights"])
            )
            logit_exprs.append(" + ".join([literal(class_params["bias"]), *products]))
        return with_columns(
            self.base.with_logits(pairs), logits=f"array({', '.join(logit_exprs)})"
        )


def fit_head(
    examples: DataFrame, weight_decay: float, n_classes: int
) -> LinearHead | None:
    """Minimise mean cross-entropy plus ``weight_decay / 2`` times the parameters' squared L2 norm.

    ``examples`` needs ``logits`` and ``gold`` columns; returns None if it is empty. Duplicates are
    collapsed into weighted rows, and each pass sums the loss, gradient and Hessian on the
    executors. Spark ML's logistic regression cannot regularise the biases, so it would converge to
    a different minimum.
    """
    if weight_decay <= 0:
        raise ValueError("weight_decay must be positive, or the minimum is not unique")
    if n_classes > MAX_HEAD_CLASSES:
        raise ValueError(
            f"A head can be refitted for at most {MAX_HEAD_CLASSES} classes"
        )
    logit_exprs = [f"logits[{k}] AS logit_{k}" for k in range(n_classes)]
    weighted_df = checkpoint_dataframe(
        aggregate(examples, [*logit_exprs, "gold"], n="count(*)")
    )
    n_train = weighted_df.selectExpr("sum(n)").first()[0]
    if not n_train:
        return None

    best = LinearHead(n_train, np.zeros((n_classes, 1 + n_classes)), np.inf)
    shape = best.parameters.shape
    step = np.zeros(best.parameters.size)
    for _ in range(_MAX_PASSES):
        candidate = best.parameters.ravel() - step
        means = _sums(weighted_df, candidate.reshape(shape)) / n_train
        loss, gradient, hessian = np.split(means, [1, 1 + len(candidate)])
        objective = float(loss[0] + weight_decay / 2 * candidate @ candidate)
        if objective > best.objective + _CONVERGENCE_TOLERANCE:
            step /= 2
            continue
        best = LinearHead(n_train, candidate.reshape(shape), objective)
        gradient = gradient + weight_decay * candidate
        hessian = hessian.reshape(len(candidate), -1) + weight_decay * np.eye(
            len(candidate)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step / 2 < _CONVERGENCE_TOLERANCE:
            return best
    raise RuntimeError(f"The head did not converge in {_MAX_PASSES} passes")


def _sums(weighted_df: DataFrame, parameters: np.ndarray) -> np.ndarray:
    partial_sums_df = weighted_df.mapInArrow(
        partial(_compute_partial_sums, parameters), "term BIGINT, value DOUBLE"
    )
    totals = aggregate(partial_sums_df, ["term"], value="sum(value)").toArrow()
    return totals.sort_by("term")["value"].to_numpy()


def _compute_partial_sums(
    parameters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's loss, gradient and Hessian, flattened into (term index, value) rows."""
    identity = np.eye(len(parameters))
    for batch in batches:
        logit_columns = (batch[f"logit_{k}"].to_numpy() for k in range(len(parameters)))
        x = np.column_stack([np.ones(len(batch)), *logit_columns])
        one_hot = identity[batch["gold"].to_numpy()]
        counts = batch["n"].to_numpy()[:, None]
        log_p = log_softmax(x @ parameters.T)
        p = np.exp(log_p)
        covariance = p[:, :, None] * (identity - p[:, None, :])
        hessian = np.einsum("rkl,ri,rj->kilj", covariance, counts * x, x, optimize=True)
        gradient = (p - one_hot).T @ (counts * x)
        terms = np.concatenate(
            [[-(counts * one_hot * log_p).sum()], gradient.ravel(), hessian.ravel()]
        )
        yield pa.record_batch({"term": np.arange(len(terms)), "value": terms})
