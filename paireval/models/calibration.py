"""Temperature scaling (Guo et al., 2017) for any number of models in two passes.

The loss is a smooth function of log-temperature, so interpolating it at 64 Chebyshev nodes is
accurate to about twelve digits. The first pass evaluates every model's loss at those nodes. Each
interpolating polynomial is then minimised, and the second pass computes the exact loss there.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.polynomial import Chebyshev, chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.functions.literals import array_literal
from paireval.functions.logits import cross_entropy
from paireval.operators.basics import aggregate, checkpoint_dataframe, project
from paireval.operators.joins import broadcast_if_small

# The search range is [1 / _MAX_TEMPERATURE, _MAX_TEMPERATURE].
_MAX_TEMPERATURE = 20.0
_CHEBYSHEV_NODES = chebyshev.chebpts2(64)


def fit_temperatures(
    examples: DataFrame, keys: Sequence[str], n_classes: int
) -> DataFrame:
    """Fit one temperature per group from the ``logits`` and ``gold`` columns.

    Returns the grouping keys with n, loss_before, loss_after and temperature.
    """
    logits_df = checkpoint_dataframe(examples.selectExpr(*keys, "logits", "gold"))
    mean_loss_expr = f"avg({cross_entropy('logits', 'gold', n_classes, 'temperature')})"
    grid_df = project(
        logits_df,
        "*",
        temperature=f"explode({array_literal(_MAX_TEMPERATURE**_CHEBYSHEV_NODES)})",
    )
    curves_df = aggregate(
        aggregate(grid_df, [*keys, "temperature"], loss=mean_loss_expr),
        keys,
        losses="sort_array(collect_list(struct(temperature, loss))).loss",
    )
    temperatures_df = curves_df.select(
        *keys,
        F.arrow_udf(_find_optimal_temperatures, "double")("losses").alias(
            "temperature"
        ),
    )
    metrics_df = aggregate(
        logits_df.join(broadcast_if_small(temperatures_df), list(keys)),
        [*keys, "temperature"],
        n="count(*)",
        loss_before=f"avg({cross_entropy('logits', 'gold', n_classes)})",
        loss=mean_loss_expr,
    )
    return project(
        metrics_df,
        [*keys, "n", "loss_before"],
        loss_after="least(loss, loss_before)",
        temperature="IF(loss < loss_before, temperature, 1D)",
    )


def _find_optimal_temperatures(curves: pa.Array) -> pa.Array:
    temperatures = []
    for losses in curves.to_pylist():
        curve = Chebyshev(
            chebyshev.chebfit(_CHEBYSHEV_NODES, losses, len(_CHEBYSHEV_NODES) - 1)
        )
        critical_points = np.clip(curve.deriv().roots().real, -1, 1)
        candidates = np.concatenate([_CHEBYSHEV_NODES, critical_points])
        temperatures.append(math.pow(_MAX_TEMPERATURE, min(candidates, key=curve)))
    return pa.array(temperatures, pa.float64())
