"""Expressions that convert an array of per-class logits to predictions and probabilities."""

from paireval.domain import MAX_UNROLLED_CLASSES
from paireval.functions.arrays import bind_once, total
from paireval.functions.numbers import is_finite


def is_valid_logits(logits: str, n_classes: int) -> str:
    """Check that there is exactly one logit per class and all are finite."""
    if n_classes > MAX_UNROLLED_CLASSES:
        finite_check = all_finite(logits)
    else:
        finite_check = " AND ".join(
            is_finite(f"get({logits}, {k})") for k in range(n_classes)
        )
    return f"({finite_check} AND size({logits}) = {n_classes})"


def all_finite(logits: str) -> str:
    """Check that a logits array of any length is non-empty and all its values are finite."""
    # array_contains returns null when there is no match and the array contains a null.
    has_nan_or_null = f"array_contains({logits}, float('NaN')) IS NOT false"
    bound_checks = (
        is_finite(f"{func}({logits})") for func in ("array_min", "array_max")
    )
    return f"(NOT ({has_nan_or_null}) AND {' AND '.join(bound_checks)})"


def argmax(logits: str) -> str:
    """Return the zero-based index of the highest logit, taking the first on ties."""
    return f"int(array_position({logits}, array_max({logits})) - 1)"


def prediction(logits: str, n_classes: int) -> str:
    """Return the predicted class id, or null if the logits are invalid."""
    return f"IF({is_valid_logits(logits, n_classes)}, {argmax(logits)}, NULL)"


def aggregate_logits_by(agg_func: str, order_by: str, n_classes: int) -> str:
    """Aggregate the ``logits`` column with ``max_by`` or ``min_by``, as an array of doubles.

    With few classes, each element is aggregated separately, because fixed-width values allow hash
    aggregation whereas an array forces sort-based aggregation.
    """
    if n_classes > MAX_UNROLLED_CLASSES:
        return f"CAST({agg_func}(logits, {order_by}) AS ARRAY<DOUBLE>)"
    agg_exprs = (
        f"double({agg_func}(get(logits, {k}), {order_by}))" for k in range(n_classes)
    )
    return f"array({', '.join(agg_exprs)})"


def softmax(logits: str, n_classes: int) -> str:
    """Return the class probabilities. Numerically stable for arbitrarily large logits."""
    if n_classes > MAX_UNROLLED_CLASSES:
        probabilities = bind_once(
            "whole", total("odds"), "transform(odds, own -> own / whole)"
        )
        return bind_once("odds", _shifted_exp(logits, "1"), probabilities)
    exp_terms = [f"exp({logits}[{k}] - array_max({logits}))" for k in range(n_classes)]
    exp_sum = " + ".join(exp_terms)
    return f"array({', '.join(f'{term} / ({exp_sum})' for term in exp_terms)})"


def cross_entropy(
    logits: str, gold: str, n_classes: int, temperature: str = "1"
) -> str:
    """Return the negative natural log of the gold class's probability; finite for finite logits."""
    max_logit = f"array_max({logits})"
    if n_classes > MAX_UNROLLED_CLASSES:
        exp_sum = total(_shifted_exp(logits, temperature))
    else:
        exp_terms = (
            f"exp(({logits}[{k}] - {max_logit}) / {temperature})"
            for k in range(n_classes)
        )
        exp_sum = " + ".join(exp_terms)
    return f"(ln({exp_sum}) + ({max_logit} - {logits}[{gold}]) / {temperature})"


def _shifted_exp(logits: str, temperature: str) -> str:
    exp_terms = f"transform({logits}, logit -> exp((logit - highest) / {temperature}))"
    return bind_once("highest", f"array_max({logits})", exp_terms)
