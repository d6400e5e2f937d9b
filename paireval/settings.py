"""Experiment settings, with defaults for three-class natural language inference in Odia script."""

import math
from dataclasses import dataclass
from typing import NamedTuple

DEFAULT_LABEL_MAP = '{"entailment": 0, "neutral": 1, "contradiction": 2}'


@dataclass(frozen=True)
class ScriptRule:
    """The expected Unicode block for text, and the thresholds for the script check."""

    first_code_point: int = 0x0B00
    last_code_point: int = 0x0B7F
    min_mean_ratio: float = 0.90
    pure_above: float = 0.9


@dataclass(frozen=True)
class Target:
    """The published accuracy to reproduce, in percent, and the tolerance in percentage points."""

    accuracy: float = 72.6
    tolerance: float = 2.0


class BatchLayout(NamedTuple):
    """The training row count, batch size, and batches per epoch and per validation interval."""

    n_rows: int
    size: int
    per_epoch: int
    per_validation: int


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training one model.

    Weights are updated once per ``batch_size`` rows. Larger batches use more of the cluster.
    The batch size is reduced if an epoch would otherwise have fewer than
    ``min_updates_per_epoch`` updates, or unequal numbers of updates between validations.

    With ``warm_up``, the learning rate rises to its peak over that fraction of the planned updates,
    then decays linearly to 0. ``max_gradient_norm`` clips the norm of a batch's mean gradient.
    ``patience`` is the number of consecutive validations without a new best accuracy after which
    training stops; None disables early stopping.
    """

    seed: int = 42
    epochs: int = 4
    validations_per_epoch: int = 1
    patience: int | None = 2
    learning_rate: float = 0.4
    weight_decay: float = 0.01
    batch_size: int = 32_768
    min_updates_per_epoch: int = 4
    warm_up: float | None = None
    max_gradient_norm: float | None = None

    def __post_init__(self) -> None:
        for name in (
            "epochs",
            "validations_per_epoch",
            "batch_size",
            "min_updates_per_epoch",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.patience is not None and self.patience < 1:
            raise ValueError("patience must be at least 1, or None")
        if self.warm_up is not None and not 0 <= self.warm_up <= 1:
            raise ValueError("warm_up must be a share from 0 to 1, or None")
        if self.max_gradient_norm is not None and self.max_gradient_norm <= 0:
            raise ValueError("max_gradient_norm must be above 0, or None")

    def batching(self, n_rows: int) -> BatchLayout:
        """Compute the batch layout for ``n_rows`` training rows."""
        min_batches = math.ceil(n_rows / self.batch_size)
        n_validations = self.validations_per_epoch
        per_validation = math.ceil(
            max(min_batches, self.min_updates_per_epoch) / n_validations
        )
        per_epoch = per_validation * n_validations
        size = (
            self.batch_size
            if min_batches in (0, per_epoch)
            else math.ceil(n_rows / per_epoch)
        )
        return BatchLayout(n_rows, size, per_epoch, per_validation)

    def rate_at(self, step: int, n_rows: int) -> float:
        """Return the learning rate at the 1-based ``step`` of a run on ``n_rows`` training rows."""
        if self.warm_up is None:
            return self.learning_rate
        total_steps = self.epochs * self.batching(n_rows).per_epoch
        warmup_steps = max(round(self.warm_up * total_steps), 1)
        warmup_factor = step / warmup_steps
        decay_factor = (total_steps + 1 - step) / (total_steps + 1 - warmup_steps)
        return self.learning_rate * min(warmup_factor, decay_factor)
