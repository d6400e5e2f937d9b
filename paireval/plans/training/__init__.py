"""Jobs that train models."""

from paireval.plans.training.experiment import reproduce_end_to_end
from paireval.plans.training.per_corpus import record_training_runs, zero_shot_transfer

__all__ = [
    "record_training_runs",
    "reproduce_end_to_end",
    "zero_shot_transfer",
]
