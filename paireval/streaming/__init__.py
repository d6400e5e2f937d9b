"""Structured Streaming jobs.

Each job reads one table as a file stream and writes its results to ``out_dir``. By default it
processes all available data and returns the result; given a trigger interval in ``every``, such as
``"1 minute"``, it keeps running. When restarted with the same ``out_dir``, it resumes from its
checkpoint. No job uses a watermark, because late rows must never be dropped.
"""

from paireval.streaming.pairs import (
    stream_leakage_watch,
    stream_native_intake,
    stream_score_pairs,
    stream_split_gate,
)
from paireval.streaming.scoring import stream_running_metrics, stream_scoring_health
from paireval.streaming.training import stream_training_monitor

__all__ = [
    "stream_leakage_watch",
    "stream_native_intake",
    "stream_running_metrics",
    "stream_score_pairs",
    "stream_scoring_health",
    "stream_split_gate",
    "stream_training_monitor",
]
