"""Jobs that analyse the logs and checkpoint directories of training runs."""

from paireval.plans.runs.histories import (
    merge_resumed_logs,
    stage_stats,
    validation_trajectory,
)
from paireval.plans.runs.provenance import checkpoint_provenance, schedule_audit
from paireval.plans.runs.selection import (
    early_stop,
    recover_best_checkpoint,
    resume_points,
    settings_leaderboard,
)

__all__ = [
    "checkpoint_provenance",
    "early_stop",
    "merge_resumed_logs",
    "recover_best_checkpoint",
    "resume_points",
    "schedule_audit",
    "settings_leaderboard",
    "stage_stats",
    "validation_trajectory",
]
