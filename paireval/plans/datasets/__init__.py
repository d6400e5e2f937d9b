"""Jobs that prepare and validate the labelled pairs."""

from paireval.plans.datasets.batches import export_model_batches
from paireval.plans.datasets.checks import (
    bad_labels,
    empty_text_rows,
    label_distribution,
    label_spellings,
    split_size_check,
    unmapped_labels,
)
from paireval.plans.datasets.gate import dataset_stats, verify_data
from paireval.plans.datasets.leakage import (
    approx_leakage_screen,
    contaminated_rows,
    decontaminate_train,
    native_overlap,
    pair_overlap,
)
from paireval.plans.datasets.repeats import (
    approx_unique_pairs,
    duplicate_pairs,
    unique_pairs,
)
from paireval.plans.datasets.scripts import (
    sampled_script_gate,
    script_block_profile,
    script_ratio,
    script_stats,
)
from paireval.plans.datasets.splits import (
    combine_splits,
    export_splits,
    first_n_cap,
    seeded_sample,
)
from paireval.plans.datasets.texts import (
    approx_length_percentiles,
    encode_pairs,
    normalise_text,
    token_budget_stats,
    truncate_pairs,
)

__all__ = [
    "approx_leakage_screen",
    "approx_length_percentiles",
    "approx_unique_pairs",
    "bad_labels",
    "combine_splits",
    "contaminated_rows",
    "dataset_stats",
    "decontaminate_train",
    "duplicate_pairs",
    "empty_text_rows",
    "encode_pairs",
    "export_model_batches",
    "export_splits",
    "first_n_cap",
    "label_distribution",
    "label_spellings",
    "native_overlap",
    "normalise_text",
    "pair_overlap",
    "sampled_script_gate",
    "script_block_profile",
    "script_ratio",
    "script_stats",
    "seeded_sample",
    "split_size_check",
    "token_budget_stats",
    "truncate_pairs",
    "unique_pairs",
    "unmapped_labels",
    "verify_data",
]
