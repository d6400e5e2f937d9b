"""Default label and header aliases for manually created files.

Used when the data directory does not provide its own alias tables.
"""

# Label aliases (trimmed, lowercase), keyed by class index.
_LABEL_SPELLINGS = {
    0: ("entailment", "entail", "entailed", "e", "0", "0.0"),
    1: ("neutral", "neither", "n", "1", "1.0"),
    2: ("contradiction", "contradict", "contradictory", "c", "2", "2.0"),
}

# Header aliases (trimmed, lowercase), keyed by canonical column name.
_HEADER_SPELLINGS = {
    "premise": (
        "premise",
        "sentence1",
        "sent1",
        "text_a",
        "context",
        "premise_odia",
        "premise_text",
    ),
    "hypothesis": (
        "hypothesis",
        "sentence2",
        "sent2",
        "text_b",
        "hypothesis_odia",
        "hypothesis_text",
    ),
    "label": ("label", "gold_label", "gold", "annotation", "labels", "class"),
}

LABEL_ALIASES = {
    alias: label for label, aliases in _LABEL_SPELLINGS.items() for alias in aliases
}
HEADER_ALIASES = {
    alias: column for column, aliases in _HEADER_SPELLINGS.items() for alias in aliases
}
