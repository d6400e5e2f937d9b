"""Expressions for parsing labels into class ids and looking up class names."""

import json
import re
from collections.abc import Mapping, Sequence

from paireval.domain import MAX_UNROLLED_CLASSES, N_CLASSES
from paireval.functions.literals import array_literal, map_lookup
from paireval.functions.text import trim_and_lower, is_blank, trimmed

# Suffixes of other columns that share a prefix with the per-class columns and would collide.
_RESERVED_NAMES = {"empty", "examples", "rows", "unlabelled"}


def class_from_integer(label: str, n_classes: int) -> str:
    """Convert an integer label to a class id, or null if it is out of range."""
    return f"IF({label} >= 0 AND {label} < {n_classes}, int({label}), NULL)"


def class_from_numeric_string(label: str, n_classes: int = N_CLASSES) -> str:
    """Parse a label formatted exactly like ``1`` or ``1.0`` as a class id, otherwise null."""
    if n_classes > MAX_UNROLLED_CLASSES:
        digits = rf"regexp_extract({label}, r'\A(0|[1-9][0-9]{{0,8}})(\.0)?\z', 1)"
        return class_from_integer(f"try_cast({digits} AS INT)", n_classes)
    label_to_class = {
        f"{k}{suffix}": k for k in range(n_classes) for suffix in ("", ".0")
    }
    return map_lookup(label, label_to_class, "INT")


def class_from_alias(label: str, aliases: Mapping[str, int]) -> str:
    """Map a free-text label to a class id, ignoring case and padding; null if unknown."""
    return map_lookup(trim_and_lower(label), aliases, "INT")


def class_from_label_map(label: str, label_map: str, n_classes: int = N_CLASSES) -> str:
    """Look up a label's class id in a JSON label map by exact match; null if absent."""
    mapping = json.loads(label_map)
    if not isinstance(mapping, dict) or any(
        type(value) is not int or value not in range(n_classes)
        for value in mapping.values()
    ):
        raise ValueError(
            f"A label map is a JSON object with values from 0 to {n_classes - 1}"
        )
    return map_lookup(label, mapping, "INT")


def parse_integer_label(label: str) -> str:
    """Parse a label as an integer without checking the class range; ``1.5`` returns null."""
    digits = rf"regexp_extract({trimmed(label)}, r'\A([+-]?[0-9]{{1,9}})(\.0+)?\z', 1)"
    return f"try_cast({digits} AS INT)"


def class_name(class_id: str, classes: Sequence[str]) -> str:
    """Return the name for a class id, or null if the id is null."""
    return f"get({array_literal(classes)}, {class_id})"


def class_columns(prefix: str, classes: Sequence[str]) -> list[str]:
    """Return one column name per class, such as ``prob_neutral``.

    Falls back to class ids unless every class name is a valid, unique, unreserved suffix.
    """
    valid_names = {
        name.lower() for name in classes if re.fullmatch(r"\w+", name, re.ASCII)
    }
    suffixes = (
        classes
        if len(valid_names - _RESERVED_NAMES) == len(classes)
        else range(len(classes))
    )
    return [f"{prefix}_{suffix}" for suffix in suffixes]


def example_rejection_reason(gold: str = "gold") -> str:
    """Return the first rejection reason that applies (``bad_label``, ``empty_text``), or null."""
    return f"""CASE
        WHEN {gold} IS NULL THEN 'bad_label'
        WHEN {is_blank("premise")} OR {is_blank("hypothesis")} THEN 'empty_text'
    END"""
