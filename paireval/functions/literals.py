"""Conversion of Python values to SQL literals."""

import re
from collections.abc import Iterable, Mapping

Scalar = str | int | float

_NEEDS_NO_ESCAPING = re.compile(r"[\w .:/-]*", re.ASCII)


def literal(value: Scalar) -> str:
    """Return a SQL literal. Strings with special characters are hex-encoded, so any is safe."""
    if isinstance(value, str):
        if _NEEDS_NO_ESCAPING.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def quote_string(text: str) -> str:
    """Escape and quote a string for SQL clauses that do not accept an expression."""
    escaped = re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text)
    return f"'{escaped}'"


def array_literal(values: Iterable[Scalar]) -> str:
    """Return a SQL array literal of the values."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, allowed: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``allowed`` is empty."""
    in_list = ", ".join(map(literal, allowed))
    return f"({value} IN ({in_list}))" if in_list else "false"


def all_equal(column_values: Mapping[str, Scalar]) -> str:
    """Build a predicate that each column equals its value, or ``true`` if the mapping is empty."""
    return (
        " AND ".join(
            f"{name} = {literal(value)}" for name, value in column_values.items()
        )
        or "true"
    )


def map_lookup(key: str, mapping: Mapping[str, Scalar], value_type: str) -> str:
    """Look up ``key`` in a literal map by exact match; null if absent."""
    entries = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    return f"try_element_at(CAST(map({entries}) AS MAP<STRING, {value_type}>), {key})"
