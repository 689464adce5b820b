"""String cleaning expressions. Trimming removes only spaces, and Unicode is never normalized."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def is_one_of(text: str, values: Iterable[str]) -> str:
    return f"{text} IN ({', '.join(map(literal, values))})"


def matches(text: str, pattern: str) -> str:
    """Check whether the pattern matches the entire string, including any trailing newline."""
    return rf"{text} RLIKE r'^(?:{pattern})\z'"


def folded(text: str) -> str:
    """Trim and lowercase a string, for comparing emails, types and statuses."""
    return f"lower(trim({text}))"


def split_distinct(text: str) -> str:
    """Split a comma-separated string into an array of distinct, trimmed, non-empty values."""
    tokens = f"transform(split({text}, ','), piece -> trim(piece))"
    return f"array_distinct(array_remove({tokens}, ''))"


def concat_sorted(column: str, distinct: bool = False) -> str:
    """Aggregate a group's values into a comma-separated string, sorted by code point."""
    collect_fn = "collect_set" if distinct else "collect_list"
    return f"array_join(sort_array({collect_fn}({column})), ', ')"


def map_value(text: str, mapping: Mapping[str, str]) -> str:
    """Look up `text` in a small static mapping, returning null if there is no match."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items()
    )
    return f"CASE {text} {branches} END"
