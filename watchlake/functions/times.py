"""Strict parsing of date and timestamp strings. The session time zone must be UTC.

Spark's cast alone is too lenient ('2024', '2024-1-1', zone names), so a regex validates the format
and the cast then rejects invalid dates and times.
"""

from __future__ import annotations

from watchlake.functions.text import matches

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-](?:0\d|1[0-5]):[0-5]\d)"
_TIMESTAMP_PATTERN = rf" *{_DATE}(?:[ T]{_CLOCK}{_ZONE}?)? *"

_DATE_LENGTH = len("2024-01-01")
_MIN_LENGTH_WITH_OFFSET = len("2024-01-01 00:00:00+00:00")


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a timestamp, as UTC unless it has an offset; null if invalid."""
    return (
        f"IF({matches(text, _TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP), NULL)"
    )


def written_date(text: str) -> str:
    """Return SQL for the date part of a valid timestamp string, ignoring its time and offset."""
    return f"try_cast(left(trim({text}), {_DATE_LENGTH}) AS DATE)"


def to_wall_clock_micros(text: str, parsed_ts: str) -> str:
    """Return SQL for a valid string's wall-clock time in microseconds, ignoring its offset.

    Only strings long enough to contain an offset are parsed a second time.
    """
    without_offset = f"CAST(try_cast({text} AS TIMESTAMP_NTZ) AS TIMESTAMP)"
    is_short = f"octet_length({text}) < {_MIN_LENGTH_WITH_OFFSET}"
    return f"unix_micros(IF({is_short}, {parsed_ts}, {without_offset}))"


def classify_timestamp_format(text: str, parsed_ts: str) -> str:
    """Return SQL that labels the format as 'missing', 'unreadable', 'date', 'zoned' or 'local'."""
    return f"""CASE
        WHEN {text} IS NULL THEN 'missing'
        WHEN {parsed_ts} IS NULL THEN 'unreadable'
        WHEN length(trim({text})) = {_DATE_LENGTH} THEN 'date'
        WHEN contains({text}, 'Z') OR substr(trim({text}), -6, 1) IN ('+', '-') THEN 'zoned'
        ELSE 'local' END"""
