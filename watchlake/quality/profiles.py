"""Profiles of how raw strings are parsed, exposing silent zero defaults and invalid timestamps."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from watchlake.functions.readings import ValueParser
from watchlake.functions.times import parse_timestamp, classify_timestamp_format
from watchlake.operators.frames import compute_once, exprs


def profile_parse_outcomes(
    raw_df: DataFrame,
    column: str,
    make_parser: Callable[[str], ValueParser],
    value_column: str,
) -> DataFrame:
    """Parse each distinct string in a column once and return its outcome, value and row count."""
    parser = make_parser("raw_text")
    value_counts = (
        raw_df.selectExpr(f"{column} AS raw_text").groupBy("raw_text").count()
    )
    return value_counts.selectExpr(
        "raw_text",
        f"{parser.outcome} AS outcome",
        f"{parser.value} AS {value_column}",
        "count AS row_count",
    )


def profile_timestamp_formats(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and the earliest and latest timestamp per column and format."""
    unpivoted = raw_df.unpivot([], list(columns), "column_name", "raw_text")
    return (
        compute_once(unpivoted, {"moment": parse_timestamp("raw_text")})
        .selectExpr(
            "column_name",
            f"{classify_timestamp_format('raw_text', 'moment')} AS outcome",
            "moment",
        )
        .groupBy("column_name", "outcome")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "min(moment) AS earliest",
                "max(moment) AS latest",
            )
        )
    )
