"""Exact ratios and means, rounded to two decimals with halves going away from zero."""

from __future__ import annotations


def rounded_ratio(numerator: str, denominator: str | int, precision: int = 18) -> str:
    """The rounded quotient of two integers or decimals; null if the denominator is zero.

    Decimal division would round once by itself and so could push a value over a half. Cutting
    off after the third decimal keeps exactly the digit that decides. That is done on longs, which
    is several times faster, unless the numerator is too large for them.
    """
    divisor = (
        denominator if isinstance(denominator, int) else f"nullif({denominator}, 0)"
    )
    scaled = f"({numerator}) * 1000L"
    thousandths = (
        f"coalesce(try_cast({scaled} AS BIGINT) div {divisor}, {scaled} div {divisor})"
    )
    return f"CAST({thousandths} * 0.001 AS DECIMAL({precision}, 2))"


def percent(part: str, whole: str) -> str:
    """`part` as a rounded percentage of `whole`; 0 if there is no whole."""
    return f"coalesce({rounded_ratio(f'100L * ({part})', whole, precision=5)}, 0.00)"


def percent_sum(column: str) -> str:
    """Aggregate: a sum of percentages, in the widest decimal that still adds as a long."""
    return f"sum(CAST({column} AS DECIMAL(8, 2)))"


def percent_mean(column: str) -> str:
    """Aggregate: the rounded mean of the non-null percentages."""
    return rounded_ratio(percent_sum(column), f"count({column})", precision=5)


def minutes(seconds: str) -> str:
    """Exact seconds as unrounded minutes."""
    return f"(CAST({seconds} AS DOUBLE) / 60)"


def hours(seconds: str) -> str:
    """Exact seconds as unrounded hours."""
    return f"(CAST({seconds} AS DOUBLE) / 3600)"
