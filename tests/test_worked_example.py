"""Tests comparing facts, views, aggregates and reports with manually calculated results."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest

from tests.support import create_df, utc
from watchlake.insights.concurrency import peak_concurrent_sessions
from watchlake.ready_made import discover_queries
from watchlake.reports.queries import run_report_pack


def test_peak_concurrency_handles_midnight_boundaries_and_adjacent_sessions(spark):
    intervals = [
        ("01 23", "02 00"),
        ("01 23", "03 01"),
        ("01 23", "02 05"),
        ("02 05", "02 06"),
    ]
    intervals += [("03 00", "03 01"), ("03 01", "03 02"), ("03 07", "03 07")]
    rows = [
        tuple(utc(f"2024-05-{day_hour}:00") for day_hour in interval)
        for interval in intervals
    ]
    sessions_df = create_df(spark, "start_ts timestamp, end_ts timestamp", rows)
    assert format_rows(peak_concurrent_sessions(sessions_df)) == [
        "05-01; 3; 0; 3; 05-01 23",
        "05-02; 1; 2; 2; 05-02",
        "05-03; 2; 1; 2; 05-03",
    ]


def format_rows(df) -> list[str]:
    def format_value(value) -> str:
        if isinstance(value, date):
            return re.sub(r"^2024-|([ :]00)*\+00:00$", "", str(value))
        if isinstance(value, (Decimal, float)):
            return f"{float(value):.12g}"
        return "-" if value is None else str(value)

    return sorted(
        "; ".join(map(format_value, row.values())) for row in df.toArrow().to_pylist()
    )
