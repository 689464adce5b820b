"""Reference SQL that defines each query's expected result, for validation with DuckDB.

The statements are in the `sql` directory next to each query's code. They reference the input tables
by name and may depend on each other. They favor clarity over performance, using nested loops and
recursion where the library is optimized for scale.

DuckDB divides decimals in floating point, so they write a rounded quotient `a / b` as
`round((a * 1000)::BIGINT // b * 0.001, 2)`, which is exact.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

from watchlake.defaults import CUTOFF_DATE
from watchlake.sources.inputs import RAW_TABLES, TYPED_TABLES, arrival_time_column

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# Statements defined as a base statement plus overrides for some of its upstream tables.
_VARIANTS = {
    "build_warehouse_before_cut": (
        "build_warehouse",
        {
            name: f"FROM main.{name} WHERE {arrival_time_column(name)} < TIMESTAMPTZ '{CUTOFF_DATE} 00:00:00Z'"
            for name in (*RAW_TABLES, *TYPED_TABLES)
        },
    ),
    "control_totals_of_two_loads": (
        "control_totals",
        {"chosen_registrations": "SELECT user_key AS raw_id FROM first_loads_of_users"},
    ),
}


@cache
def statements() -> dict[str, str]:
    """Load the unmodified SQL statements, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_expected_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a query that needs only the input tables by inlining its dependencies as CTEs."""
    sql_by_name = {**statements(), **dict.fromkeys(_VARIANTS, ""), **(overrides or {})}
    ctes = ",\n".join(
        f"{cte} AS (\n{build_expected_sql(*_VARIANTS[cte]) if cte in _VARIANTS else sql_by_name[cte]})"
        for cte in _resolve_dependencies(name, sql_by_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: Mapping[str, str]) -> list[str]:
    direct_deps = dict.fromkeys(
        table
        for table in _TABLE_NAME.findall(sql_by_name[name])
        if table in sql_by_name
    )
    all_deps = [
        dep
        for table in direct_deps
        for dep in _resolve_dependencies(table, sql_by_name)
    ]
    return list(dict.fromkeys([*all_deps, name]))
