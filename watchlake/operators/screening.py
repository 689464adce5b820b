"""Row-level validation that separates loadable raw rows from those to quarantine."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from watchlake.operators.frames import compute_once


class ValidationRule(NamedTuple):
    """A check on a raw column. `condition` is SQL that is true on failure and never null."""

    column: str
    reason: str
    condition: str


def missing(column: str) -> ValidationRule:
    return ValidationRule(column, "missing", f"{column} IS NULL")


def unreadable(column: str, parsed_col: str) -> ValidationRule:
    return ValidationRule(
        column, "unreadable", f"{column} IS NOT NULL AND {parsed_col} IS NULL"
    )


def rejected_rows(screened: DataFrame) -> DataFrame:
    """Extract the invalid raw rows and their `faults` from a validated DataFrame."""
    rejected_df = screened.filter("is_faulty").select("rejected.*")
    return rejected_df.selectExpr(
        "* EXCEPT (faults)", "array_compact(faults) AS faults"
    )


@dataclass(frozen=True)
class RowValidator:
    """The single definition of a table's validation rules, shared by loads and quality reports.

    identifiers: required columns; a row with a null in any of them is skipped without validation.
    typed: columns parsed from the raw ones, checked by the rules and kept by the load.
    """

    identifiers: tuple[str, ...]
    typed: Mapping[str, str]
    faults: tuple[ValidationRule, ...]

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows with their typed columns."""
        return self._examined(raw_df).filter(f"NOT ({self._is_faulty})")

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the invalid rows with all raw columns and a `faults` array of every violation."""
        return rejected_rows(self.screened(raw_df))

    def screened(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Validate rows in one pass, returning `columns` (SQL), `is_faulty` and `rejected`."""
        violations_sql = ", ".join(
            f"IF({rule.condition}, named_struct('column_name', '{rule.column}',"
            f" 'raw_value', {rule.column}, 'reason', '{rule.reason}'), NULL)"
            for rule in self.faults
        )
        rejected_struct = (
            f"struct({', '.join(raw_df.columns)}, array({violations_sql}) AS faults)"
        )
        return self._examined(raw_df).selectExpr(
            *columns,
            f"{self._is_faulty} AS is_faulty",
            f"IF({self._is_faulty}, {rejected_struct}, NULL) AS rejected",
        )

    def labelled(self, raw_df: DataFrame) -> DataFrame:
        """Add `screened_out` to every row: 'no_identifier', 'quarantined', or null if accepted."""
        return compute_once(raw_df, self.typed).selectExpr(
            "*",
            f"""CASE WHEN NOT ({self._is_identified}) THEN 'no_identifier'
                     WHEN {self._is_faulty} THEN 'quarantined' END AS screened_out""",
        )

    def _examined(self, raw_df: DataFrame) -> DataFrame:
        return compute_once(raw_df.filter(self._is_identified), self.typed)

    @property
    def _is_identified(self) -> str:
        return " AND ".join(f"{name} IS NOT NULL" for name in self.identifiers)

    @property
    def _is_faulty(self) -> str:
        return " OR ".join(f"({rule.condition})" for rule in self.faults)
