"""Write strategies for stored tables. Each can be rerun without creating duplicate rows.

`created_run` and `updated_run` record the table version that wrote a row.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.constraints import require_unique
from watchlake.operators.joins import null_safe_join
from watchlake.operators.merge import (
    merge_rows,
    find_missing_by_serial_id,
    find_missing_rows,
)
from watchlake.sources.tables import Check, Days, Progress, Table

_CREATED_COLUMNS = ("created_at", "created_run")
_UPDATED_COLUMNS = ("updated_at", "updated_run")


def with_audit_columns(
    rows: DataFrame, table: Table, prefix: str = "created"
) -> DataFrame:
    """Add audit columns with the current timestamp and the table's next version."""
    return rows.selectExpr(
        "*",
        f"current_timestamp() AS {prefix}_at",
        f"{table.version + 1} AS {prefix}_run",
    )


def read_business_columns(table: Table) -> DataFrame:
    """Read a table without its surrogate id and audit columns."""
    id_columns = [table.layout.id_column] if table.layout.id_column else []
    return table.read().drop(*id_columns, *_CREATED_COLUMNS, *_UPDATED_COLUMNS)


def insert_missing(
    table: Table,
    rows: DataFrame,
    progress: Progress = None,
    check: Check = None,
    serial_ids: DataFrame | None = None,
) -> None:
    """Append rows whose key is not yet in the table. Existing rows are never updated.

    If the key is a serial id, pass the batch's `serial_ids` to avoid shuffling its rows.
    """
    if table.exists:
        existing_df, key = table.read(), table.layout.key
        if serial_ids is None:
            rows = find_missing_rows(existing_df, rows, key)
        else:
            rows = find_missing_by_serial_id(existing_df, rows, key[0], serial_ids)
    table.append(rows, progress, check, if_any=True)


def upsert(
    table: Table,
    rows: DataFrame,
    update_cols: Collection[str] | None = None,
    progress: Progress = None,
) -> None:
    """Insert new keys and update `update_cols` (all columns by default) for existing keys.

    Every row in the batch gets a new `updated_at`, even if unchanged; `created_at` is preserved.
    """
    update_cols = rows.columns if update_cols is None else update_cols
    rows = with_audit_columns(with_audit_columns(rows, table), table, "updated")
    if table.exists:
        rows = merge_rows(
            table.read(), rows, table.layout.key, {*update_cols, *_UPDATED_COLUMNS}
        )
    table.replace(rows, progress=progress)


def merge_delivery(
    table: Table,
    source_df: DataFrame,
    update_cols: Sequence[str],
    now: datetime | None = None,
) -> None:
    """Insert new keys as delivered, and update `update_cols` for existing keys where they differ.

    Updates also set `updated_at`, if present, to `now` (the current time by default). Other columns
    and rows absent from the source are preserved. Files are rewritten only if a stored row changes.
    """
    key = table.layout.key
    row = f"struct({', '.join(update_cols)})"
    rows = source_df.selectExpr("*", f"{table.version + 1} AS created_run")
    if not table.exists:
        publish(table, rows)
        return
    make_unique_key_check(table)(source_df)
    joined_df = null_safe_join(
        rows, table.read().selectExpr(*key, f"{row} AS _old"), key, "left"
    )
    changes = joined_df.filter(f"NOT _old <=> {row}")
    if changes.filter("_old IS NOT NULL").isEmpty():
        table.append(changes.drop("_old"), if_any=True)
        return
    if "updated_at" in rows.columns:
        update_ts = F.current_timestamp() if now is None else F.lit(now)
        changes = changes.withColumn(
            "updated_at", F.nvl2("_old", update_ts, "updated_at")
        )
    table.replace(
        merge_rows(
            table.read(), changes.drop("_old"), key, {*update_cols, "updated_at"}
        )
    )


def synchronize(
    table: Table,
    rows: DataFrame,
    days: Days,
    progress: Progress = None,
    check: Check = None,
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
) -> None:
    """Overwrite the table, or the given days, preserving the surrogate ids of existing keys.

    `split` divides the existing rows for those days into rows to replace and rows to retain.
    """
    columns = rows.columns
    rows = with_audit_columns(rows, table)
    if table.exists:
        key = table.layout.key
        id_column = table.layout.id_column
        replaced_df, retained_df = (
            split(table.read(days)) if split else (table.read(days), None)
        )
        existing_metadata = replaced_df.selectExpr(
            *key, id_column, *(f"{name} AS earlier_{name}" for name in _CREATED_COLUMNS)
        )
        rows = null_safe_join(rows, existing_metadata, key, "left").selectExpr(
            *columns,
            *(
                f"coalesce(earlier_{name}, {name}) AS {name}"
                for name in _CREATED_COLUMNS
            ),
            id_column,
        )
        rows = rows if retained_df is None else rows.unionByName(retained_df)
    table.replace(rows, days, progress, check)


def publish(
    table: Table, rows: DataFrame, days: Days = None, progress: Progress = None
) -> None:
    """Overwrite the table, or the given days, failing if the new rows contain duplicate keys."""
    table.replace(rows, days, progress, make_unique_key_check(table))


def make_unique_key_check(table: Table) -> Check:
    """Return a check that the table's key is unique within a single write."""
    return partial(require_unique, key=table.layout.key, table_name=table.name)
