"""Merge a batch into a target table. Keys must be unique on each side; matching is null-safe."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.operators.joins import null_safe_join
from watchlake.operators.sieve import sift


def find_missing_rows(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    return null_safe_join(batch, target.select(*key), key, "left_anti")


def find_missing_by_serial_id(
    target: DataFrame, batch: DataFrame, key: str, serial_ids: DataFrame
) -> DataFrame:
    """Find new rows like `find_missing_rows`, but shuffle ids instead of full rows.

    `serial_ids` must contain every id in the batch. Rows above the target's maximum id are new.
    For the rest, an id-only anti join selects the candidates to compare. Parquet statistics let
    the scan skip target files that predate the batch.
    """
    serial_ids = serial_ids.toDF(key)
    slot = f"xxhash64(bigint({key}))"
    (min_batch_id,) = serial_ids.selectExpr(f"min({key})").first()
    target = target.select(key).filter(F.col(key) >= min_batch_id)
    (max_target_id,) = target.selectExpr(f"max({key})").first()
    if max_target_id is None:
        return batch
    in_target_range = F.col(key) <= max_target_id
    missing_slots = find_missing_rows(
        target, serial_ids.filter(in_target_range), [key]
    ).selectExpr(slot)
    batch_candidates, _ = sift(batch.filter(in_target_range), slot, missing_slots)
    target_candidates, _ = sift(target, slot, missing_slots)
    new_df = batch.filter(~in_target_range | F.isnull(key))
    return new_df.unionByName(
        find_missing_rows(target_candidates, batch_candidates, [key])
    )


def merge_rows(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    overwrite_cols: Collection[str],
) -> DataFrame:
    """Return the result of upserting the batch into the target.

    New keys are inserted with all their columns. Matched rows take only `overwrite_cols` from the
    batch, including nulls. Target rows with no match in the batch are unchanged.
    """
    join_condition = " AND ".join(f"old.{name} <=> new.{name}" for name in key)
    joined_df = (
        target.selectExpr("*", "true AS _stored")
        .alias("old")
        .join(
            batch.selectExpr("*", "true AS _sent").alias("new"),
            F.expr(join_condition),
            "full",
        )
    )

    def merge_column(name: str) -> str:
        use_batch_value = "_sent" if name in overwrite_cols else "_stored IS NULL"
        return (
            f"IF({use_batch_value}, new.{name}, old.{name})"
            if name in batch.columns
            else name
        )

    return joined_df.selectExpr(
        *(f"{merge_column(name)} AS {name}" for name in target.columns)
    )
