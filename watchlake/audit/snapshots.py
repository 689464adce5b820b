"""Change history for sources that send full snapshots instead of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.audit.entities import Entity
from watchlake.operators.changes import diff_snapshots
from watchlake.sources.tables import Table


class SnapshotHistory:
    """Stores a series of snapshots and the diffs between consecutive ones."""

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        self.entity = entity
        self.snapshots = Table(spark, f"{path}/snapshots")
        self.differences = Table(spark, f"{path}/differences")

    def add(self, snapshot: DataFrame) -> None:
        """Store a snapshot and append its diff. The first snapshot produces no history."""
        snapshot_no = self.snapshots.version + 1
        self.snapshots.append(
            snapshot.selectExpr(
                self.entity.key, *self.entity.values, f"{snapshot_no} AS snapshot_no"
            )
        )
        last_compared_no = self.differences.progress.get("snapshots", 1)
        for pending_no in range(last_compared_no + 1, snapshot_no + 1):
            self._compare(pending_no)

    def history(self) -> DataFrame:
        """Return the inserts, updates and deletes for each `snapshot_no`, with JSON images."""
        return self.differences.read()

    def _compare(self, snapshot_no: int) -> None:
        old_df, new_df = (
            self.snapshots.written_after(n - 1).filter(f"snapshot_no = {n}")
            for n in (snapshot_no - 1, snapshot_no)
        )
        changes = diff_snapshots(
            old_df, new_df, self.entity.key, list(self.entity.values)
        )
        self.differences.append(
            self.entity.with_images(changes).selectExpr(
                "*", f"{snapshot_no} AS snapshot_no"
            ),
            progress={"snapshots": snapshot_no},
        )
