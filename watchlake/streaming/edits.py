"""Streaming job that applies a change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.audit.audited_table import AuditedTable
from watchlake.streaming.runner import StreamJob


class EditStream(StreamJob):
    """Applies edits to an audited table and its history, starting from the given silver rows.

    Batch IDs are not needed for idempotency, since the table tracks every edit it has processed.
    """

    def __init__(self, audited_table: AuditedTable, silver_df: DataFrame):
        super().__init__(audited_table.spark, audited_table.path)
        self.inputs = (audited_table.entity.feed,)
        self.audited = audited_table
        audited_table.load(silver_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.audited.apply(batch_df)

    def result(self) -> DataFrame:
        return self.audited.state()
