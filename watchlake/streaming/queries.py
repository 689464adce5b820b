"""Backfill the streaming jobs from a folder of input tables into a new working folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.audit.audited_table import AuditedTable
from watchlake.audit.entities import USERS
from watchlake.defaults import CUTOFF_DATE
from watchlake.model import Model
from watchlake.operators.frames import union_all
from watchlake.scratch import scratch_folder
from watchlake.sources.inputs import RAW_TABLES, TYPED_TABLES
from watchlake.streaming.advertising import AttributionStream, HourlyCtrStream
from watchlake.streaming.edits import EditStream
from watchlake.streaming.playback import DailyMetricsStream, SessionStream


def _sum_by_day(**metrics: DataFrame) -> DataFrame:
    """Sum each (time, value) DataFrame by `metric_date` into a column named after its keyword."""
    long_df = union_all(
        df.toDF("time", "n").selectExpr(
            "date(time) AS metric_date", f"'{name}' AS figure", "n"
        )
        for name, df in metrics.items()
    )
    return (
        long_df.groupBy("metric_date").pivot("figure", list(metrics)).sum("n").fillna(0)
    )
