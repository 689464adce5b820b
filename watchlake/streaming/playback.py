"""Streams over playback logs: silver sessions and daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.functions.numbers import hours, rounded_ratio
from watchlake.layers import Layer
from watchlake.operators.frames import exprs
from watchlake.operators.screening import rejected_rows
from watchlake.scratch import materialize, temporary_scratch
from watchlake.silver import playback
from watchlake.sources import writes
from watchlake.sources.tables import Table, collect_distinct_days
from watchlake.streaming.runner import StreamJob, append_once, by_day, lacks


class SessionStream(StreamJob):
    """Appends sessions from incoming logs to a standalone table, and quarantines invalid logs.

    The user and content dimensions are static. To load a warehouse, use `streaming.warehouse`.
    """

    inputs = ("raw_streaming_logs",)

    def __init__(
        self, spark: SparkSession, path: str, users: DataFrame, content: DataFrame
    ):
        super().__init__(spark, path)
        self.users, self.content = users, content
        silver = Layer(spark, path)
        self.sessions = silver["streaming_sessions"]
        self.quarantine = silver.quarantine("raw_streaming_logs")
        self.appended = (self.sessions, self.quarantine)

    @temporary_scratch()
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        typed_df = materialize(playback.typed_logs(batch_df), "typed_logs")
        sessions = playback.sessions(typed_df, self.users, self.content)
        append_once(
            batch_id,
            {
                self.sessions: writes.with_audit_columns(sessions, self.sessions),
                self.quarantine: rejected_rows(typed_df),
            },
        )

    def result(self) -> DataFrame:
        return writes.read_business_columns(self.sessions)


class DailyMetricsStream(StreamJob):
    """Incrementally maintains exact daily active users, sessions, hours and completion rate.

    Each batch's sums are added to the stored daily totals. A user is counted only if not already in
    `user_days`, which has one row per user and day, so that table must be written second.
    """

    inputs = ("raw_streaming_logs",)

    def __init__(
        self, spark: SparkSession, path: str, users: DataFrame, content: DataFrame
    ):
        super().__init__(spark, path)
        self.users, self.content = users, content
        self.user_days = Table(spark, f"{self.path}/user_days", by_day("metric_date"))
        self.metrics = Table(spark, f"{self.path}/daily_metrics", by_day("metric_date"))
        self.appended = (self.user_days,)

    @temporary_scratch()
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not lacks(self.user_days, batch_id):
            return
        sessions = playback.sessions(
            playback.typed_logs(batch_df), self.users, self.content
        )
        activity = materialize(_aggregate_by_user_and_day(sessions), "user_days")
        days = collect_distinct_days(activity.select("metric_date"))
        new_user_days = activity.select("metric_date", "user_key")
        if self.user_days.exists:
            new_user_days = new_user_days.join(
                self.user_days.read(days), new_user_days.columns, "left_anti"
            )
        if lacks(self.metrics, batch_id):
            user_counts = new_user_days.selectExpr("metric_date", "1L AS users")
            sums = activity.drop("user_key").unionByName(
                user_counts, allowMissingColumns=True
            )
            if self.metrics.exists:
                sums = sums.unionByName(self.metrics.read(days))
            aggs = exprs(*(f"sum({name}) AS {name}" for name in sums.columns[1:]))
            self.metrics.replace(
                sums.groupBy("metric_date").agg(*aggs), days, {"batch": batch_id}
            )
        self.user_days.append(new_user_days, {"batch": batch_id})

    def result(self) -> DataFrame:
        completion_rate = rounded_ratio(
            "percent_hundredths", "sessions * 100", precision=5
        )
        return self.metrics.read().selectExpr(
            "metric_date",
            "users AS daily_active_users",
            "sessions AS total_sessions",
            "completed AS completed_sessions",
            f"{hours('second_hundredths * 0.01')} AS total_hours_streamed",
            f"{completion_rate} AS avg_completion_rate",
        )


def _aggregate_by_user_and_day(sessions: DataFrame) -> DataFrame:
    """Aggregate session metrics per user and day.

    Sums are stored as integers so that their type doesn't widen with repeated aggregation.
    """
    return sessions.groupBy(
        *exprs(f"{playback.SESSION_DAY} AS metric_date", "user_key")
    ).agg(
        *exprs(
            "count(*) AS sessions",
            f"count_if({playback.IS_COMPLETED}) AS completed",
            "sum(bigint(duration_seconds * 100)) AS second_hundredths",
            "sum(bigint(watched_pct * 100)) AS percent_hundredths",
        )
    )
