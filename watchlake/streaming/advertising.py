"""Streams over ad impressions: hourly click-through rates, and attribution to playbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.functions.numbers import percent
from watchlake.functions.times import parse_timestamp
from watchlake.operators.frames import compute_once, exprs
from watchlake.operators.intervals import interval_join
from watchlake.operators.sieve import day_slot, sift
from watchlake.quality.checks import MAX_SESSION_SECONDS
from watchlake.scratch import materialize, temporary_scratch
from watchlake.silver.advertising import IMPRESSION_DAY, timed_impressions
from watchlake.silver.playback import SESSION_DAY
from watchlake.sources.tables import Table, collect_distinct_days
from watchlake.streaming.runner import StreamJob, append_once, by_day, lacks

_JOIN_KEY = ("user_id", "content_id")


class HourlyCtrStream(StreamJob):
    """Incrementally aggregates impressions, clicks and click-through rate per ad and hour."""

    inputs = ("raw_ad_impressions",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.hours = Table(
            spark, f"{self.path}/hourly_ad_ctr", by_day("date(hour_start)")
        )

    def prepare(self, raw_impressions: DataFrame) -> DataFrame:
        return timed_impressions(raw_impressions).selectExpr(
            "ad_id",
            "date_trunc('hour', impression_ts) AS hour_start",
            "1L AS total_impressions",
            "IF(clicked, 1L, 0L) AS total_clicks",
        )

    @temporary_scratch()
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not lacks(self.hours, batch_id):
            return
        counts, days = _sum_hourly_counts(batch_df), None
        if self.hours.exists:
            counts = materialize(counts, "hourly_counts")
            days = collect_distinct_days(counts.select("hour_start"))
            counts = _sum_hourly_counts(
                counts.unionByName(self.hours.read(days).drop("ctr_percentage"))
            )
        ctr_expr = f"{percent('total_clicks', 'total_impressions')} AS ctr_percentage"
        self.hours.replace(counts.selectExpr("*", ctr_expr), days, {"batch": batch_id})

    def result(self) -> DataFrame:
        return self.hours.read()


class AttributionStream(StreamJob):
    """Joins impressions to the playback intervals that contain them, regardless of arrival order.

    Both sides are stored as join state. Each batch appends the matches that involve one of its
    rows, and updates the unmatched impressions for the affected days.
    """

    inputs = ("raw_ad_impressions", "raw_streaming_logs")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.playbacks = Table(spark, f"{self.path}/playbacks", by_day(SESSION_DAY))
        self.impressions = Table(
            spark, f"{self.path}/impressions", by_day(IMPRESSION_DAY)
        )
        self.matches = Table(spark, f"{self.path}/matches", by_day(IMPRESSION_DAY))
        self.unmatched = Table(spark, f"{self.path}/unmatched", by_day(IMPRESSION_DAY))
        self.appended = (self.playbacks, self.impressions, self.matches)

    def prepare(self, raw_impressions: DataFrame, logs: DataFrame) -> DataFrame:
        impressions = timed_impressions(raw_impressions).selectExpr(
            "struct(*) AS impression"
        )
        playbacks = _parse_playback_intervals(logs).selectExpr("struct(*) AS playback")
        return impressions.unionByName(playbacks, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not lacks(self.unmatched, batch_id):
            return
        append_once(
            batch_id,
            {
                self.impressions: batch_df.filter("impression IS NOT NULL").select(
                    "impression.*"
                ),
                self.playbacks: batch_df.filter("playback IS NOT NULL").select(
                    "playback.*"
                ),
            },
        )

        new_impressions = self.impressions.last_written()
        days = collect_distinct_days(
            new_impressions.select("impression_ts"),
            self.playbacks.last_written().selectExpr(
                "explode(array(start_ts, covered_until))"
            ),
        )
        append_once(batch_id, {self.matches: self._new_matches(days)})

        pending = new_impressions
        if self.unmatched.exists:
            pending = pending.unionByName(self.unmatched.read(days))
        pending = pending.join(
            self.matches.last_written(), "raw_impression_id", "left_anti"
        )
        self.unmatched.replace(
            pending, days, {"batch": batch_id, "matches": self.matches.version}
        )

    def result(self) -> DataFrame:
        """Return matches and unmatched impressions as of the last batch committed to both."""
        matches = self.matches.written_up_to(self.unmatched.progress["matches"])
        return matches.unionByName(self.unmatched.read(), allowMissingColumns=True)

    def _new_matches(self, days: list[str]) -> DataFrame:
        """Return the matches that involve a row from the latest batch.

        Late data can affect most days, so existing rows are prefiltered against the new ones before
        the join.
        """
        new_impressions = self.impressions.last_written()
        new_playbacks = self.playbacks.last_written()
        earliest_start = f"impression_ts - INTERVAL {MAX_SESSION_SECONDS} SECONDS"
        start_bounds = _boundary_times(new_impressions, earliest_start, "impression_ts")
        playback_bounds = _boundary_times(new_playbacks, "start_ts", "covered_until")
        impressions = _read_join_candidates(
            self.impressions, "impression_ts", playback_bounds, days
        )
        playbacks = _read_join_candidates(
            self.playbacks,
            "start_ts",
            start_bounds,
            collect_distinct_days(start_bounds.select("at")),
        )
        return _match_impressions(impressions, playbacks)


def _boundary_times(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
    """Explode each row into its join key and both time bounds, in the column `at`.

    The bounds are SQL expressions and must be less than a day apart.
    """
    return df.selectExpr(*_JOIN_KEY, f"explode(array({start_expr}, {end_expr})) AS at")


def _read_join_candidates(
    table: Table, ts_col: str, bounds: DataFrame, days: list[str]
) -> DataFrame:
    """Read the latest batch, flagged `new_<table>`, and older rows that may match by key and day."""
    slots = bounds.selectExpr(day_slot("at", *_JOIN_KEY))
    old_df, _ = sift(
        table.written_up_to(table.version - 1, days),
        day_slot(ts_col, *_JOIN_KEY),
        slots,
    )
    new_df = table.last_written().selectExpr("*", f"true AS new_{table.name}")
    return new_df.unionByName(old_df.selectExpr("*", f"false AS new_{table.name}"))


def _parse_playback_intervals(logs: DataFrame) -> DataFrame:
    """Parse logs with valid timestamps into intervals capped at `MAX_SESSION_SECONDS`."""
    parsed_df = compute_once(
        logs.filter("user_id IS NOT NULL AND content_id IS NOT NULL"),
        {
            "start_ts": parse_timestamp("timestamp_inicio"),
            "end_ts": parse_timestamp("timestamp_fin"),
        },
    )
    has_valid_timestamps = (
        "start_ts IS NOT NULL AND (end_ts IS NOT NULL OR timestamp_fin IS NULL)"
    )
    return parsed_df.filter(has_valid_timestamps).selectExpr(
        "raw_log_id",
        "user_id",
        "content_id",
        "start_ts",
        f"least(end_ts, start_ts + INTERVAL {MAX_SESSION_SECONDS} SECONDS) AS covered_until",
    )


def _match_impressions(impressions: DataFrame, playbacks: DataFrame) -> DataFrame:
    joined_df = interval_join(
        impressions,
        playbacks,
        _JOIN_KEY,
        at="impression_ts",
        start="start_ts",
        end="covered_until",
        how="inner",
    )
    return joined_df.filter("new_impressions OR new_playbacks").selectExpr(
        "raw_impression_id",
        "raw_log_id",
        "ad_id",
        "user_id",
        "content_id",
        "impression_ts",
        "start_ts",
        "clicked",
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("ad_id", "hour_start").agg(
        *exprs(
            "sum(total_impressions) AS total_impressions",
            "sum(total_clicks) AS total_clicks",
        )
    )
