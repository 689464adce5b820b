"""Silver transformations for devices and playback sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.functions.times import to_wall_clock_micros
from watchlake.operators.frames import repartition_if_small
from watchlake.silver import screens

SESSION_KEY = ("raw_log_id", "user_key", "content_key")

# A session is attributed entirely to its start date.
SESSION_DAY = "CAST(start_ts AS DATE)"
SESSION_MONTH = f"trunc({SESSION_DAY}, 'month')"

# True if a session is open-ended or extends past its start date.
IS_OPEN_OR_MULTI_DAY = f"(end_ts IS NULL OR date(end_ts) > {SESSION_DAY})"

# A playback counts as completed once the watched percentage reaches this threshold.
IS_COMPLETED = "watched_pct >= 90"


def devices(logs: DataFrame) -> DataFrame:
    """Return distinct device types, including the empty string. Logs have no operating system."""
    device_types = logs.filter("dispositivo IS NOT NULL").selectExpr(
        "trim(dispositivo) AS device_type"
    )
    return device_types.distinct().selectExpr(
        "device_type", "CAST(NULL AS STRING) AS operating_system"
    )


def typed_logs(logs: DataFrame) -> DataFrame:
    """Parse and validate logs that have both source IDs, without resolving foreign keys.

    Duration is the difference between the wall-clock start and end times, ignoring UTC offsets.
    """
    start_micros = to_wall_clock_micros("timestamp_inicio", "start_ts")
    end_micros = to_wall_clock_micros("timestamp_fin", "end_ts")
    return screens.LOGS.screened(
        repartition_if_small(logs, "raw_log_id"),
        "raw_log_id",
        "user_id AS source_user_id",
        "content_id AS source_content_id",
        "trim(dispositivo) AS device_type",
        "start_ts",
        "end_ts",
        f"CAST(({end_micros} - {start_micros}) * 0.000001 AS DECIMAL(18, 2)) AS duration_seconds",
        "watched_pct",
    )


def sessions(typed: DataFrame, users: DataFrame, content: DataFrame) -> DataFrame:
    """Return one session per valid log and each user and content item matching its source IDs.

    To reduce shuffle size, `end_ts` is carried through the joins as a delta from start plus
    duration, which is usually zero and compresses well.
    """
    expected_end_micros = "(unix_micros(start_ts) + nvl(try_cast(duration_seconds * 1000000 AS BIGINT), 0))"
    valid_logs = typed.filter("NOT is_faulty").selectExpr(
        "*", f"unix_micros(end_ts) - {expected_end_micros} AS overrun"
    )
    return with_user_and_content(valid_logs, users, content, "inner").selectExpr(
        *SESSION_KEY,
        "device_type",
        "start_ts",
        f"timestamp_micros({expected_end_micros} + overrun) AS end_ts",
        "duration_seconds",
        "watched_pct",
    )


def lasting_sessions(sessions: DataFrame) -> DataFrame:
    """Return the small subset of sessions that are open-ended or extend past their start date."""
    return sessions.filter(IS_OPEN_OR_MULTI_DAY).select(
        *SESSION_KEY, "start_ts", "end_ts"
    )


def with_user_and_content(
    events: DataFrame, users: DataFrame, content: DataFrame, how: str
) -> DataFrame:
    """Look up `user_key` and `content_key` by source ID; non-unique IDs yield one row per match.

    Both tables grow with the platform, so broadcasting is left to Spark's size threshold. When
    they are too large, adaptive query execution handles skew from popular titles or shared accounts.
    """
    return events.join(
        users.selectExpr("source_user_id", "user_key"), "source_user_id", how
    ).join(
        content.selectExpr("source_content_id", "content_key"), "source_content_id", how
    )
