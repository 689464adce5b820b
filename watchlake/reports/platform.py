"""Platform-wide reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.functions.numbers import percent, rounded_ratio
from watchlake.operators.frames import exprs, row_counts


def last_week_kpis(daily: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return daily metrics and click-through rate, starting `days` days before the as-of date."""
    recent = daily.filter(f"metric_date >= DATE '{as_of - timedelta(days=days)}'")
    return recent.orderBy(F.desc("metric_date")).selectExpr(
        "metric_date",
        "daily_active_users",
        "total_sessions",
        "unique_content_played",
        f"{rounded_ratio('total_seconds', 3600)} AS hours_streamed",
        "avg_completion_rate",
        "completed_sessions",
        "total_ad_impressions",
        "total_ad_clicks",
        f"{percent('total_ad_clicks', 'total_ad_impressions')} AS daily_ctr",
    )


def weekly_trend(daily: DataFrame, as_of: date, weeks: int = 4) -> DataFrame:
    """Roll up daily metrics by Monday-based week, starting `weeks` weeks before the as-of date."""
    return (
        daily.filter(f"metric_date >= DATE '{as_of - timedelta(weeks=weeks)}'")
        .groupBy(*exprs("trunc(metric_date, 'week') AS week_start"))
        .agg(
            *exprs(
                "avg(daily_active_users) AS avg_daily_active_users",
                "sum(total_sessions) AS total_sessions",
                f"{rounded_ratio('sum(total_seconds)', 3600)} AS total_hours",
            )
        )
        .orderBy(F.desc("week_start"))
    )


def platform_totals(
    users: DataFrame,
    content: DataFrame,
    sessions: DataFrame,
    impressions: DataFrame,
    playlists: DataFrame,
) -> DataFrame:
    """Return the platform-wide row counts as strings, with their dashboard labels."""
    tables = {
        "Total Usuarios": users,
        "Total Contenido": content,
        "Total Sesiones Streaming": sessions,
        "Total Impresiones Publicidad": impressions,
        "Total Playlists": playlists.join(users, "user_key", "left_semi"),
    }
    return row_counts(tables, "metric").selectExpr(
        "metric", "CAST(row_count AS STRING) AS metric_value"
    )
