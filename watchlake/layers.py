"""Table layouts (keys, partitioning and surrogate ids) and the layers that store the tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from watchlake.files import Folder
from watchlake.scratch import scratch_folder
from watchlake.session import configure
from watchlake.silver.advertising import AD_KEY, IMPRESSION_DAY
from watchlake.silver.playback import SESSION_DAY, SESSION_KEY
from watchlake.sources.inputs import (
    ARRIVAL_TIME_COLUMN,
    RAW_TABLES,
    TYPED_TABLES,
    serial_id_column,
)
from watchlake.sources.tables import TableLayout, Table

_ARRIVAL_DAY = f"CAST({ARRIVAL_TIME_COLUMN} AS DATE)"

# Only tables that grow with event volume are partitioned, with daily partitions where loads
# overwrite individual days. Unlisted tables use the default layout.
LAYOUTS = {
    # Bronze
    "user_registrations": TableLayout(("raw_id",)),
    "raw_catalog_data": TableLayout(("raw_catalog_id",)),
    "raw_streaming_logs": TableLayout(("raw_log_id",), _ARRIVAL_DAY, gather=False),
    "raw_ad_impressions": TableLayout(
        ("raw_impression_id",), _ARRIVAL_DAY, gather=False
    ),
    "raw_subscription_data": TableLayout(("raw_subscription_id",)),
    # Silver, with each table's surrogate id column and its start value
    "countries": TableLayout(("country_name",), None, "country_id", 1),
    "subscription_plans": TableLayout(("plan_name",), None, "plan_id", 1),
    "users": TableLayout(("email",), None, "user_id", 1001),
    "subscriptions": TableLayout(
        ("raw_subscription_id", "user_key"), None, "subscription_id", 2001
    ),
    "content": TableLayout(("content_key",), None, "content_id", 3001),
    "genres": TableLayout(("genre_name",), None, "genre_id", 4001),
    "artists_directors": TableLayout(("artist_name",), None, "artist_id", 5001),
    "content_genres": TableLayout(
        ("content_key", "genre_name"), None, "content_genre_id", 6001
    ),
    "content_artists": TableLayout(
        ("content_key", "artist_name", "role_description"),
        None,
        "content_artist_id",
        7001,
    ),
    "devices": TableLayout(("device_type",), None, "device_id", 8001),
    "streaming_sessions": TableLayout(
        SESSION_KEY, SESSION_DAY, "session_id", 9001, gather=False
    ),
    "ad_campaigns": TableLayout(("advertiser",), None, "campaign_id", 12001),
    "ads": TableLayout(AD_KEY, None, "ad_id", 13001),
    "ad_impressions": TableLayout(
        ("raw_impression_id", *AD_KEY, *SESSION_KEY),
        IMPRESSION_DAY,
        "ad_impression_id",
        14001,
        unit="day",
    ),
    "typed_logs": TableLayout(("raw_log_id",)),
    "typed_impressions": TableLayout(
        ("raw_impression_id",), IMPRESSION_DAY, gather=False
    ),
    "lasting_sessions": TableLayout(SESSION_KEY),
    **{name: TableLayout((serial_id_column(name),)) for name in TYPED_TABLES},
    **{
        f"quarantined_{name}": TableLayout((serial_id_column(name),))
        for name in RAW_TABLES
    },
    # Gold
    "dim_date": TableLayout(("full_date",)),
    "dim_time_of_day": TableLayout(("hour",)),
    "dim_users": TableLayout(("user_key",)),
    "dim_content": TableLayout(("content_key",)),
    "dim_devices": TableLayout(("device_type",)),
    "dim_genres": TableLayout(("genre_name",)),
    "fact_user_activity": TableLayout(day="activity_date", unit="day", gather=False),
    "fact_content_popularity": TableLayout(
        day="activity_date", unit="day", gather=False
    ),
    "fact_ad_performance": TableLayout(day="impression_date", unit="day", gather=False),
    # Aggregates
    "monthly_user_activity": TableLayout(
        ("user_key", "activity_month"), "activity_month", gather=False
    ),
    "content_popularity_by_genre": TableLayout(("genre_name", "content_type")),
    "ad_performance_metrics": TableLayout(AD_KEY),
    "daily_platform_metrics": TableLayout(("metric_date",), "metric_date", unit="day"),
    "daily_viewer_summaries": TableLayout(("day",), "day"),
    "genre_viewer_summaries": TableLayout(("day", "genre_name"), "day"),
}


class Layer:
    """A directory of tables, accessed as `layer["users"]`. Tables are opened lazily and reused."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layouts: Mapping[str, TableLayout] = LAYOUTS,
    ):
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self._layouts = layouts
        self._opened: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Layer:
        """Create an empty layer in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark, label))

    @classmethod
    def one_off(cls, spark: SparkSession, label: str) -> Layer:
        """Create an unpartitioned scratch layer for tables written once and read in full."""
        unpartitioned_layouts = {
            name: replace(layout, day=None) for name, layout in LAYOUTS.items()
        }
        return cls(spark, scratch_folder(spark, label), unpartitioned_layouts)

    def __getitem__(self, name: str) -> Table:
        if name not in self._opened:
            table = Table(
                self.spark,
                f"{self.path}/{name}",
                self._layouts.get(name, TableLayout()),
            )
            self._opened.setdefault(name, table)
        return self._opened[name]

    def tables(self) -> dict[str, Table]:
        """Return the tables that have been written, keyed by name."""
        names = Folder(self.spark, self.path).names("*")
        return {name: self[name] for name in names if self[name].exists}

    def read(self, *names: str) -> dict[str, DataFrame]:
        return {name: self[name].read() for name in names}

    def quarantine(self, raw_table: str) -> Table:
        """Return the quarantine table for a raw table's rejected rows."""
        return self[f"quarantined_{raw_table}"]
