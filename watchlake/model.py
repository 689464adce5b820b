"""The dependency graph that defines how every table is derived from the inputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from watchlake.gold import dimensions, facts
from watchlake.insights import sketches
from watchlake.operators.frames import with_reusable_shuffle
from watchlake.scratch import materialize
from watchlake.serving import aggregates, views
from watchlake.session import configure, run_concurrently
from watchlake.silver import accounts, advertising, catalog, playback
from watchlake.sources.inputs import INPUTS, arrival_time_column, read_input
from watchlake.sources.tables import Table

# Table name -> (transform, *dependencies). Transforms with no dependencies get the SparkSession.
SILVER = {
    "countries": (accounts.countries, "user_registrations"),
    "subscription_plans": (accounts.subscription_plans,),
    "users": (accounts.users, "user_registrations"),
    "subscriptions": (accounts.subscriptions, "raw_subscription_data", "users"),
    "content": (catalog.content, "raw_catalog_data"),
    "genres": (catalog.genres, "raw_catalog_data"),
    "artists_directors": (catalog.artists, "raw_catalog_data"),
    "content_genres": (catalog.content_genres, "raw_catalog_data", "content"),
    "content_artists": (catalog.content_artists, "raw_catalog_data", "content"),
    "devices": (playback.devices, "raw_streaming_logs"),
    "streaming_sessions": (playback.sessions, "typed_logs", "users", "content"),
    "ad_campaigns": (advertising.campaigns, "raw_ad_impressions"),
    "ads": (advertising.ads, "raw_ad_impressions"),
    "ad_impressions": (
        advertising.impressions,
        "typed_impressions",
        "ads",
        "users",
        "content",
        "streaming_sessions",
    ),
}

GOLD = {
    "dim_date": (dimensions.dim_date,),
    "dim_time_of_day": (dimensions.dim_time_of_day,),
    "dim_users": (dimensions.dim_users, "users", "streaming_sessions"),
    "dim_content": (
        dimensions.dim_content,
        "content",
        "content_genres",
        "content_artists",
    ),
    "dim_devices": (dimensions.dim_devices, "devices"),
    "dim_genres": (dimensions.dim_genres, "genres", "genre_tree"),
    "fact_user_activity": (facts.user_activity, "streaming_sessions", "dim_date"),
    "fact_content_popularity": (
        facts.content_popularity,
        "streaming_sessions",
        "content_genres",
        "dim_date",
    ),
    "fact_ad_performance": (facts.ad_performance, "ad_impressions", "dim_date"),
}

VIEWS = {
    "view_user_profile": (
        views.user_profile,
        "users",
        "subscriptions",
        "streaming_sessions",
    ),
    "view_content_catalog": (views.content_catalog, "content_totals"),
    "view_playback_history": (
        views.playback_history,
        "streaming_sessions",
        "users",
        "content",
        "content_genres",
    ),
    "view_playlist_details": (
        views.playlist_details,
        "playlists",
        "playlist_items",
        "users",
        "content",
    ),
    "view_campaign_performance": (
        views.campaign_performance,
        "ad_campaigns",
        "ads",
        "ad_impressions",
    ),
}

AGGREGATES = {
    "monthly_user_activity": (
        aggregates.monthly_user_activity,
        "streaming_sessions",
        "users",
    ),
    "content_popularity_by_genre": (
        aggregates.content_popularity_by_genre,
        "content_genres",
        "content",
        "viewings",
    ),
    "ad_performance_metrics": (
        aggregates.ad_performance_metrics,
        "ads",
        "ad_impressions",
    ),
    "daily_platform_metrics": (
        aggregates.daily_platform_metrics,
        "streaming_sessions",
        "ad_impressions",
    ),
}

SUMMARIES = {
    "daily_viewer_summaries": (sketches.daily_summaries, "streaming_sessions"),
    "genre_viewer_summaries": (
        sketches.genre_summaries,
        "streaming_sessions",
        "content",
        "content_genres",
        "dim_date",
    ),
}

INTERMEDIATE = {
    "typed_logs": (playback.typed_logs, "raw_streaming_logs"),
    "typed_impressions": (advertising.typed_impressions, "raw_ad_impressions"),
    "lasting_sessions": (playback.lasting_sessions, "streaming_sessions"),
    "viewings": (aggregates.viewings, "streaming_sessions"),
    "content_totals": (
        views.content_totals,
        "content",
        "content_genres",
        "content_artists",
        "streaming_sessions",
    ),
}

DEFINITIONS = {**SILVER, **GOLD, **VIEWS, **AGGREGATES, **SUMMARIES, **INTERMEDIATE}


def get_dependencies(name: str) -> tuple[str, ...]:
    """Return a table's direct upstream dependencies."""
    return DEFINITIONS[name][1:]


def get_transitive_dependencies(*names: str) -> set[str]:
    """Return all tables and inputs that these tables depend on, directly or indirectly."""
    direct = {
        source
        for name in names
        if name in DEFINITIONS
        for source in get_dependencies(name)
    }
    return direct | get_transitive_dependencies(*direct) if direct else direct


def _arrived_before(name: str, day: date) -> str:
    return f"{arrival_time_column(name)} < TIMESTAMP '{day}'"


class TransformedTable(NamedTuple):
    """A stored table with a transformation applied on read."""

    table: Table
    overlay: Callable[[DataFrame], DataFrame]


class Model:
    """Resolves table names to lazy DataFrames, e.g. `model["fact_user_activity"]`.

    Tables in `given` are overrides and are used as is. Inputs are read from `input_dir`, and all
    other tables are computed from their dependencies. The same definitions can therefore serve
    queries directly from raw files and populate the stored layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str | None = None,
        given: Mapping[str, DataFrame | Table | TransformedTable | Model] | None = None,
    ):
        self.spark = configure(spark)
        self._input_dir = input_dir
        self._given = dict(given or {})
        self._resolved: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._resolved:
            self._resolved[name] = self._resolve(name)
        return self._resolved[name]

    def compute(self, name: str) -> DataFrame:
        """Compute a table from its dependencies, ignoring any override of the table itself."""
        transform, *sources = DEFINITIONS[name]
        return transform(*self.together(*sources)) if sources else transform(self.spark)

    def together(self, *names: str) -> list[DataFrame]:
        """Resolve tables for one query plan, computing `streaming_sessions` once if shared."""
        pending = [name for name in names if name not in self._given]
        num_consumers = sum(
            "streaming_sessions" in {name, *get_transitive_dependencies(name)}
            for name in pending
        )
        if num_consumers < 2 or "streaming_sessions" in self._given:
            return [self[name] for name in names]
        shared = self.using(
            streaming_sessions=with_reusable_shuffle(self["streaming_sessions"])
        )
        return shared.using(users=self, content=self).together(*names)

    def stored(self, name: str) -> Table | None:
        """Return the override for `name` if it is a stored `Table`, otherwise None."""
        table = self._given.get(name)
        return table if isinstance(table, Table) else None

    def using(self, **tables: DataFrame | Table | TransformedTable | Model) -> Model:
        """Return a model with these additional overrides, which propagate to downstream tables."""
        return Model(self.spark, self._input_dir, {**self._given, **tables})

    def keeping(self, *names: str) -> Model:
        """Return a model with these tables pinned, unaffected by later upstream overrides."""
        return self.using(**{name: self._given.get(name, self) for name in names})

    def arrived_before(self, day: date, *inputs: str) -> Model:
        """Return a model with these inputs filtered to rows that arrived before `day` began."""
        return self.using(
            **{name: self[name].filter(_arrived_before(name, day)) for name in inputs}
        )

    def arrived_since(self, day: date, *inputs: str) -> Model:
        """Return the complement of `arrived_before`, including rows with a null arrival time."""
        overrides = {
            name: self[name].filter(f"({_arrived_before(name, day)}) IS NOT TRUE")
            for name in inputs
        }
        return self.using(**overrides)

    def since(self, day: date, name: str) -> Model:
        """Return a model that prunes the table's partitions before `day`, if time-partitioned."""
        override = self._given.get(name)
        table, transform = (
            override
            if isinstance(override, TransformedTable)
            else (override, lambda df: df)
        )
        if not isinstance(table, Table) or table.layout.day is None:
            return self
        return self.using(**{name: transform(table.read_since(str(day)))})

    def of_user(self, user_key: int | None) -> Model:
        """Return a model that limits `users` and its downstream tables to one user (None: all)."""
        if user_key is None:
            return self
        return self.using(users=self["users"].filter(f"user_key = {user_key:d}"))

    def sharing(self, *names: str) -> Model:
        """Return a model with these tables materialized for reuse, unless already overridden."""
        pending = [name for name in names if name not in self._given]
        jobs = [partial(materialize, self[name], name) for name in pending]
        return self.using(**dict(zip(pending, run_concurrently(self.spark, jobs))))

    def _resolve(self, name: str) -> DataFrame:
        if name in self._given:
            override = self._given[name]
            if isinstance(override, Model):
                return override[name]
            if isinstance(override, TransformedTable):
                return override.overlay(override.table.read())
            return override.read() if isinstance(override, Table) else override
        if name in DEFINITIONS:
            return self.compute(name)
        if name in INPUTS and self._input_dir is not None:
            return read_input(self.spark, self._input_dir, name)
        raise KeyError(f"{name} is neither given nor computable from what is")
