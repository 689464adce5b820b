"""Track source changes since a table's last load for incremental processing."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from watchlake.model import INTERMEDIATE, Model, get_dependencies
from watchlake.sources.tables import Days, Progress, Table, collect_distinct_days

_EVENT_TIME_COLUMNS = {
    "streaming_sessions": "start_ts",
    "ad_impressions": "impression_ts",
}

# Tables where one stale day invalidates the whole month.
_MONTHLY_TABLES = ("monthly_user_activity",)


class PendingRefresh(NamedTuple):
    """Replacement rows for the given days of a table, and the progress to commit with them."""

    rows: DataFrame
    days: Days
    progress: Progress


class Backlog:
    """Source rows that have not yet been processed into a target table.

    `is_known` is true if all sources are stored tables and the target has checkpointed their
    versions. Otherwise, as in an initial load or a load from plain files, the job must do a full
    scan. In both cases the job saves `progress` with its output.
    """

    def __init__(self, target: Table, model: Model, sources: Iterable[str]):
        self._model = model
        self._tables = {name: model.stored(name) for name in sources}
        self._absorbed = {name: target.progress.get(name, 0) for name in self._tables}
        self.progress = {
            name: table.version if table else 0 for name, table in self._tables.items()
        }
        self.is_known = bool(self._tables) and all(
            0 < self._absorbed[name] <= version
            for name, version in self.progress.items()
        )

    @property
    def is_empty(self) -> bool:
        return self.is_known and self._absorbed == self.progress

    def has_news(self, *names: str) -> bool:
        """Return True if any of these sources has new rows, or if the backlog is unknown."""
        return not self.is_known or any(
            part.version > self._absorbed[name]
            for name in names
            for part in self._tables[name].parts
        )

    def new(self, name: str) -> DataFrame:
        """Return the source's unprocessed rows, or all its rows if the backlog is unknown."""
        if not self.is_known:
            return self._model[name]
        processed_version = self._absorbed[name]
        df = self._tables[name].written_after(processed_version)
        # A rewritten partition also contains rows that were already processed.
        return (
            df.filter(f"created_run > {processed_version}")
            if "created_run" in df.columns
            else df
        )

    def old(self, name: str) -> DataFrame:
        """Return the already processed rows of an append-only source."""
        return self._tables[name].written_up_to(self._absorbed[name])


def restrict_to_days(model: Model, days: Days, *names: str) -> Model:
    """Return a model that reads only the given days from the named stored tables."""
    if days is None:
        return model
    return model.using(**{name: model.stored(name).read(days) for name in names})


def plan_refresh(
    model: Model, target: Table, full_refresh: bool = False
) -> PendingRefresh | None:
    """Plan the refresh of a session or impression aggregate, or return None if it is up to date.

    Only stale days are recomputed, unless `full_refresh` is set, the backlog is unknown, or the
    table is not partitioned by day.
    """
    # Intermediate steps are unversioned, so track their upstream tables instead.
    sources = [
        source
        for name in get_dependencies(target.name)
        for source in (get_dependencies(name) if name in INTERMEDIATE else [name])
    ]
    backlog = Backlog(target, model, sources)
    if backlog.is_empty and not full_refresh:
        return None
    is_incremental = backlog.is_known and target.layout.day and not full_refresh
    days = _find_stale_days(model, backlog, target.name) if is_incremental else None
    event_tables = [name for name in sources if name in _EVENT_TIME_COLUMNS]
    return PendingRefresh(
        restrict_to_days(model, days, *event_tables).compute(target.name),
        days,
        backlog.progress,
    )


def _find_stale_days(model: Model, backlog: Backlog, name: str) -> list[str]:
    """Find days with new events, new calendar entries, or sessions for content with a new genre."""
    sources = get_dependencies(name)
    time_cols = {**_EVENT_TIME_COLUMNS, "dim_date": "full_date"}
    stale_dfs = [
        backlog.new(source).select(time_cols[source])
        for source in sources
        if source in time_cols
    ]
    if "content_genres" in sources and backlog.has_news("content_genres"):
        new_content_genres = backlog.new("content_genres")
        affected_sessions = model["streaming_sessions"].join(
            new_content_genres, "content_key", "left_semi"
        )
        stale_dfs.append(affected_sessions.select("start_ts"))
    if name in _MONTHLY_TABLES:
        stale_dfs = [
            df.toDF("moment")
            .selectExpr("trunc(moment, 'month') AS month")
            .distinct()
            .selectExpr("explode(sequence(month, last_day(month)))")
            for df in stale_dfs
        ]
    return collect_distinct_days(*stale_dfs)
