"""The bronze-to-silver job."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.layers import Layer
from watchlake.model import SILVER, Model, get_dependencies, get_transitive_dependencies
from watchlake.operators.constraints import require_foreign_keys, require_unique
from watchlake.operators.frames import cached, exprs, union_all
from watchlake.operators.joins import skew_join, semi_join_any
from watchlake.operators.screening import rejected_rows
from watchlake.operators.sieve import day_slot, sift
from watchlake.plans.backlog import Backlog
from watchlake.session import run_concurrently
from watchlake.silver import playback
from watchlake.silver.advertising import AD_KEY
from watchlake.silver.screens import VALIDATORS
from watchlake.sources import writes
from watchlake.sources.inputs import RAW_TABLES, serial_id_column
from watchlake.sources.tables import Check, Table, collect_distinct_days, day_predicate

# Tables within a stage load concurrently, after all the tables they reference.
LOAD_STAGES = (
    (
        "countries",
        "subscription_plans",
        "content",
        "genres",
        "artists_directors",
        "devices",
        "ad_campaigns",
        "typed_logs",
        "typed_impressions",
    ),
    ("users", "content_genres", "content_artists", "ads"),
    ("streaming_sessions", "subscriptions"),
    ("ad_impressions",),
)

# Child table -> parent table -> foreign key columns.
FOREIGN_KEYS = {
    "users": {"countries": ["country_name"], "subscription_plans": ["plan_name"]},
    "subscriptions": {"users": ["user_key"], "subscription_plans": ["plan_name"]},
    "content_genres": {"content": ["content_key"], "genres": ["genre_name"]},
    "content_artists": {
        "content": ["content_key"],
        "artists_directors": ["artist_name"],
    },
    "streaming_sessions": {
        "users": ["user_key"],
        "content": ["content_key"],
        "devices": ["device_type"],
    },
    "ads": {"ad_campaigns": ["advertiser"]},
    "ad_impressions": {
        "ads": AD_KEY,
        "users": ["user_key"],
        "content": ["content_key"],
        "streaming_sessions": playback.SESSION_KEY,
    },
}

# Silver table -> the raw table whose invalid rows its load rejects.
REJECT_SOURCES = {
    "users": "user_registrations",
    "subscriptions": "raw_subscription_data",
    "content": "raw_catalog_data",
    "streaming_sessions": "raw_streaming_logs",
    "ads": "raw_ad_impressions",
    "ad_impressions": "raw_ad_impressions",
}

# The two largest inputs are parsed once, into intermediates shared by the load and the quarantine.
TYPED_INTERMEDIATES = {
    "raw_streaming_logs": "typed_logs",
    "raw_ad_impressions": "typed_impressions",
}

# Columns that an upsert may update, for the inputs that need no cleaning.
MUTABLE_COLUMNS = {
    "playlists": ("user_key", "playlist_name", "description"),
    "playlist_items": ("playlist_id", "content_key", "item_position"),
    "genre_tree": ("genre_name", "parent_genre_id"),
}


def load_silver(
    raw_model: Model,
    silver: Layer,
    tables: Collection[str] = tuple(SILVER),
    keep_rejects: bool = True,
) -> Model:
    """Load the silver tables from the raw tables and return a model that reads them.

    New rows get ids that are stable across runs, and their foreign keys are validated against the
    stored parent tables before commit. Invalid rows are quarantined if `keep_rejects` is set.

    With bronze tables as the source, later runs detect new rows automatically. Logs and
    impressions may also be supplied as incremental batches.
    """
    if unknown := set(tables) - set(SILVER):
        raise ValueError(f"Not silver tables: {', '.join(sorted(unknown))}")
    sources = {source for name in tables for source in get_dependencies(name)}
    targets = {*tables, *sources.intersection(TYPED_INTERMEDIATES.values())}
    reject_sources = sorted(
        {REJECT_SOURCES[name] for name in targets if name in REJECT_SOURCES}
    )
    stages = [
        names
        for stage in LOAD_STAGES
        if (names := [name for name in stage if name in targets])
    ]
    # Dependencies that this run doesn't load are computed concurrently with the earlier stages.
    unloaded_deps = [
        name
        for name in sources & set(SILVER)
        if not targets & {name, *get_transitive_dependencies(name)}
    ]
    model = raw_model
    for stage in stages:
        model = model.using(**silver.tables())
        jobs = [partial(_load_table, model, silver, name) for name in stage]
        if stage is not stages[-1]:
            model, *_ = run_concurrently(
                raw_model.spark, [partial(model.sharing, *unloaded_deps), *jobs]
            )
        else:
            jobs += [
                partial(quarantine, model, silver, name)
                for name in reject_sources
                if keep_rejects
            ]
            run_concurrently(raw_model.spark, jobs)
    return raw_model.using(**silver.tables())


def quarantine(model: Model, silver: Layer, raw_table: str) -> None:
    """Quarantine each invalid row of a raw table once, with all columns and validation failures."""
    source = raw_table
    get_rejected_rows = VALIDATORS[raw_table].rejected
    if raw_table in TYPED_INTERMEDIATES and model.stored(
        TYPED_INTERMEDIATES[raw_table]
    ):
        source = TYPED_INTERMEDIATES[raw_table]
        get_rejected_rows = rejected_rows
    table = silver.quarantine(raw_table)
    backlog = Backlog(table, model, [source])
    if not backlog.is_empty:
        writes.insert_missing(
            table, get_rejected_rows(backlog.new(source)), backlog.progress
        )


def store_typed_inputs(
    silver: Layer,
    batches: Mapping[str, DataFrame],
    now: datetime | None = None,
    full_snapshots: Collection[str] = (),
) -> None:
    """Upsert the inputs that need no cleaning by key, timestamping changes with `now`.

    Existing rows missing from a batch are kept, unless the table is listed in `full_snapshots`.
    """

    def upsert_batch(name: str) -> None:
        table, batch = silver[name], batches[name]
        writes.merge_delivery(table, batch, MUTABLE_COLUMNS[name], now)
        if name in full_snapshots:
            table.replace(table.read().join(batch, serial_id_column(name), "left_semi"))

    run_concurrently(silver.spark, [partial(upsert_batch, name) for name in batches])


def _load_table(model: Model, silver: Layer, name: str) -> None:
    custom_loaders = {
        "artists_directors": _load_artists,
        "streaming_sessions": _load_sessions,
        "ad_impressions": partial(_load_impressions, silver),
    }
    backlog = Backlog(silver[name], model, get_dependencies(name))
    if not backlog.is_empty:
        custom_loaders.get(name, _load_missing_rows)(model, silver[name], backlog)


def _load_missing_rows(model: Model, table: Table, backlog: Backlog) -> None:
    """Insert missing rows. A table with a single source reads only that source's new rows."""
    sources = get_dependencies(table.name)
    serial_ids = None
    if len(sources) == 1:
        (source,) = sources
        model = model.using(**{source: backlog.new(source)})
        if source in RAW_TABLES and table.layout.key == (serial_id_column(source),):
            serial_ids = model[source].select(serial_id_column(source))
    df = writes.with_audit_columns(model.compute(table.name), table)
    writes.insert_missing(
        table, df, backlog.progress, _make_foreign_key_check(table, model), serial_ids
    )


def _load_artists(model: Model, table: Table, backlog: Backlog) -> None:
    """Recompute all roles, since a new video can turn an existing artist into a director."""
    writes.synchronize(table, model.compute(table.name), None, backlog.progress)


def _load_sessions(model: Model, table: Table, backlog: Backlog) -> None:
    if backlog.is_known:
        df = writes.with_audit_columns(_new_sessions(model, backlog), table)
        table.append(df, backlog.progress, _make_foreign_key_check(table, model))
    else:
        _load_missing_rows(model, table, backlog)


def _load_impressions(
    silver: Layer, model: Model, table: Table, backlog: Backlog
) -> None:
    """Load impressions, backfilling null keys from late-arriving sessions, users and content.

    A few late rows can affect most day partitions, so only the potentially stale impressions in
    those partitions are re-attributed. The rest are copied unchanged.
    """
    if not backlog.is_known:
        check = _make_foreign_key_check(table, model)
        writes.synchronize(
            table, model.compute(table.name), None, backlog.progress, check
        )
        return
    _load_table(model, silver, "lasting_sessions")
    with cached(_stale_impressions(model, backlog)) as stale:
        days = collect_distinct_days(stale.select("impression_ts"))
        slot = day_slot("impression_ts", "raw_impression_id")
        split_stale = partial(sift, slot=slot, slots=stale.selectExpr(slot))
        find_sessions = partial(_candidate_sessions, silver, model, days)

        def check_recomputed(written: DataFrame) -> None:
            recomputed, _ = split_stale(written)
            _make_foreign_key_check(
                table, model, streaming_sessions=find_sessions(recomputed)
            )(recomputed)

        typed, _ = split_stale(model.stored("typed_impressions").read(days))
        linked = playback.with_user_and_content(
            typed, model["users"], model["content"], "inner"
        )
        pruned_model = model.using(
            typed_impressions=typed, streaming_sessions=find_sessions(linked)
        )
        df = pruned_model.compute(table.name)
        writes.synchronize(
            table, df, days, backlog.progress, check_recomputed, split_stale
        )


def _candidate_sessions(
    silver: Layer, model: Model, days: list[str], linked: DataFrame
) -> DataFrame:
    """Return a small superset of the sessions that can match the `linked` impressions on `days`."""
    join_keys = ("user_key", "content_key")
    long_sessions = writes.read_business_columns(silver["lasting_sessions"])
    same_day_sessions = (
        model.stored("streaming_sessions")
        .read(days)
        .filter(f"NOT {playback.IS_OPEN_OR_MULTI_DAY}")
    )
    slots = linked.selectExpr(day_slot("impression_ts", *join_keys))
    candidates, _ = sift(
        same_day_sessions.select(long_sessions.columns),
        day_slot("start_ts", *join_keys),
        slots,
    )
    return candidates.union(long_sessions)


def _new_sessions(model: Model, backlog: Backlog) -> DataFrame:
    """Return sessions whose log, user or content is new. None of them can be in the table yet."""
    users, content = model["users"], model["content"]
    sessions = playback.sessions(backlog.new("typed_logs"), users, content)
    if not backlog.has_news("users", "content"):
        return sessions
    new_users = backlog.new("users")
    new_content = backlog.new("content")
    old_logs = semi_join_any(
        backlog.old("typed_logs"),
        source_user_id=new_users,
        source_content_id=new_content,
    )
    old_log_sessions = playback.sessions(old_logs, users, content)
    return sessions.union(
        semi_join_any(old_log_sessions, user_key=new_users, content_key=new_content)
    )


def _stale_impressions(model: Model, backlog: Backlog) -> DataFrame:
    """Return the id and timestamp of impressions that are new or affected by a new parent row."""
    affected_dfs = [backlog.new("typed_impressions").filter("NOT is_faulty")]
    if backlog.has_news("ads", "users", "content"):
        affected_dfs.append(
            semi_join_any(
                backlog.old("typed_impressions").filter("NOT is_faulty"),
                source_ad_id=backlog.new("ads"),
                source_user_id=backlog.new("users"),
                source_content_id=backlog.new("content"),
            )
        )
    new_sessions = backlog.new("streaming_sessions")
    join_keys = ["user_key", "content_key"]
    if start_days := collect_distinct_days(new_sessions.select("start_ts")):
        new_intervals = new_sessions.groupBy(*join_keys).agg(
            *exprs(
                "min(start_ts) AS earliest",
                "IF(count(end_ts) = count(*), max(end_ts), NULL) AS latest",
            )
        )
        in_interval = F.expr(
            "impression_ts BETWEEN earliest AND coalesce(latest, impression_ts)"
        )
        recent = model.stored("ad_impressions").read_since(start_days[0])
        affected_dfs.append(
            skew_join(recent, new_intervals, join_keys).filter(in_interval)
        )
    return union_all(
        df.select("raw_impression_id", "impression_ts") for df in affected_dfs
    )


def _make_foreign_key_check(
    table: Table, model: Model, **parent_overrides: DataFrame
) -> Check:
    """Build a check of new rows against each stored parent, or its subset in `parent_overrides`."""
    parents = {
        parent: (parent_overrides.get(parent, model[parent]), key)
        for parent, key in FOREIGN_KEYS.get(table.name, {}).items()
        if model.stored(parent)
    }

    def check_constraints(written: DataFrame) -> None:
        require_foreign_keys(written, parents, table.name)
        if table.name == "users":
            all_users = written.unionByName(table.read()) if table.exists else written
            require_unique(all_users, ["email"], table.name)

    return check_constraints
