"""The silver-to-gold job."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from watchlake.gold.dimensions import CALENDAR_RANGE, dim_date
from watchlake.layers import Layer
from watchlake.model import GOLD, Model, get_dependencies
from watchlake.operators.constraints import require_foreign_keys
from watchlake.plans.backlog import Backlog, plan_refresh
from watchlake.session import run_concurrently
from watchlake.sources import writes
from watchlake.sources.tables import Table

# Dimension columns overwritten on upsert (SCD Type 1); all others keep their initial value.
OVERWRITE_COLUMNS = {
    "dim_users": (
        "full_name",
        "email",
        "country_name",
        "current_plan_name",
        "last_activity_date",
    ),
    "dim_content": ("title", "genres_list", "artists_list"),
    "dim_devices": ("device_category",),
    "dim_genres": ("parent_genre_name", "genre_hierarchy"),
}

# Each fact table's foreign key columns and the dimensions they reference.
FACT_DIMENSIONS = {
    "fact_user_activity": {
        "user_key": "dim_users",
        "content_key": "dim_content",
        "device_type": "dim_devices",
        "activity_date": "dim_date",
        "activity_hour": "dim_time_of_day",
    },
    "fact_content_popularity": {
        "content_key": "dim_content",
        "genre_name": "dim_genres",
        "activity_date": "dim_date",
    },
    "fact_ad_performance": {
        "content_key": "dim_content",
        "impression_date": "dim_date",
    },
}


def load_gold(
    silver: Model,
    gold: Layer,
    tables: Collection[str] = tuple(GOLD),
    overwrite_all: bool = False,
    calendar: tuple[date, date] = CALENDAR_RANGE,
) -> Model:
    """Refresh dimensions and then facts, and return a model that reads them.

    Facts are recomputed for the days that changed and validated against the stored dimensions
    before being committed. With `overwrite_all`, every dimension column is updated from silver,
    not just those in `OVERWRITE_COLUMNS`. Missing `calendar` dates are inserted into `dim_date`.
    """

    def load_dimension(name: str) -> None:
        if name in OVERWRITE_COLUMNS:
            _merge_dimension(
                silver, gold[name], None if overwrite_all else OVERWRITE_COLUMNS[name]
            )
        else:
            df = (
                dim_date(silver.spark, *calendar)
                if name == "dim_date"
                else silver.compute(name)
            )
            writes.insert_missing(gold[name], writes.with_audit_columns(df, gold[name]))

    dimensions = [name for name in tables if name not in FACT_DIMENSIONS]
    facts = [name for name in tables if name in FACT_DIMENSIONS]
    run_concurrently(
        silver.spark, [partial(load_dimension, name) for name in dimensions]
    )
    with_dimensions = silver.using(**gold.tables())
    run_concurrently(
        silver.spark,
        [partial(_load_fact, with_dimensions, gold, name) for name in facts],
    )
    return silver.using(**gold.tables())


def _merge_dimension(
    silver: Model, table: Table, overwrite_cols: Collection[str] | None
) -> None:
    backlog = Backlog(table, silver, get_dependencies(table.name))
    if backlog.is_empty and overwrite_cols is not None:
        return
    session_backlog = Backlog(table, silver, ["streaming_sessions"])
    if session_backlog.is_known:
        # Use each user's stored last activity date instead of rescanning their earlier sessions.
        last_activity = table.read().selectExpr(
            "user_key", "timestamp(last_activity_date) AS start_ts"
        )
        new_sessions = session_backlog.new("streaming_sessions").select(
            last_activity.columns
        )
        silver = silver.using(streaming_sessions=last_activity.union(new_sessions))
    writes.upsert(table, silver.compute(table.name), overwrite_cols, backlog.progress)


def _load_fact(model: Model, gold: Layer, name: str) -> None:
    if pending := plan_refresh(model, gold[name]):
        gold[name].replace(*pending, check=partial(_check_foreign_keys, gold, name))


def _check_foreign_keys(gold: Layer, fact: str, written: DataFrame) -> None:
    parents = {
        dimension: (
            gold[dimension].read().select(*gold[dimension].layout.key).toDF(key),
            [key],
        )
        for key, dimension in FACT_DIMENSIONS[fact].items()
        if gold[dimension].exists
    }
    require_foreign_keys(written, parents, fact)
