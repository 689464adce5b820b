"""Entry points that load gold tables from a directory of input tables.

Each writes its table to a new scratch directory and returns the persisted rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.audit.entities import CONTENT, USERS
from watchlake.audit.feeds import build_edited_table
from watchlake.defaults import CUTOFF_DATE
from watchlake.gold.facts import compute_date_coverage
from watchlake.layers import Layer
from watchlake.model import Model
from watchlake.plans.gold_load import load_gold
from watchlake.plans.silver_load import load_silver
from watchlake.sources.writes import read_business_columns


def dim_date_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the date dimension and add the session count for each date."""
    model = Model(spark, input_dir)
    return compute_date_coverage(
        _load_gold_table(model, "dim_date"), model["streaming_sessions"]
    )


def dim_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the user dimension, with country, plan and last playback date."""
    return _load_gold_table(Model(spark, input_dir), "dim_users")


def dim_content(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the content dimension, with genre and artist lists."""
    return _load_gold_table(Model(spark, input_dir), "dim_content")


def dim_devices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the silver devices table, then the device dimension with device categories."""
    silver = load_silver(
        Model(spark, input_dir), Layer.scratch(spark, "silver"), ["devices"]
    )
    return _load_gold_table(silver, "dim_devices")


def dim_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the genre dimension, with each catalog genre's parent."""
    return _load_gold_table(Model(spark, input_dir), "dim_genres")


def fact_user_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load session metrics by user, content, device, date and hour."""
    return _load_gold_table(Model(spark, input_dir), "fact_user_activity")


def fact_content_popularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load session metrics by content, genre and date."""
    return _load_gold_table(Model(spark, input_dir), "fact_content_popularity")


def fact_ad_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load impression metrics by ad, content and date."""
    return _load_gold_table(Model(spark, input_dir), "fact_ad_performance")


def upsert_dim_content(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Load the content dimension as of the cutoff, then upsert new rows and corrected titles."""
    model = Model(spark, input_dir)
    gold = Layer.scratch(spark, "gold")
    load_gold(model.arrived_before(cutoff, "raw_catalog_data"), gold, ["dim_content"])
    titles = (
        build_edited_table(model, CONTENT).all_rows().select("content_key", "title")
    )
    updated_content = model["content"].drop("title").join(titles, "content_key")
    merged = load_gold(model.using(content=updated_content), gold, ["dim_content"])
    return merged["dim_content"].selectExpr(
        "content_key",
        "source_content_id",
        "title",
        "content_type",
        "genres_list",
        "primary_genre",
        "artists_list",
        "primary_artist",
        "created_run",
    )


def _load_gold_table(model: Model, table_name: str) -> DataFrame:
    gold = Layer.one_off(model.spark, "gold")
    load_gold(model, gold, [table_name])
    return read_business_columns(gold[table_name])
