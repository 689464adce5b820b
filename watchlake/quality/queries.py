"""Data quality profiles and checks over a directory of input tables.

Profiling a value parser also registers it as a SQL function for follow-up queries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchlake.functions import readings
from watchlake.layers import Layer
from watchlake.model import Model
from watchlake.operators.frames import union_all
from watchlake.plans.silver_load import quarantine
from watchlake.quality import checks, profiles, reconciliation
from watchlake.session import run_concurrently
from watchlake.sources.inputs import RAW_TABLES, read_input

TIME_COLUMNS = {
    "user_registrations": ["fecha_registro"],
    "raw_streaming_logs": ["timestamp_inicio", "timestamp_fin"],
    "raw_ad_impressions": ["impression_time"],
    "raw_subscription_data": ["start_date", "end_date"],
}


def parse_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the formats of every raw timestamp column and count the unparseable values."""
    return union_all(
        profiles.profile_timestamp_formats(
            read_input(spark, input_dir, name), columns
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name, columns in TIME_COLUMNS.items()
    )


def parse_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each duration string in the catalog with its parsed minutes and matching rule."""
    readings.register_sql_functions(spark, "parse_duration")
    catalog = read_input(spark, input_dir, "raw_catalog_data")
    return profiles.profile_parse_outcomes(
        catalog, "duracion", readings.duration, "duration_minutes"
    )


def parse_percentages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each watched-percentage string in the logs with its parsed value and matching rule."""
    readings.register_sql_functions(spark, "parse_percentage")
    logs = read_input(spark, input_dir, "raw_streaming_logs")
    return profiles.profile_parse_outcomes(
        logs, "tiempo_visto_pct", readings.percentage, "watched_pct"
    )


def parse_click_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each click flag string in the impressions and whether it counts as a click."""
    readings.register_sql_functions(spark, "parse_click_flag")
    impressions = read_input(spark, input_dir, "raw_ad_impressions")
    return profiles.profile_parse_outcomes(
        impressions, "clicked", readings.flag, "clicked"
    )


def parse_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each payment string in the subscriptions with its parsed amount and matching rule."""
    readings.register_sql_functions(spark, "parse_amount")
    payments = read_input(spark, input_dir, "raw_subscription_data")
    return profiles.profile_parse_outcomes(
        payments, "payment_amount", readings.amount, "amount"
    )


def quarantine_bad_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantine the invalid rows of all raw tables and list each validation failure."""
    model = Model(spark, input_dir)
    silver = Layer.scratch(spark, "silver")
    run_concurrently(
        spark, [partial(quarantine, model, silver, name) for name in RAW_TABLES]
    )
    rejected = {name: silver.quarantine(name).read() for name in RAW_TABLES}
    return reconciliation.list_validation_failures(rejected)


def check_dropped_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the loaded and dropped input rows of each load, by drop reason."""
    return reconciliation.count_row_outcomes(Model(spark, input_dir))


def check_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return natural keys that occur more than once."""
    return checks.find_duplicate_natural_keys(Model(spark, input_dir))


def check_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the orphaned rows for each input foreign key."""
    return checks.count_orphans(Model(spark, input_dir))


def check_value_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cleaned values that exceed their declared length. Loads do not truncate them."""
    model = Model(spark, input_dir)
    return checks.find_overlong_values(
        model["raw_catalog_data"],
        model["raw_ad_impressions"],
        model["raw_subscription_data"],
    )


def check_content_without_genre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return content that has no genre and is therefore missing from the genre reports."""
    model = Model(spark, input_dir)
    return checks.content_without_genre(model["content"], model["content_genres"])


def check_anomalous_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sessions shorter than ten seconds or longer than five hours."""
    return checks.anomalous_sessions(Model(spark, input_dir)["streaming_sessions"])
