"""Load entire layers from a directory of input tables into a new working directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.defaults import CUTOFF_DATE, EXTENDED_CALENDAR_RANGE
from watchlake.gold.facts import compute_fact_coverage
from watchlake.layers import Layer
from watchlake.model import GOLD, SILVER, VIEWS, Model, get_transitive_dependencies
from watchlake.operators.frames import row_counts, union_all
from watchlake.plans.gold_load import FACT_DIMENSIONS, load_gold
from watchlake.plans.silver_load import load_silver
from watchlake.scratch import scratch_folder
from watchlake.serving.export import AUDIENCES, export
from watchlake.sources.inputs import RAW_TABLES, TYPED_TABLES


def load_silver_layer(
    spark: SparkSession, input_dir: str, silver_dir: str | None = None
) -> DataFrame:
    """Load the 14 silver tables and return their row counts."""
    silver = Layer(spark, silver_dir or scratch_folder(spark, "silver"))
    load_silver(Model(spark, input_dir), silver)
    return row_counts(silver.read(*SILVER))


def load_gold_layer(
    spark: SparkSession,
    input_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Load the nine gold tables after their silver dependencies and return the gold row counts."""
    silver = Layer(spark, silver_dir or scratch_folder(spark, "silver"))
    gold = Layer(spark, gold_dir or scratch_folder(spark, "gold"))
    dependencies = get_transitive_dependencies(*GOLD) & set(SILVER)
    load_gold(load_silver(Model(spark, input_dir), silver, dependencies), gold)
    return row_counts(gold.read(*GOLD))


def extend_calendar(
    spark: SparkSession,
    input_dir: str,
    calendar: tuple[date, date] = EXTENDED_CALENDAR_RANGE,
) -> DataFrame:
    """Load gold, extend `dim_date`, and return each date's inserting run and fact coverage."""
    dependencies = get_transitive_dependencies(*GOLD) & set(SILVER)
    silver = load_silver(
        Model(spark, input_dir), Layer.scratch(spark, "silver"), dependencies
    )
    gold = Layer.scratch(spark, "gold")
    load_gold(silver, gold)
    load_gold(silver, gold, ["dim_date", *FACT_DIMENSIONS], calendar=calendar)
    dates_df = gold["dim_date"].read().withColumnRenamed("created_run", "added_in_run")
    return compute_fact_coverage(
        dates_df.drop("created_at"), *gold.read(*FACT_DIMENSIONS).values()
    )
