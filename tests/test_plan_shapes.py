"""Tests for physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, settings
from watchlake.layers import Layer
from watchlake.model import DEFINITIONS, Model
from watchlake.operators.frames import compute_once, repartition_if_small
from watchlake.operators.joins import skew_join
from watchlake.plans.silver_load import load_silver

# Simulate large inputs by lowering AQE size thresholds to kilobytes and disabling auto-broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return Model(spark, f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", DEFINITIONS)
def test_table_plans_avoid_broadcast_single_partition_and_python_operators(
    spark, model, name
):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(model[name].select("*"))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Window", plan)


def test_log_scan_prunes_columns_pushes_down_filters_and_parses_once(spark, model):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(model["fact_user_activity"].select("*"))
    assert "metadata_raw" not in plan and "descripcion" not in plan
    assert (
        "[IsNotNull(user_id), IsNotNull(content_id), IsNotNull(timestamp_inicio)]"
        in plan
    )
    assert plan.count("RLIKE(timestamp_inicio") == 1


@pytest.mark.parametrize("name", ["ad_impressions"])
def test_log_and_impression_timestamps_are_parsed_once_per_query(model, name):
    df = model[name].select("*")
    df.toArrow()
    final_plan = get_executed_plan(df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("RLIKE(timestamp_inicio")
        == final_plan.count("RLIKE(impression_time")
        == 1
    )


def test_only_small_inputs_are_repartitioned_before_parsing(
    spark, data_dir, monkeypatch
):
    def is_shuffled(df: DataFrame) -> bool:
        return "Exchange" in get_executed_plan(repartition_if_small(df, "raw_log_id"))

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    logs_df = Model(spark, f"{data_dir}/sf0.1")["raw_streaming_logs"]
    assert is_shuffled(logs_df) and not is_shuffled(logs_df.limit(10))
    assert not is_shuffled(spark.range(10**9).toDF("raw_log_id"))
    checksum_exprs = "count(*)", "bit_xor(xxhash64(*))"
    repartitioned_df = repartition_if_small(logs_df, "raw_log_id")
    assert_same_rows(
        repartitioned_df.selectExpr(*checksum_exprs),
        logs_df.selectExpr(*checksum_exprs),
    )


def test_input_is_parsed_once_for_load_and_quarantine(spark, data_dir, monkeypatch):
    parsed_inputs = []
    monkeypatch.setattr(
        "watchlake.operators.screening.compute_once",
        lambda raw_df, typed: parsed_inputs.append(raw_df.columns[0])
        or compute_once(raw_df, typed),
    )
    raw = Model(spark, f"{data_dir}/sf0.001")
    silver = Layer.one_off(spark, "silver")
    load_silver(raw, silver, ["streaming_sessions", "ad_impressions"])
    assert (
        parsed_inputs.count("raw_log_id")
        == parsed_inputs.count("raw_impression_id")
        == 1
    )
    assert not silver.quarantine("raw_streaming_logs").read().isEmpty()


def test_skewed_content_and_user_keys_are_split_across_tasks(spark, model):
    logs_df = (
        model["raw_streaming_logs"]
        .repartition(8)
        .selectExpr(
            "* EXCEPT (user_id, content_id)",
            f"IF(raw_log_id % 3 = 0, '{model['users'].first().source_user_id}', user_id) AS user_id",
            f"""IF(raw_log_id % 3 = 1, '{model["content"].first().source_content_id}', content_id)
            AS content_id""",
        )
    )
    with settings(spark, LARGE_DATA_CONF):
        history_df = model.using(raw_streaming_logs=logs_df)["view_playback_history"]
        history_df.toArrow()
    assert get_executed_plan(history_df).count("SortMergeJoin(skew=true)") == 4


def test_skew_join_splits_hot_key_when_other_side_is_grouped_by_join_key(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"], "left")
        joined_df.toArrow()
    assert "skew=true" in get_executed_plan(joined_df)
