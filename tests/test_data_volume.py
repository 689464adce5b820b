"""Tests for the shuffle and write volume of load jobs. All rows are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import (
    create_df,
    write_landing_file,
    collect_normalized_rows,
    settings,
)
from watchlake.layers import Layer
from watchlake.learning.queries import learn_content_recommendations
from watchlake.model import Model
from watchlake.operators.intervals import interval_join
from watchlake.operators.joins import semi_join_any
from watchlake.operators.merge import find_missing_by_serial_id
from watchlake.operators.sieve import sift
from watchlake.plans.gold_load import load_gold
from watchlake.silver.queries import append_new_sessions
from watchlake.sources.plain_files import save_plain_parquet
from watchlake.streaming.advertising import AttributionStream

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_shuffled_rows(df: DataFrame, column: str) -> list[int]:
    """Execute the plan and return the row count of each shuffle whose schema includes `column`."""
    with settings(df.sparkSession, NO_AQE_OR_BROADCAST_CONF):
        df = df.select("*")
        df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


@pytest.fixture
def written(monkeypatch):
    """Record Parquet writes and return a function that finds their DataFrames by path substring."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        writes.append((path, writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda substring: [df for path, df in writes if substring in path]


@pytest.mark.parametrize("words", [1, 2**18])
def test_sift_preserves_all_rows_even_when_filter_is_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr("watchlake.operators.sieve.SIEVE_WORDS", words)
    df = spark.range(-500, 500).selectExpr("nullif(id, 1) AS id")
    candidates, unmatched = sift(df, "id", df.filter("id % 50 = 0"))
    assert candidates.filter("id % 50 = 0").count() == 20
    assert collect_normalized_rows(
        candidates.union(unmatched)
    ) == collect_normalized_rows(df)


def test_redelivered_batch_shuffles_only_rows_that_fill_id_gaps(spark):
    batch = spark.range(1010).selectExpr("id", "string(id) AS payload")
    existing = batch.filter("id < 1000 AND id NOT IN (0, 500)")
    missing = find_missing_by_serial_id(existing, batch, "id", batch.select("id"))
    assert sorted(row.id for row in missing.collect()) == [0, 500, *range(1000, 1010)]
    assert count_shuffled_rows(missing, "payload") == [2]


def test_exports_and_tables_are_compressed_with_zstd(spark, tmp_path):
    df = spark.range(100, numPartitions=1)
    save_plain_parquet(spark, str(tmp_path), {"exported": df})
    Layer(spark, str(tmp_path))["stored"].append(df)
    files = [pq.ParquetFile(path) for path in tmp_path.rglob("*.parquet")]
    assert [file.metadata.row_group(0).column(0).compression for file in files] == [
        "ZSTD"
    ] * 2
    assert all(
        collect_normalized_rows(file.read()) == collect_normalized_rows(df)
        for file in files
    )


def test_semi_join_on_few_keys_avoids_shuffling_full_history(spark):
    history = spark.range(1000).selectExpr(
        "id", "string(id) AS account", "id + 1 AS title"
    )
    accounts = create_df(spark, "account string", [("3",), (None,)])
    titles = history.filter("id = 9")
    actual = semi_join_any(history, account=accounts, title=titles)
    assert collect_normalized_rows(actual) == [(3, "3", 4), (9, "9", 10)]
    assert count_shuffled_rows(actual, "id") == [2, 2]


def test_playback_history_shuffles_user_name_once_per_user(spark, awkward_dir):
    model = Model(spark, awkward_dir).sharing("users")
    assert count_shuffled_rows(model["view_playback_history"], "user_name") == [
        model["users"].count()
    ]


def test_popularity_is_written_without_shuffling_aggregates(
    spark, awkward_dir, written
):
    load_gold(
        Model(spark, awkward_dir),
        Layer.scratch(spark, "gold"),
        ["fact_content_popularity"],
    )
    (df,) = written("fact_content_popularity")
    assert (
        count_shuffled_rows(df, "total_views") == count_shuffled_rows(df, "count") == []
    )


@pytest.mark.parametrize(
    "fact, measure",
    [
        ("fact_user_activity", "total_sessions"),
        ("fact_ad_performance", "total_impressions"),
    ],
)
def test_facts_are_written_without_shuffling_aggregates(
    spark, awkward_dir, written, fact, measure
):
    load_gold(Model(spark, awkward_dir), Layer.scratch(spark, "gold"), [fact])
    (df,) = written(fact)
    assert count_shuffled_rows(df, measure) == count_shuffled_rows(df, "count") == []


def test_append_new_sessions_avoids_full_scan_of_existing_sessions(
    spark, awkward_dir, written
):
    append_new_sessions(spark, awkward_dir)
    (new_sessions,) = written("streaming_sessions/v2")
    assert not new_sessions.isEmpty()
    assert not any("streaming_sessions" in file for file in new_sessions.inputFiles())


def test_candidates_are_merged_and_ranked_in_one_shuffle(spark, awkward_dir, written):
    learn_content_recommendations(spark, awkward_dir)
    (df,) = written("recommendations")
    assert len(count_shuffled_rows(df, "score") + count_shuffled_rows(df, "max")) == 1


def test_late_log_joins_only_impressions_of_same_user(spark, tmp_path, written):
    def make_join_keys(user_index: int) -> dict:
        return {"user_id": f"u{user_index}", "content_id": "c"}

    ad_fields = {"ad_id": "a", "impression_time": "2024-05-02 00:30:00"}
    impressions = [
        {"raw_impression_id": n, **ad_fields, **make_join_keys(n)} for n in range(50)
    ]
    write_landing_file(tmp_path / "landing", "raw_ad_impressions", impressions)
    job = AttributionStream(spark, str(tmp_path / "stream"))
    for n in range(2):
        log = {
            "raw_log_id": n,
            "timestamp_inicio": "2024-05-01 23:00:00",
            **make_join_keys(n),
        }
        write_landing_file(tmp_path / "landing", "raw_streaming_logs", [log])
        job.catch_up(str(tmp_path / "landing"))
    attributions = dict(
        collect_normalized_rows(job.result().select("raw_impression_id", "raw_log_id"))
    )
    assert (
        attributions == {**dict.fromkeys(range(50)), 0: 0, 1: 1}
        and job.result().count() == 50
    )
    # One impression probes its three buckets (3 rows), then one match is written (1 row).
    assert count_shuffled_rows(written("/matches/")[-1], "raw_impression_id") == [1, 3]


def test_left_interval_join_shuffles_points_once(spark):
    points = spark.range(100).selectExpr(
        "id", "id % 7 AS key", "timestamp_seconds(id) AS at"
    )
    intervals = points.filter("id < 50").selectExpr(
        "key", "at AS opens", "at AS closes"
    )
    joined = interval_join(
        points, intervals, ["key"], at="at", start="opens", end="closes"
    )
    assert tuple(joined.selectExpr("count(*)", "count(opens)").first()) == (100, 50)
    assert count_shuffled_rows(joined, "packed") + count_shuffled_rows(
        joined, "id"
    ) == [100]
