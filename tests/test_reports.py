"""Tests for the user filter and as-of date parameters of reports and views."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_normalized_rows
from watchlake.model import Model
from watchlake.reports import queries
from watchlake.reports.pack import build_report
from watchlake.serving.queries import view_playback_history, view_user_profile
from watchlake.sources.plain_files import save_plain_parquet


@pytest.mark.parametrize(
    "query",
    [
        view_user_profile,
        view_playback_history,
        queries.report_user_plays_by_type,
        queries.report_user_monthly_trend,
    ],
)
def test_user_lookup_matches_filtered_full_result(spark, awkward_dir, query):
    sessions_df = Model(spark, awkward_dir)["streaming_sessions"]
    (user_key,) = sessions_df.selectExpr("min(user_key)").first()
    user_df = query(spark, awkward_dir, user_key=user_key)
    assert_same_rows(
        user_df, query(spark, awkward_dir).filter(f"user_key = {user_key}")
    )
    assert not user_df.isEmpty()


def test_reports_respect_as_of_date(spark, awkward_dir):
    active_users_df = queries.report_most_active_users(
        spark, awkward_dir, date(2024, 2, 10)
    )
    assert collect_normalized_rows(
        active_users_df.select("activity_month").distinct()
    ) == [(date(2024, 2, 1),)]
    trend_df = queries.report_user_monthly_trend(spark, awkward_dir, date(2024, 8, 31))
    assert collect_normalized_rows(trend_df.selectExpr("min(activity_month)")) == [
        (date(2024, 2, 1),)
    ]


def test_time_relative_report_requires_explicit_as_of_date(spark, awkward_dir):
    with pytest.raises(ValueError, match="as-of"):
        build_report(Model(spark, awkward_dir), "report_weekly_trend")


def test_save_plain_parquet_overwrites_previous_output(spark, tmp_path):
    output_dir = str(tmp_path)
    save_plain_parquet(
        spark, output_dir, {"bi/full": spark.range(5), "bi/emptied": spark.range(5)}
    )
    with pytest.raises(Exception, match="on purpose"):
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('on purpose')) AS id"
        )
        save_plain_parquet(
            spark, output_dir, {"bi/full": spark.range(1), "bi/emptied": failing_df}
        )
    assert pq.read_table(tmp_path / "bi" / "full").num_rows == 5

    save_plain_parquet(
        spark, output_dir, {"bi/full": spark.range(7, 9), "bi/emptied": spark.range(0)}
    )
    output_df = spark.read.option("recursiveFileLookup", "true").parquet(
        f"{output_dir}/bi"
    )
    assert (
        collect_normalized_rows(output_df)
        == collect_normalized_rows(pq.read_table(tmp_path / "bi" / "full"))
        == [(7,), (8,)]
    )
    assert pq.read_table(tmp_path / "bi" / "emptied").column_names == ["id"]
