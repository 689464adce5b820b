"""Tests for which rows incremental loads update or preserve, one scenario at a time.

All names and email addresses are synthetic.
"""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    create_input_df,
    collect_normalized_rows,
    stopped_before_publishing,
    utc,
)
from watchlake.layers import Layer
from watchlake.model import Model
from watchlake.operators.constraints import ConstraintViolationError
from watchlake.plans.gold_load import load_gold
from watchlake.plans.silver_load import load_silver, store_typed_inputs
from watchlake.sources import writes
from watchlake.sources.inputs import serial_id_column


def make_user_row(account: str, **overrides) -> dict:
    return {
        "user_id": account,
        "nombre": account,
        "email": f"{account}@example.org",
        **overrides,
    }


def title(content_id: str, **overrides) -> dict:
    return {
        "content_id": content_id,
        "titulo": content_id,
        "tipo": "video",
        **overrides,
    }


def make_log_row(day: str, account: str = "u", end: str | None = "01:00:00") -> dict:
    return {
        "user_id": account,
        "content_id": "c",
        "timestamp_inicio": day,
        "timestamp_fin": end and f"{day} {end}",
    }


def impression(
    day: str, ad_id: str = "a", account: str = "u", content_id: str = "c", **overrides
) -> dict:
    return {
        "impression_time": day,
        "ad_id": ad_id,
        "user_id": account,
        "content_id": content_id,
        **overrides,
    }


def build_raw_model(spark, **tables: list[dict]) -> Model:
    def create_df_with_ids(name: str, rows: list[dict]):
        return create_input_df(
            spark,
            name,
            [{serial_id_column(name): n, **row} for n, row in enumerate(rows)],
        )

    return Model(
        spark,
        given={name: create_df_with_ids(name, rows) for name, rows in tables.items()},
    )


@pytest.fixture
def layer(spark, tmp_path):
    return lambda name: Layer(spark, str(tmp_path / name))


def test_loading_new_day_preserves_existing_rows_and_ids_in_same_month(spark, layer):
    days, snapshots = ["2024-05-01", "2024-05-20"], []
    for input_days in (days[:1], days):
        raw = build_raw_model(
            spark,
            user_registrations=[make_user_row("u")],
            raw_catalog_data=[title("c")],
            raw_streaming_logs=[make_log_row(day) for day in input_days],
            raw_ad_impressions=[impression(day) for day in input_days],
        )
        tables = ["users", "content", "streaming_sessions", "ads", "ad_impressions"]
        snapshots.append(
            collect_normalized_rows(
                load_silver(raw, layer("silver"), tables)["ad_impressions"]
            )
        )
    first, second = snapshots
    assert len(second) == 2 and second[:1] == first


def test_late_arriving_log_reattributes_only_affected_impressions(
    spark, layer, monkeypatch
):
    day = "2024-05-01"
    attributed_counts = []
    snapshots = []
    original_synchronize = writes.synchronize

    def count_and_synchronize(table, df, *args) -> None:
        attributed_counts.append(df.count())
        original_synchronize(table, df, *args)

    monkeypatch.setattr(writes, "synchronize", count_and_synchronize)
    logs = [
        make_log_row(day),
        make_log_row(day, "v"),
        make_log_row("2024-04-30", "v", end=None),
    ]
    for input_logs in (logs[:2], logs):
        raw = build_raw_model(
            spark,
            user_registrations=[make_user_row("u"), make_user_row("v")],
            raw_catalog_data=[title("c")],
            raw_streaming_logs=input_logs,
            raw_ad_impressions=[
                impression(day, account=user_id) for user_id in ("u", None, "v")
            ],
        )
        tables = ["users", "content", "streaming_sessions", "ads", "ad_impressions"]
        snapshots.append(load_silver(raw, layer("silver"), tables)["ad_impressions"])
    first_df, second_df = snapshots
    assert attributed_counts == [3, 2]
    assert set(collect_normalized_rows(first_df)) < set(
        collect_normalized_rows(second_df)
    )
    attributions = collect_normalized_rows(
        second_df.select("raw_impression_id", "raw_log_id")
    )
    assert attributions == [(0, 0), (1, None), (2, 1), (2, 2)]


def test_earlier_registration_does_not_replace_existing_user(spark, layer):
    existing = make_user_row("stored", raw_id=9)
    earlier = make_user_row("earlier", email=" STORED@example.org")
    for rows in ([existing], [earlier, existing]):
        silver = load_silver(
            build_raw_model(spark, user_registrations=rows), layer("silver"), ["users"]
        )
    assert collect_normalized_rows(
        silver["users"].select("user_key", "created_run")
    ) == [(9, 1)]


def test_invalid_row_is_quarantined_once_with_all_columns_and_errors(spark, layer):
    raw = build_raw_model(
        spark,
        user_registrations=[make_user_row("u", email=None, fecha_registro="soon")],
    )
    for _ in range(2):
        load_silver(raw, layer("silver"), ["users"])
    (row,) = layer("silver").quarantine("user_registrations").read().collect()
    assert row[:-1] == tuple(raw["user_registrations"].first())
    assert row.faults == [
        ("email", None, "missing"),
        ("fecha_registro", "soon", "unreadable"),
    ]


def test_rows_violating_foreign_keys_are_not_published(spark, layer):
    load_silver(
        build_raw_model(spark, user_registrations=[]), layer("silver"), ["countries"]
    )
    raw = build_raw_model(spark, user_registrations=[make_user_row("u", pais="Chile")])
    with pytest.raises(ConstraintViolationError, match="countries"):
        load_silver(raw, layer("silver"), ["users"])
    assert not layer("silver")["users"].exists


def test_fact_with_missing_dimension_key_is_not_published(spark, layer):
    tables = {
        "user_registrations": [make_user_row("u")],
        "raw_streaming_logs": [make_log_row("2024-05-01")],
    }
    load_gold(
        build_raw_model(spark, raw_catalog_data=[]), layer("gold"), ["dim_content"]
    )
    with pytest.raises(ConstraintViolationError, match="dim_content"):
        raw = build_raw_model(spark, raw_catalog_data=[title("c")], **tables)
        load_gold(raw, layer("gold"), ["fact_user_activity"])


@pytest.mark.parametrize("overwrite_all, primary", [(False, "Rock"), (True, "Jazz")])
def test_primary_genre_is_updated_only_with_overwrite_all(
    spark, layer, overwrite_all, primary
):
    rows = [title("c", genero="Rock"), title("c", genero="Jazz", titulo=None)]
    for input_rows in (rows[:1], rows):
        raw = build_raw_model(spark, raw_catalog_data=input_rows)
        gold = load_gold(raw, layer("gold"), ["dim_content"], overwrite_all)
    result_df = gold["dim_content"].select("genres_list", "primary_genre")
    assert collect_normalized_rows(result_df) == [("Jazz, Rock", primary)]


def test_extending_calendar_adds_dates_and_backfills_facts(spark, layer):
    raw = build_raw_model(
        spark,
        user_registrations=[make_user_row("u")],
        raw_catalog_data=[title("c")],
        raw_streaming_logs=[make_log_row("2026-12-31"), make_log_row("2027-01-01")],
    )
    silver = load_silver(raw, layer("silver"), ["streaming_sessions"])
    tables = ["dim_date", "fact_user_activity"]
    assert load_gold(silver, layer("gold"), tables)["fact_user_activity"].count() == 1
    gold = load_gold(
        silver, layer("gold"), tables, calendar=(date(2026, 1, 1), date(2027, 1, 2))
    )
    assert gold["fact_user_activity"].count() == 2
    assert layer("gold")["fact_user_activity"].last_written().count() == 1
    assert collect_normalized_rows(gold["dim_date"].groupBy("created_run").count()) == [
        (1, 1096),
        (2, 2),
    ]


def test_existing_logs_join_late_arriving_users_and_content_without_redelivery(
    spark, layer
):
    tables = ["users", "content", "streaming_sessions"]
    for users, titles, logs in (
        (
            [make_user_row("u")],
            [title("c")],
            [make_log_row("2024-05-01"), make_log_row("2024-05-02", "late")],
        ),
        ([make_user_row("u"), make_user_row("late")], [title("c"), title("c")], []),
    ):
        raw = build_raw_model(
            spark,
            user_registrations=users,
            raw_catalog_data=titles,
            raw_streaming_logs=logs,
        )
        sessions_df = load_silver(raw, layer("silver"), tables)["streaming_sessions"]
    result_df = sessions_df.select(
        "raw_log_id", "user_key", "content_key", "created_run"
    )
    assert collect_normalized_rows(result_df) == [
        (0, 0, 0, 1),
        (0, 0, 1, 2),
        (1, 1, 0, 2),
        (1, 1, 1, 2),
    ]


def test_playlist_batches_upsert_by_key_and_timestamp_only_changed_rows(spark, layer):
    initial_ts = utc("2024-01-01")
    batch_ts = utc("2024-06-01")
    load_ts = utc("2024-10-01")

    def load_batch(
        timestamp, snapshot_tables=(), **descriptions: str | None
    ) -> list[tuple]:
        audit_values = {"created_at": timestamp, "updated_at": timestamp}
        rows = [
            {"playlist_id": int(key[1:]), "description": text, **audit_values}
            for key, text in descriptions.items()
        ]
        batch = {"playlists": create_input_df(spark, "playlists", rows)}
        store_typed_inputs(layer("silver"), batch, load_ts, snapshot_tables)
        columns = [
            "playlist_id",
            "description",
            "month(created_at)",
            "month(updated_at)",
        ]
        return collect_normalized_rows(
            layer("silver")["playlists"].read().selectExpr(*columns)
        )

    initial_rows = load_batch(initial_ts, p1="one", p2="two", p3=None)
    assert load_batch(batch_ts, p4="new") == [*initial_rows, (4, "new", 6, 6)]
    assert layer("silver")["playlists"].last_written().count() == 1

    with stopped_before_publishing("playlists"):
        load_batch(batch_ts, p1="lost")
    expected = [(1, "one", 1, 1), (2, None, 1, 10), (3, None, 1, 1), (4, "new", 6, 6)]
    for _ in range(2):
        assert load_batch(batch_ts, p2=None, p3=None) == expected
        assert layer("silver")["playlists"].version == 3
    assert load_batch(batch_ts, snapshot_tables=["playlists"], p1="one") == expected[:1]
