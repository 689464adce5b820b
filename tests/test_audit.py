"""Audited table state depends only on the edits, regardless of batching, order or retries."""

from __future__ import annotations

import json
import random

import pytest
from tests.support import (
    create_df,
    create_input_df,
    collect_normalized_rows,
    stopped_before_publishing,
    utc,
)
from watchlake.audit.audited_table import AuditedTable
from watchlake.audit.entities import CONTENT
from watchlake.audit.snapshots import SnapshotHistory


@pytest.fixture
def contents(spark):
    def make_content_df(**keys_by_title: int):
        rows = [
            (key, title, "video", None, None) for title, key in keys_by_title.items()
        ]
        return create_df(spark, f"content_key bigint, {CONTENT.values_schema}", rows)

    return make_content_df


@pytest.fixture
def edits(spark):
    def make_edits_df(*changes: tuple):
        columns = ("edit_id", "content_key", "operation_type", "title")
        rows = [
            dict(zip(columns, row), changed_at=utc("2024-01-01")) for row in changes
        ]
        return create_input_df(spark, "content_edits", rows)

    return make_edits_df


def test_reapplying_edits_is_idempotent(spark, tmp_path, contents, edits):
    table = AuditedTable(spark, str(tmp_path), CONTENT)
    table.load(contents())
    change_feed = edits((1, 7, "UPDATE", "too early"), (2, 7, "INSERT", "new"))
    table.apply(change_feed)
    initial_parts = table.journal.parts
    table.apply(change_feed)
    assert table.journal.read().count() == 2 and set(initial_parts) <= set(
        table.journal.parts
    )
    assert collect_normalized_rows(table.rows().select("content_key", "title")) == [
        (7, "new")
    ]


def test_single_edit_writes_one_journal_entry_and_one_current_row(
    spark, tmp_path, contents, edits
):
    table = AuditedTable(spark, str(tmp_path), CONTENT)
    table.load(contents(a=1, b=2, c=3))
    table.apply(edits((1, 1, "UPDATE", "A"), (2, 2, "UPDATE", "B")))
    table.apply(edits((3, 2, "UPDATE", "again")))
    assert (
        table.journal.last_written().count()
        == table.current.last_written().count()
        == 1
    )
    actual = table.state().select("title", "effective_edits")
    assert collect_normalized_rows(actual) == [("A", 1), ("again", 2), ("c", 0)]


def test_revisions_are_compacted_at_threshold(
    spark, tmp_path, contents, edits, monkeypatch
):
    monkeypatch.setattr("watchlake.audit.audited_table.MOST_REVISIONS", 1)
    table = AuditedTable(spark, str(tmp_path), CONTENT)
    table.load(contents(a=1))
    table.apply(edits((5, 1, "UPDATE", "undone by the late edit")))
    table.apply(edits((4, 1, "DELETE", None)))
    actual = table.current.read().select("title", "is_deleted", "effective_edits")
    assert collect_normalized_rows(actual) == [("a", True, 1)]


def test_row_images_are_json_with_null_fields(spark, tmp_path, contents, edits):
    table = AuditedTable(spark, str(tmp_path), CONTENT)
    table.load(contents(old=7))
    table.apply(edits((1, 7, "DELETE", None)))
    (entry,) = table.history().collect()
    assert entry.new_data is None
    assert json.loads(entry.old_data) == {
        "content_key": 7,
        "title": "old",
        "content_type": "video",
        "release_year": None,
        "duration_minutes": None,
    }


def test_interrupted_snapshot_diff_is_backfilled(spark, tmp_path, contents):
    def open_history() -> SnapshotHistory:
        return SnapshotHistory(spark, str(tmp_path), CONTENT)

    open_history().add(contents(a=1))
    with stopped_before_publishing("differences"):
        open_history().add(contents(b=1))
    open_history().add(contents(b=1))
    open_history().add(contents())
    history = open_history().history().select("snapshot_no", "operation_type")
    assert collect_normalized_rows(history) == [(2, "UPDATE"), (4, "DELETE")]
