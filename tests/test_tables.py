"""Tests for table storage: atomic versioning, partition overwrites and surrogate IDs."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import (
    create_df,
    collect_normalized_rows,
    settings,
    stopped_before_publishing,
)
from watchlake.operators.constraints import ConstraintViolationError
from watchlake.scratch import materialize, scratch_folder, temporary_scratch
from watchlake.sources import writes
from watchlake.sources.tables import (
    MAX_SMALL_PARTS,
    PARTITION_UNIT_SETTING,
    TableLayout,
    Table,
    collect_distinct_days,
)

DATE_PARTITIONED_LAYOUT = TableLayout(key=("name",), day="day")
JANUARY_ROWS = [("a", date(2024, 1, 1)), ("b", date(2024, 1, 31))]
FEBRUARY_ROWS = [("c", date(2024, 2, 1))]


@pytest.fixture
def dated(spark):
    return lambda rows: create_df(spark, "name string, day date", rows)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table")


def test_reading_nonexistent_table_raises(spark, path):
    table = Table(spark, path)
    assert not table.exists
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(spark, path, dated):
    Table(spark, path, DATE_PARTITIONED_LAYOUT).replace(dated([]))
    stored_df = Table(spark, path).read()
    assert (stored_df.dtypes, stored_df.count()) == (
        [("name", "string"), ("day", "date")],
        0,
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, path, dated):
    table = Table(spark, path, DATE_PARTITIONED_LAYOUT)
    table.replace(dated(JANUARY_ROWS))
    reader = Table(spark, path)
    table.replace(dated(FEBRUARY_ROWS))
    assert collect_normalized_rows(reader.read()) == JANUARY_ROWS
    assert collect_normalized_rows(Table(spark, path).read()) == FEBRUARY_ROWS


def test_interrupted_write_leaves_table_unchanged(spark, path, dated):
    Table(spark, path, DATE_PARTITIONED_LAYOUT).append(
        dated(JANUARY_ROWS), {"source": 1}
    )
    with stopped_before_publishing("a table"):
        Table(spark, path, DATE_PARTITIONED_LAYOUT).append(
            dated(FEBRUARY_ROWS), {"source": 2}
        )
    table = Table(spark, path)
    assert (collect_normalized_rows(table.read()), table.progress) == (
        JANUARY_ROWS,
        {"source": 1},
    )


def test_publish_rejects_duplicate_keys(spark, path, dated):
    table = Table(spark, path, DATE_PARTITIONED_LAYOUT)
    writes.publish(table, dated(JANUARY_ROWS))
    with pytest.raises(ConstraintViolationError):
        writes.publish(table, dated(FEBRUARY_ROWS * 2))
    assert collect_normalized_rows(Table(spark, path).read()) == JANUARY_ROWS


def test_stale_writer_fails_on_version_conflict(spark, path, dated):
    first_writer = Table(spark, path)
    stale_writer = Table(spark, path)
    first_writer.append(dated(JANUARY_ROWS))
    with pytest.raises(FileExistsError):
        stale_writer.append(dated(FEBRUARY_ROWS))
    assert collect_normalized_rows(Table(spark, path).read()) == JANUARY_ROWS


@pytest.mark.parametrize("unit, rewritten", [("month", 2), ("day", 1)])
def test_replacing_days_rewrites_only_affected_partitions(
    spark, path, dated, unit, rewritten
):
    with settings(spark, {PARTITION_UNIT_SETTING: unit}):
        Table(spark, path, DATE_PARTITIONED_LAYOUT).append(
            dated([*JANUARY_ROWS, *FEBRUARY_ROWS, ("d", None)])
        )
    table = Table(spark, path, DATE_PARTITIONED_LAYOUT)
    table.replace(dated([("e", date(2024, 1, 31))]), ["2024-01-31", "2024-02-01"])
    assert collect_normalized_rows(table.read().select("name")) == [
        ("a",),
        ("d",),
        ("e",),
    ]
    assert table.last_written().count() == rewritten
    assert collect_normalized_rows(table.read(["2024-01-01"])) == JANUARY_ROWS[:1]


def test_date_filters_support_extreme_dates(spark, path):
    df = spark.sql("""SELECT explode(array(TIMESTAMP '0001-01-01 00:00:00+02:00',
                                TIMESTAMP '9999-12-31 23:00:00-06:00')) AS moment""")
    table = Table(spark, path, TableLayout(day="date(moment)"))
    table.append(df)
    assert table.read(collect_distinct_days(df)).count() == 2
    assert [table.read_since(day).count() for day in collect_distinct_days(df)] == [
        2,
        1,
    ]


def test_read_since_prunes_earlier_partitions(spark, path, dated):
    table = Table(spark, path, DATE_PARTITIONED_LAYOUT)
    table.append(dated([*JANUARY_ROWS, *FEBRUARY_ROWS, ("d", None)]))
    assert collect_normalized_rows(table.read_since("2024-01-31")) == [
        *JANUARY_ROWS[1:],
        *FEBRUARY_ROWS,
    ]
    assert len(table.read_since("2024-02-01").inputFiles()) == 1


def test_compaction_limits_parts_per_partition_without_reporting_new_data(
    spark, path, dated
):
    table = Table(spark, path, DATE_PARTITIONED_LAYOUT)
    names = [f"n{n:02d}" for n in range(MAX_SMALL_PARTS + 3)]
    table.append(dated(FEBRUARY_ROWS))
    (untouched_part,) = table.parts
    for name in names:
        table.append(dated([(name, date(2024, 1, 1))]), {"source": 1})
        pre_compaction_version = table.version
        table.compact()
        assert len(table.parts) <= MAX_SMALL_PARTS + 1 and untouched_part in table.parts
        assert not table.written_after(pre_compaction_version).inputFiles()
        assert Table(spark, path).version == table.version
    assert collect_normalized_rows(table.read().select("name")) == [("c",), *zip(names)]
    assert table.progress == {"source": 1}


def test_surrogate_ids_are_unique_stable_and_increasing(spark, path, many_slices):
    table = Table(spark, path, TableLayout(("id",), id_column="serial", first_id=1001))
    writes.insert_missing(table, spark.range(100))
    initial_ids = dict(collect_normalized_rows(table.read()))
    for _ in range(2):
        writes.insert_missing(table, spark.range(-50, 150))
    final_ids = dict(collect_normalized_rows(table.read()))
    assert table.read().count() == len(set(final_ids.values())) == 200
    assert (
        min(initial_ids.values()) >= 1001 and initial_ids.items() <= final_ids.items()
    )
    assert min(final_ids[key] for key in final_ids.keys() - initial_ids.keys()) > max(
        initial_ids.values()
    )


def test_surrogate_id_of_deleted_row_is_not_reused(spark, path):
    table = Table(spark, path, TableLayout(("id",), id_column="serial"))
    assigned_ids = []
    for df in (spark.range(1), spark.range(0), spark.range(1)):
        writes.synchronize(table, df, days=None)
        assigned_ids += [row.serial for row in table.read().collect()]
    assert assigned_ids[0] < assigned_ids[1]


def test_upsert_updates_audit_columns_only_for_merged_rows(spark, path, dated):
    table = Table(spark, path, TableLayout(("name",)))
    writes.upsert(table, dated(JANUARY_ROWS))
    writes.upsert(table, dated([*JANUARY_ROWS[1:], *FEBRUARY_ROWS]))
    audit_df = table.read().selectExpr(
        "name", "created_run", "updated_run", "updated_at > created_at"
    )
    assert collect_normalized_rows(audit_df) == [
        ("a", 1, 1, False),
        ("b", 1, 2, True),
        ("c", 2, 2, False),
    ]


def test_unused_folders_are_listed_but_not_deleted(spark, path, dated):
    table = Table(spark, path, DATE_PARTITIONED_LAYOUT)
    table.append(dated(JANUARY_ROWS + FEBRUARY_ROWS))
    first_version = Table(spark, path)
    table.replace(dated([]), ["2024-02-01"])
    with stopped_before_publishing("a table"):
        table.append(dated(FEBRUARY_ROWS))
    (empty_write_dir,) = Path(path).glob("v2-*")
    assert table.unused_folders() == [
        f"{path}/{first_version.parts[1].folder}",
        str(empty_write_dir),
    ]
    assert first_version.read().count() == 3


def test_temporary_scratch_deletes_only_data_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(3), "outside")
    with temporary_scratch():
        inner_files = materialize(outer_df, "inside").inputFiles()
    assert inner_files and not any(
        Path(urlparse(file).path).exists() for file in inner_files
    )
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch_folder(configured_spark, "work").startswith(
        "hdfs:///shared/watchlake/work-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "work")
