"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder. A small versioned JSON manifest then lists the folders
that make up the table, and the latest manifest defines its current state. An interrupted write
therefore has no effect, readers get snapshot isolation, and no stored row is ever overwritten or
deleted.
"""

from __future__ import annotations

import json
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchlake.files import Folder
from watchlake.operators.frames import empty_frame, union_all
from watchlake.session import COMPACT_PARQUET

# Partition granularity for layouts that don't specify one: 'month' (default) or 'day'.
PARTITION_UNIT_SETTING = "spark.watchlake.partitionUnit"

# A partition is compacted once it has more than this many folders below this size.
MAX_SMALL_PARTS = 8
SMALL_PART_BYTES = 256 * 2**20

# The partition value that Spark assigns to rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# ISO dates, such as '2024-09-30'. None means all days.
Days = Collection[str] | None

# Maps each source processed by a write to its version or batch ID.
Progress = Mapping[str, int] | None

# Validates newly written rows before readers can see them. Raising aborts the commit.
Check = Callable[[DataFrame], None] | None


def collect_distinct_days(*dfs: DataFrame) -> list[str]:
    """Collect the sorted, distinct days from single-column DataFrames of dates or timestamps.

    The result has at most one entry per calendar day, so it is safe to collect to the driver.
    """
    days_df = union_all(df.toDF("day").selectExpr("CAST(day AS DATE)") for df in dfs)
    day_rows = days_df.distinct().selectExpr("CAST(day AS STRING)").collect()
    return sorted((day for (day,) in day_rows if day is not None), key=_day_sort_key)


def _day_sort_key(day: str) -> tuple[int, str]:
    """Return a chronological sort key that also handles years outside the four-digit range."""
    return int(day[:-6]), day[-5:]


def day_predicate(day: str, days: Collection[str]) -> str:
    """Build a SQL predicate that tests whether the expression `day` is in `days`."""
    date_literals = ", ".join(f"DATE '{iso_date}'" for iso_date in days)
    return f"{day} IN ({date_literals})" if days else "false"


@dataclass(frozen=True)
class TableLayout:
    """A table's key and partitioning configuration.

    key: the columns that identify a row, compared with null-safe equality.
    day: SQL expression for a row's date, if the table is partitioned by time.
    id_column: a surrogate key generated for each new row, starting at `first_id`.
    unit: the partition granularity, 'day' or 'month'. Fixed once the table is created.
    gather: whether to shuffle by partition before writing. Otherwise each task writes one file per
        period in its data, which suits monthly partitions and time-ordered input.
    """

    key: tuple[str, ...] = ()
    day: str | None = None
    id_column: str | None = None
    first_id: int = 1
    unit: str | None = None
    gather: bool = True


class Part(NamedTuple):
    """A folder of Parquet files, with the version that wrote it and its partition value."""

    folder: str
    version: int
    period: str


class Table:
    """A snapshot of a table taken when opened, plus the changes committed through this object.

    `progress` is a checkpoint of how far each source has been processed. It is committed atomically
    with the data, so a restarted job skips exactly the completed work. Only one writer is supported
    at a time: if another commits first, the write raises `FileExistsError` and changes nothing.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.layout = layout
        self._folder = Folder(spark, self.path)
        version = self._latest_version()
        self._adopt(
            json.loads(self._folder.read(_version_file(version))) if version else {}
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    def read(self, days: Days = None) -> DataFrame:
        """Read all rows, or only the given days using partition pruning."""
        if days is not None:
            return self.written_up_to(self.version, days)
        if self._whole is None:
            self._whole = self._scan(self.parts)
        return self._whole

    def read_since(self, day: str) -> DataFrame:
        """Read the rows on or after `day`, pruning earlier partitions."""
        lower_bound = _day_sort_key(self._period_of(day))
        dated_parts = [part for part in self.parts if part.period != _NULL_PARTITION]
        df = self._scan(
            [part for part in dated_parts if _day_sort_key(part.period) >= lower_bound]
        )
        return df.filter(f"{self.layout.day} >= DATE '{day}'")

    def written_up_to(self, version: int, days: Days = None) -> DataFrame:
        """Like `read`, but exclude files written after `version`."""
        parts = self.parts if days is None else self._parts_holding(days)
        df = self._scan([part for part in parts if part.version <= version])
        return df if days is None else df.filter(day_predicate(self.layout.day, days))

    def written_after(self, version: int) -> DataFrame:
        """Read the rows in files written after `version`."""
        return self._scan([part for part in self.parts if part.version > version])

    def last_written(self) -> DataFrame:
        """Read the rows from the latest write."""
        return self.written_after(self.version - 1)

    def unused_folders(self) -> list[str]:
        """List folders left by superseded versions and aborted writes, for retention cleanup.

        Readers that opened an earlier version may still need them for a while.
        """
        referenced = {part.folder for part in self.parts}
        unreferenced = []
        for folder in self._folder.names("v*-*"):
            may_be_in_progress = int(folder[1:].partition("-")[0]) > self.version
            leaf_dirs = [
                f"{folder}/{name}" for name in self._folder.names(f"{folder}/period=*")
            ]
            if not may_be_in_progress:
                unreferenced += [
                    leaf for leaf in leaf_dirs or [folder] if leaf not in referenced
                ]
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def append(
        self,
        df: DataFrame,
        progress: Progress = None,
        check: Check = None,
        if_any: bool = False,
    ) -> None:
        """Append rows without rewriting existing files.

        With `if_any`, skip the commit when there are no rows and no new progress, so that
        downstream tables have nothing to process.
        """
        if self.exists:
            df = self._scan([]).unionByName(df, allowMissingColumns=True)
        self._write(df, self.parts, progress, check, if_any and self.exists)

    def replace(
        self,
        df: DataFrame,
        days: Days = None,
        progress: Progress = None,
        check: Check = None,
    ) -> None:
        """Overwrite the whole table, or only the given days.

        Only partitions that contain one of the days are rewritten. Their rows for other days are
        copied unchanged and are not revalidated.
        """
        if days is None or not self.exists:
            self._write(df, [], progress, check)
            return
        affected = self._parts_holding(days)
        is_replaced = day_predicate(self.layout.day, days)
        retained_df = self._scan(affected).filter(f"({is_replaced}) IS NOT TRUE")
        self._write(
            retained_df.unionByName(df, allowMissingColumns=True),
            sorted(set(self.parts) - set(affected)),
            progress,
            check and (lambda written_df: check(written_df.filter(is_replaced))),
        )

    def compact(self) -> None:
        """Merge small folders into one in each partition that has too many.

        Compacted folders inherit the latest version among the merged ones, so call this only after
        every downstream table has processed that version.
        """
        parts_by_period = defaultdict(list)
        for part in self.parts:
            parts_by_period[part.period].append(part)
        to_merge = []
        for parts in parts_by_period.values():
            if len(parts) > MAX_SMALL_PARTS:
                small_parts = [
                    p for p in parts if self._folder.size(p.folder) < SMALL_PART_BYTES
                ]
                to_merge += small_parts if len(small_parts) > MAX_SMALL_PARTS else []
        if to_merge:
            df = self._scan(to_merge)
            next_id = self._next_id()
            df = df if self.layout.day else df.hint("rebalance")
            version = max(part.version for part in to_merge)
            written, schema = self._write_files(
                df, self._new_folder(), version, next_id, True
            )
            self._publish(
                sorted(set(self.parts) - set(to_merge)) + written, schema, next_id, None
            )

    def _write(
        self,
        df: DataFrame,
        retained_parts: list[Part],
        progress: Progress,
        check: Check,
        if_any: bool = False,
    ) -> None:
        folder = self._new_folder()
        next_id = self._next_id()
        # Layouts without a unit assume months; unshuffled daily writes would create too many files.
        rebalance = self.layout.gather or self._unit != (self.layout.unit or "month")
        written, schema = self._write_files(
            df, folder, self.version + 1, next_id, rebalance
        )
        if if_any and self._scan(written, schema).isEmpty():
            Folder(self.spark, f"{self.path}/{folder}").remove()
            written = []
            if (progress or {}).items() <= self.progress.items():
                return
        if check and written:
            check(self._scan(written, schema))
        self._publish(retained_parts + written, schema, next_id, progress)

    def _publish(
        self, parts: list[Part], schema: StructType, next_id: int, progress: Progress
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "unit": self._unit,
            "ids_from": next_id,
            "parts": parts,
            "progress": {**self.progress, **(progress or {})},
        }
        self._folder.create(_version_file(self.version + 1), json.dumps(manifest))
        self._adopt(manifest)

    def _new_folder(self) -> str:
        return f"v{self.version + 1}-{uuid4().hex}"

    def _write_files(
        self, df: DataFrame, folder: str, version: int, next_id: int, rebalance: bool
    ) -> tuple[list[Part], StructType]:
        if self.layout.day is None:
            df = self._with_ids(df, next_id)
            df.write.options(**COMPACT_PARQUET).parquet(f"{self.path}/{folder}")
            return [Part(folder, version, "")], df.schema

        # Without a shuffle, every task could write a file for every partition. Rebalancing sends a
        # small partition to one task and splits a large one across many.
        period = (
            self.layout.day
            if self._unit == "day"
            else f"trunc({self.layout.day}, 'month')"
        )
        df = df.selectExpr("*", f"{period} AS period")
        if rebalance:
            # Sorting by key improves compression.
            df = df.hint("rebalance", "period").sortWithinPartitions(
                "period", *self.layout.key
            )
        df = self._with_ids(df, next_id)
        df.write.options(**COMPACT_PARQUET).partitionBy("period").parquet(
            f"{self.path}/{folder}"
        )
        parts = [
            Part(f"{folder}/{name}", version, name.removeprefix("period="))
            for name in self._folder.names(f"{folder}/period=*")
        ]
        return parts, df.drop("period").schema

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; versions are contiguous, so no listing."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect(range(1, upper_bound), False, upper_bound // 2, key=is_missing)

    def _next_id(self) -> int:
        """Return an id greater than any assigned so far. Only the latest write needs scanning."""
        if self.layout.id_column is None or not self.exists:
            return self._ids_from
        next_id_expr = f"greatest(max({self.layout.id_column}) + 1, {self._ids_from})"
        return self.last_written().selectExpr(next_id_expr).first()[0]

    def _with_ids(self, df: DataFrame, next_id: int) -> DataFrame:
        """Assign surrogate ids to rows that have none. Ids are not consecutive.

        Do not shuffle afterwards: ids must be generated in the write task to stay unique on retry.
        """
        id_column = self.layout.id_column
        if id_column is None:
            return df
        existing_id = id_column if id_column in df.columns else "NULL"
        return df.withColumn(
            id_column,
            F.expr(
                f"coalesce({existing_id}, {next_id} + monotonically_increasing_id())"
            ),
        )

    def _adopt(self, manifest: dict) -> None:
        self.version: int = manifest.get("version", 0)
        self.progress: dict[str, int] = manifest.get("progress", {})
        self.parts = [Part(*part) for part in manifest.get("parts", [])]
        self._schema = StructType.fromJson(manifest["schema"]) if manifest else None
        # Listing files across many partitions launches a Spark job, so do it once per version.
        self._whole: DataFrame | None = None
        self._ids_from: int = manifest.get("ids_from", self.layout.first_id)
        unit = manifest.get("unit") or self.layout.unit
        self._unit = unit or self.spark.conf.get(PARTITION_UNIT_SETTING, "month")

    def _scan(self, parts: list[Part], schema: StructType | None = None) -> DataFrame:
        schema = schema or self._schema
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        if not parts:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{p.folder}" for p in parts)
        )

    def _parts_holding(self, days: Collection[str]) -> list[Part]:
        periods = set(map(self._period_of, days))
        return [part for part in self.parts if part.period in periods]

    def _period_of(self, day: str) -> str:
        return day if self._unit == "day" else f"{day[:-2]}01"


def _version_file(version: int) -> str:
    return f"_versions/{version:010d}.json"
