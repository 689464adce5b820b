"""A table that applies edits idempotently, in any order, and keeps an audit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.audit.entities import Entity
from watchlake.operators.changes import EDIT_ORDER, replay_edits
from watchlake.operators.frames import empty_frame, exprs, first_per_key
from watchlake.operators.joins import skew_join
from watchlake.operators.merge import merge_rows
from watchlake.scratch import materialize, temporary_scratch
from watchlake.sources import writes
from watchlake.sources.tables import TableLayout, Table

# After this many batches, the revisions of the edited rows are compacted to one row per key.
MOST_REVISIONS = 32

_EDIT_SORT_KEY = f"struct({', '.join(EDIT_ORDER)})"


class AuditedTable:
    """An audited entity, stored as three tables in one directory.

    starting: the initial rows as loaded, before any edit.
    journal: an append-only log of every edit, with an `applied` flag and the row's before and
        after JSON images. When a late-arriving edit changes the effect of newer ones, they get a
        new entry, and the entry with the highest `revision` takes precedence.
    current: the latest values of the edited rows, with a soft-delete flag. Each batch appends one
        row per changed key; again, the highest `revision` takes precedence.

    Each table is derived from the previous ones and checkpoints its progress, so the next call
    recovers from a failure between two writes.
    """

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        self.spark = spark
        self.path = path
        self.entity = entity
        self.starting = Table(spark, f"{path}/starting", TableLayout((entity.key,)))
        self.journal = Table(spark, f"{path}/journal")
        self.current = Table(spark, f"{path}/current")

    def load(self, silver_df: DataFrame) -> None:
        """Insert the rows missing from `starting`, without recording audit history."""
        writes.insert_missing(self.starting, self.entity.starting_rows(silver_df))

    def apply(self, edits: DataFrame) -> None:
        """Record a batch of edits and update the current rows."""
        self.record(edits)
        self._merge_journal()
        if len(self.current.parts) > MOST_REVISIONS:
            self.current.replace(self._latest())
            self.journal.compact()

    @temporary_scratch()
    def record(self, edits: DataFrame) -> None:
        """Append a batch to the journal, replaying its keys from the time of its earliest edit.

        Older entries are skipped using file statistics. The replay only restarts from the initial
        rows after new ones are loaded, since those can affect any edit of their keys.
        """
        key = self.entity.key
        value_cols = list(self.entity.values)
        edits = edits.selectExpr(
            "edit_id", key, "operation_type", *value_cols, "changed_by", "changed_at"
        )
        base_rows = self.starting.read()
        existing_entries = None
        if self.journal.exists:
            base_rows, existing_entries = self._rewound(edits)
            edits = edits.unionByName(existing_entries.selectExpr(*edits.columns))

        entries = self.entity.with_images(
            replay_edits(base_rows, edits.distinct(), key, value_cols)
        )
        self.journal.append(
            _get_new_or_changed_entries(entries, existing_entries).selectExpr(
                "*", f"{self.journal.version + 1} AS revision"
            ),
            {"starting": self.starting.version},
        )

    def history(self) -> DataFrame:
        """Return one row per applied edit, with the JSON images `old_data` and `new_data`."""
        empty_df = empty_frame(
            self.spark,
            f"""edit_id bigint, {self.entity.key} bigint, operation_type string,
                old_data string, new_data string, changed_by string, changed_at timestamp""",
        )
        if not self.journal.exists:
            return empty_df
        return self._entries().filter("applied").selectExpr(*empty_df.columns)

    def edited(self) -> DataFrame:
        """Return rows with at least one applied edit. Deleted rows keep their last values."""
        return self._latest().filter("effective_edits > 0").drop("revision")

    def all_rows(self) -> DataFrame:
        """Return the edited rows plus the initial rows of all other keys."""
        edited = self.edited()
        unedited = self.starting.read().join(edited, self.entity.key, "left_anti")
        return edited.union(unedited.selectExpr("*", "false", "0L", "timestamp(NULL)"))

    def state(self) -> DataFrame:
        """Return a row for every key that ever existed, with null values for deleted keys."""
        value_exprs = (
            f"IF(is_deleted, NULL, {name}) AS {name}" for name in self.entity.values
        )
        return self.all_rows().selectExpr(
            self.entity.key, *value_exprs, "is_deleted", "effective_edits", "updated_at"
        )

    def rows(self) -> DataFrame:
        """Return the non-deleted rows, with the timestamp of their last edit."""
        return (
            self.all_rows()
            .filter("NOT is_deleted")
            .drop("is_deleted", "effective_edits")
        )

    def _rewound(self, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the base rows for replaying a batch, and the journal entries that follow them."""
        key = self.entity.key
        value_cols = list(self.entity.values)
        if (
            processed_version := self.journal.progress["starting"]
        ) < self.starting.version:
            keys = edits.select(key).union(
                self.starting.written_after(processed_version).select(key)
            )
            return self.starting.read(), self._entries(keys.distinct())

        self._merge_journal()
        existing_entries = materialize(self._entries_since(edits), "entries")
        # A key's base row is the before image of its first applied entry, or else its current row.
        first_applied = first_per_key(
            existing_entries.filter("applied"), [key], _EDIT_SORT_KEY
        )
        restored_rows = first_applied.filter("old_data IS NOT NULL").selectExpr(
            key, f"inline(array(from_json(old_data, '{self.entity.values_schema}')))"
        )
        current_rows = (
            self.rows()
            .join(edits, key, "left_semi")
            .join(first_applied, key, "left_anti")
        )
        return (
            restored_rows.union(current_rows.select(key, *value_cols)),
            existing_entries,
        )

    def _merge_journal(self) -> None:
        """Append an updated row to `current` for every key with new journal entries."""
        key = self.entity.key
        processed_version = self.current.progress.get("journal", 0)
        if not any(part.version > processed_version for part in self.journal.parts):
            return
        if self.current.exists:
            new_entries = self.journal.written_after(processed_version)
            count_deltas = new_entries.groupBy(key).agg(*exprs("sum(gain) AS gain"))
            existing_rows = (
                self._latest().join(count_deltas, key, "left_semi").drop("revision")
            )
            updates = self._outcomes(self._entries_since(new_entries)).drop(
                "effective_edits"
            )
            edit_count = F.expr("coalesce(effective_edits, 0) + gain")
            rows = merge_rows(existing_rows, updates, [key], updates.columns).join(
                count_deltas, key
            )
            rows = rows.withColumn("effective_edits", edit_count).drop("gain")
        else:
            rows = self._outcomes(self._entries())
        versioned_rows = rows.selectExpr("*", f"{self.journal.version} AS revision")
        self.current.append(versioned_rows, {"journal": self.journal.version})

    def _latest(self) -> DataFrame:
        rows = self.current.read()
        is_compacted = len(self.current.parts) == 1
        return (
            rows
            if is_compacted
            else first_per_key(rows, [self.entity.key], "-revision")
        )

    def _outcomes(self, entries: DataFrame) -> DataFrame:
        """Return each key's state after its last applied edit. Deleted rows keep their values."""
        value_cols = self.entity.values
        last_values = f"""IF(operation_type = 'DELETE',
            from_json(old_data, '{self.entity.values_schema}'), struct({", ".join(value_cols)}))"""
        return (
            entries.filter("applied")
            .groupBy(self.entity.key)
            .agg(
                *exprs(
                    f"max_by({last_values}, {_EDIT_SORT_KEY}) AS latest",
                    f"max_by(operation_type, {_EDIT_SORT_KEY}) = 'DELETE' AS is_deleted",
                    "count(*) AS effective_edits",
                    "max(changed_at) AS updated_at",
                )
            )
            .selectExpr(
                self.entity.key,
                "latest.*",
                "is_deleted",
                "effective_edits",
                "updated_at",
            )
        )

    def _entries(
        self, keys: DataFrame | None = None, condition: str = "true"
    ) -> DataFrame:
        """Return the latest journal entry for each edit, optionally filtered to `keys`."""
        entries = self.journal.read().filter(condition)
        if keys is not None:
            entries = skew_join(entries, keys, [self.entity.key], "left_semi")
        if self.journal.version == 1:
            return entries
        # `changed_at` is constant per edit; adding it to the key enables predicate pushdown on it.
        return first_per_key(entries, ["edit_id", "changed_at"], "-revision")

    def _entries_since(self, edits: DataFrame) -> DataFrame:
        """Return the journal entries for the keys in `edits`, from its earliest edit onward."""
        (start_micros,) = edits.selectExpr(
            "coalesce(unix_micros(min(changed_at)), 0)"
        ).first()
        keys = edits.select(self.entity.key).distinct()
        return self._entries(keys, f"changed_at >= timestamp_micros({start_micros})")


def _get_new_or_changed_entries(
    entries: DataFrame, existing_entries: DataFrame | None
) -> DataFrame:
    """Return new or changed entries, with `gain` holding the delta in the applied edit count."""
    if existing_entries is None:
        return entries.selectExpr("*", "int(applied) AS gain")
    previous = existing_entries.selectExpr(
        "edit_id", "applied AS had_applied", "old_data AS had_replaced"
    )
    return (
        entries.join(previous, "edit_id", "left")
        .filter("NOT (applied <=> had_applied AND old_data <=> had_replaced)")
        .selectExpr(
            *entries.columns, "int(applied) - coalesce(int(had_applied), 0) AS gain"
        )
    )
