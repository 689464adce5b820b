"""Predefined audit jobs that run on a directory of input tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchlake.audit.entities import CONTENT, SUBSCRIPTIONS, USERS, Entity
from watchlake.audit.feeds import build_edited_table, build_initial_table
from watchlake.audit.snapshots import SnapshotHistory
from watchlake.defaults import CUTOFF_DATE
from watchlake.model import Model
from watchlake.scratch import scratch_folder
from watchlake.session import run_concurrently


def apply_user_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return users with all edits applied, including the last edit timestamp."""
    return build_edited_table(Model(spark, input_dir), USERS).rows()


def apply_subscription_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return subscriptions with all edits applied, including the last edit timestamp."""
    return build_edited_table(Model(spark, input_dir), SUBSCRIPTIONS).rows()


def apply_content_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return content items with all edits applied, including the last edit timestamp."""
    return build_edited_table(Model(spark, input_dir), CONTENT).rows()


def audit_user_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the user change history, with before and after values."""
    return _build_typed_history(spark, input_dir, USERS)


def audit_subscription_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the subscription change history, with before and after values."""
    return _build_typed_history(spark, input_dir, SUBSCRIPTIONS)


def audit_content_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the content change history, with before and after values."""
    return _build_typed_history(spark, input_dir, CONTENT)


def diff_user_snapshots(
    spark: SparkSession, input_dir: str, cutoff_date: date = CUTOFF_DATE
) -> DataFrame:
    """Diff the user snapshot at the cutoff date against the snapshot after all edits."""
    model = Model(spark, input_dir)
    users = build_initial_table(model, USERS)
    snapshots = SnapshotHistory(spark, scratch_folder(spark, "snapshots"), USERS)
    for operator in ("<", ">="):
        users.apply(
            model[USERS.feed].filter(f"changed_at {operator} TIMESTAMP '{cutoff_date}'")
        )
        snapshots.add(users.rows())
    return USERS.with_typed_images(snapshots.history().drop("snapshot_no"))


def _build_typed_history(
    spark: SparkSession, input_dir: str, entity: Entity
) -> DataFrame:
    return entity.with_typed_images(
        build_edited_table(Model(spark, input_dir), entity).history()
    )
