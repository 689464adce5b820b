"""Helpers that apply a model's full edit feed to an audited table in a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.audit.audited_table import AuditedTable
from watchlake.audit.entities import Entity
from watchlake.model import Model
from watchlake.scratch import scratch_folder


def build_initial_table(model: Model, entity: Entity) -> AuditedTable:
    """Build an audited table containing only the initial rows."""
    table = AuditedTable(model.spark, scratch_folder(model.spark, "audit"), entity)
    table.load(model[entity.name])
    return table


def build_edited_table(model: Model, entity: Entity) -> AuditedTable:
    """Build an audited table with all edits applied."""
    table = build_initial_table(model, entity)
    table.apply(model[entity.feed])
    return table


def recorded_history(model: Model, entity: Entity) -> DataFrame:
    """Record all edits and return the audit history, for jobs that don't need the current rows."""
    table = build_initial_table(model, entity)
    table.record(model[entity.feed])
    return table.history()
