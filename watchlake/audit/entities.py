"""Audited entity definitions and their before and after JSON images."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from watchlake.sources import inputs


@dataclass(frozen=True)
class Entity:
    """A silver table that applications edit.

    name: the silver table name.
    feed: the input table that contains the edits.
    key: the feed's key column, which maps to `silver_key` in the silver table.
    values: the columns that an edit sets, mapped to their SQL types.
    """

    name: str
    feed: str
    key: str
    silver_key: str
    values: Mapping[str, str]

    @property
    def values_schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.values.items())

    def starting_rows(self, silver_df: DataFrame) -> DataFrame:
        """Select deduplicated keys and values; silver repeats a subscription for each user."""
        return silver_df.selectExpr(
            f"{self.silver_key} AS {self.key}", *self.values
        ).distinct()

    def with_images(self, changes: DataFrame) -> DataFrame:
        """Serialize `old_row` and `new_row` to the JSON columns `old_data` and `new_data`."""

        def build_image_expr(prefix: str) -> str:
            fields = ", ".join(
                [self.key, *(f"{prefix}_row.{name}" for name in self.values)]
            )
            json_expr = f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"
            return f"IF({prefix}_row IS NULL, NULL, {json_expr}) AS {prefix}_data"

        return changes.selectExpr(
            "* EXCEPT (old_row, new_row)",
            build_image_expr("old"),
            build_image_expr("new"),
        )

    def with_typed_images(self, history: DataFrame) -> DataFrame:
        """Flatten the JSON images into typed old_* and new_* columns, preserving column order."""
        prefixes = {"old_data": "old", "new_data": "new"}
        parse_exprs, flatten_exprs = [], []
        for column in history.columns:
            if column in prefixes:
                parse_exprs.append(
                    f"from_json({column}, '{self.values_schema}') AS {column}"
                )
                flatten_exprs += [
                    f"{column}.{name} AS {prefixes[column]}_{name}"
                    for name in self.values
                ]
            else:
                parse_exprs.append(column)
                flatten_exprs.append(column)
        return history.selectExpr(*parse_exprs).selectExpr(*flatten_exprs)


USERS = Entity("users", "user_edits", "user_key", "user_key", inputs.USER_VALUES)
SUBSCRIPTIONS = Entity(
    "subscriptions",
    "subscription_edits",
    "subscription_key",
    "raw_subscription_id",
    inputs.SUBSCRIPTION_VALUES,
)
CONTENT = Entity(
    "content", "content_edits", "content_key", "content_key", inputs.CONTENT_VALUES
)

ENTITIES = {entity.name: entity for entity in (USERS, SUBSCRIPTIONS, CONTENT)}
