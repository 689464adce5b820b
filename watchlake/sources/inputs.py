"""The input tables and their declared schemas. No schema is ever inferred."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchlake.files import Folder
from watchlake.session import configure, run_concurrently

ARRIVAL_TIME_COLUMN = "fecha_ingesta"


def _raw_schema(id_column: str, string_columns: str) -> dict[str, str]:
    """Build a raw schema: serial id, string business columns, JSON metadata and arrival time."""
    return {
        id_column: "bigint",
        **dict.fromkeys(string_columns.split(), "string"),
        "metadata_raw": "string",
        ARRIVAL_TIME_COLUMN: "timestamp",
    }


def _edit_feed_schema(key: str, value_columns: dict[str, str]) -> dict[str, str]:
    """Build a CDC feed schema: each event has the full new row, who changed it and when."""
    return {
        "edit_id": "bigint",
        key: "bigint",
        "operation_type": "string",
        **value_columns,
        "changed_by": "string",
        "changed_at": "timestamp",
        "received_at": "timestamp",
    }


RAW_TABLES = {
    "user_registrations": _raw_schema(
        "raw_id", "user_id nombre email fecha_registro pais tipo_suscripcion"
    ),
    "raw_catalog_data": _raw_schema(
        "raw_catalog_id",
        "content_id titulo tipo genero director_artista anio duracion descripcion",
    ),
    "raw_streaming_logs": _raw_schema(
        "raw_log_id",
        "user_id content_id timestamp_inicio timestamp_fin dispositivo tiempo_visto_pct",
    ),
    "raw_ad_impressions": _raw_schema(
        "raw_impression_id",
        "impression_time ad_id user_id content_id ad_placement clicked",
    ),
    "raw_subscription_data": _raw_schema(
        "raw_subscription_id",
        "subscription_id user_id plan_type start_date end_date payment_status payment_amount"
        " currency",
    ),
}

TYPED_TABLES = {
    "playlists": {
        "playlist_id": "bigint",
        "user_key": "bigint",
        "playlist_name": "string",
        "description": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "playlist_items": {
        "playlist_item_id": "bigint",
        "playlist_id": "bigint",
        "content_key": "bigint",
        "item_position": "int",
        "added_at": "timestamp",
    },
    "genre_tree": {
        "genre_id": "bigint",
        "genre_name": "string",
        "parent_genre_id": "bigint",
        "created_at": "timestamp",
    },
}

USER_VALUES = {
    "full_name": "string",
    "email": "string",
    "country_name": "string",
    "plan_name": "string",
    "active": "boolean",
}
SUBSCRIPTION_VALUES = {
    "source_user_id": "string",
    "plan_name": "string",
    "start_date": "date",
    "end_date": "date",
    "payment_status": "string",
    "payment_amount": "decimal(10,2)",
}
CONTENT_VALUES = {
    "title": "string",
    "content_type": "string",
    "release_year": "int",
    "duration_minutes": "decimal(10,2)",
}

EDIT_FEEDS = {
    "user_edits": _edit_feed_schema("user_key", USER_VALUES),
    "subscription_edits": _edit_feed_schema("subscription_key", SUBSCRIPTION_VALUES),
    "content_edits": _edit_feed_schema("content_key", CONTENT_VALUES),
}

INPUTS = {**RAW_TABLES, **TYPED_TABLES, **EDIT_FEEDS}

# Lossless type widenings, from stored type to declared type.
_TYPE_WIDENINGS = {"int": "bigint", "timestamp_ntz": "timestamp"}


class SchemaMismatchError(ValueError):
    """Raised when a delivery does not match its table's declared schema."""


def get_schema_ddl(name: str) -> str:
    """Return an input's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {sql_type}" for column, sql_type in INPUTS[name].items()
    )


def serial_id_column(name: str) -> str:
    """Return the name of the column that identifies an input's rows."""
    return next(iter(INPUTS[name]))


def arrival_time_column(name: str) -> str:
    """Return the name of an input's ingestion timestamp column."""
    candidates = (ARRIVAL_TIME_COLUMN, "received_at", "added_at", "created_at")
    return next(column for column in candidates if column in INPUTS[name])


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or folder `<input_dir>/<name>.parquet` with its declared schema."""
    return (
        configure(spark)
        .read.schema(get_schema_ddl(name))
        .parquet(_input_path(input_dir, name))
    )


def input_exists(spark: SparkSession, input_dir: str, name: str) -> bool:
    return bool(Folder(spark, input_dir).names(f"{name}.parquet"))


def read_delivery(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Validate the schema of an input's files, then read them with `read_input`.

    Without validation, Spark would fill missing columns with nulls and silently drop extra ones.
    """
    merged_df = spark.read.option("mergeSchema", "true").parquet(
        _input_path(input_dir, name)
    )
    require_schema(merged_df, name)
    return read_input(spark, input_dir, name)


def read_deliveries(
    spark: SparkSession, input_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Run `read_delivery` concurrently for several inputs."""
    jobs = [partial(read_delivery, spark, input_dir, name) for name in names]
    return dict(zip(names, run_concurrently(spark, jobs)))


def require_schema(df: DataFrame, name: str) -> None:
    """Raise `SchemaMismatchError` unless `df` matches the declared schema, in any column order."""
    expected, actual = INPUTS[name], dict(df.dtypes)
    errors = [f"{column} is missing" for column in expected if column not in actual]
    for column, sql_type in actual.items():
        if column not in expected:
            errors.append(f"{column} is not declared")
        elif expected[column] not in (sql_type, _TYPE_WIDENINGS.get(sql_type)):
            errors.append(f"{column} is {sql_type}, not {expected[column]}")
    if errors:
        raise SchemaMismatchError(f"Delivery of {name} refused: {'; '.join(errors)}")


def _input_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"
