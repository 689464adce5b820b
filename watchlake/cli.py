"""The command line: `python -m watchlake <command>`, or the same through spark-submit."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.audit.entities import ENTITIES
from watchlake.bronze.ingest import ingest_text, text_profile
from watchlake.gold.dimensions import CALENDAR_RANGE
from watchlake.plans.warehouse import STAGES, Warehouse
from watchlake.quality.totals import control_totals
from watchlake.ready_made import discover_queries
from watchlake.reports.pack import save_reports
from watchlake.serving import export as exports
from watchlake.session import build_session
from watchlake.sources import text_files
from watchlake.sources.inputs import RAW_TABLES, TYPED_TABLES, read_delivery
from watchlake.streaming.advertising import AttributionStream, HourlyCtrStream
from watchlake.streaming.edits import EditStream
from watchlake.streaming.playback import DailyMetricsStream
from watchlake.streaming.runner import StreamJob
from watchlake.streaming.warehouse import WarehouseStream

_AD_STREAMS = {"hourly_ad_ctr": HourlyCtrStream, "attribution": AttributionStream}
_ENTITIES_BY_FEED = {entity.feed: entity for entity in ENTITIES.values()}


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Carry a folder of deliveries through all layers, or resume a build that stopped."""
    warehouse = Warehouse(spark, args.warehouse, tuple(args.calendar))
    warehouse.build(args.input_dir, args.stop_after, args.whole)
    return warehouse.build_log.read().orderBy("finished_at", ascending=False)


def calendar(spark: SparkSession, args: Namespace) -> None:
    """Widen the date dimension, and fill in the facts of the new days."""
    first, last = map(date.fromisoformat, (args.first_day, args.last_day))
    Warehouse(spark, args.warehouse).extend_calendar(first, last)


def inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows of every table, view and aggregate."""
    return Warehouse(spark, args.warehouse).inventory()


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append CSV or JSON-lines files to a bronze table, for the next build to pick up."""
    bronze = Warehouse(spark, args.warehouse).bronze
    ingest_text(bronze, args.table, args.path, args.format)
    return text_profile(bronze, args.table)


def edit(spark: SparkSession, args: Namespace) -> None:
    """Apply a delivery of edits and record them in the audit history."""
    edits = read_delivery(spark, args.input_dir, args.feed)
    Warehouse(spark, args.warehouse).apply_edits(_ENTITIES_BY_FEED[args.feed], edits)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the stored aggregates."""
    return Warehouse(spark, args.warehouse).refresh(args.full)


def reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save all reports as of a day."""
    model = Warehouse(spark, args.warehouse).settled_model()
    return save_reports(model, args.as_of, args.output_dir)


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write what an audience may read as plain Parquet folders."""
    model = Warehouse(spark, args.warehouse).settled_model()
    return control_totals(exports.export(model, args.audience, args.output_dir))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse's tables, views and histories."""
    Warehouse(spark, args.warehouse).register()
    return spark.sql(args.statement)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have arrived in a landing folder, once or at an interval."""
    job = _create_stream_job(Warehouse(spark, args.warehouse), args.job)
    job.start(args.landing_dir, args.every, args.max_bytes_per_batch).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query straight over a folder of input tables."""
    return discover_queries()[args.name](spark, args.input_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    result = args.run(build_session(), args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _create_stream_job(warehouse: Warehouse, name: str) -> StreamJob:
    spark = warehouse.spark
    path = f"{warehouse.root}/streams/{name}"
    if name in _AD_STREAMS:
        return _AD_STREAMS[name](spark, path)
    if name == "sessions":
        return WarehouseStream(warehouse)
    if name == "daily_metrics":
        return DailyMetricsStream(
            spark, path, **warehouse.silver.read("users", "content")
        )
    entity = _ENTITIES_BY_FEED[name]
    return EditStream(warehouse.audited(entity), warehouse.silver[entity.name].read())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="watchlake")
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    commands = parser.add_subparsers(required=True, dest="command")

    def command(run: Callable, *positionals: str) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name, choices=choices.get(name))
        return added

    choices = {
        "table": list(RAW_TABLES),
        "format": list(text_files.READERS),
        "feed": list(_ENTITIES_BY_FEED),
        "job": ["sessions", "daily_metrics", *_AD_STREAMS, *_ENTITIES_BY_FEED],
        "audience": list(exports.AUDIENCES),
        "name": list(discover_queries()),
    }
    building = command(build, "warehouse", "input_dir")
    building.add_argument("--stop-after", choices=list(STAGES))
    building.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=CALENDAR_RANGE,
        metavar=("FIRST", "LAST"),
    )
    building.add_argument(
        "--whole",
        nargs="+",
        choices=list(TYPED_TABLES),
        default=(),
        help="drop undelivered rows",
    )
    command(calendar, "warehouse", "first_day", "last_day")
    command(inventory, "warehouse")
    command(ingest, "warehouse", "table", "format", "path")
    command(edit, "warehouse", "feed", "input_dir")
    command(refresh, "warehouse").add_argument(
        "--full",
        action="store_true",
        help="recompute all days, not only the changed ones",
    )
    command(reports, "warehouse", "output_dir").add_argument(
        "--as-of", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    command(export, "warehouse", "audience", "output_dir")
    command(sql, "warehouse", "statement")
    streaming = command(stream, "warehouse", "job", "landing_dir")
    streaming.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    streaming.add_argument("--max-bytes-per-batch", type=int, metavar="BYTES")
    command(query, "name", "input_dir")
    return parser
