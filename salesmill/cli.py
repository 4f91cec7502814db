"""The command line: ``python -m salesmill``, or ``spark-submit salesmill/__main__.py`` on a cluster."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from salesmill.operators.quality import null_key_rows
from salesmill.plans import exchange, gold, medallion, models, views, withdrawal
from salesmill.session import build_session
from salesmill.sources.csv_files import read_lines, read_records
from salesmill.sources.database import JDBC_CONFIG_PREFIX, Database
from salesmill.sources.inputs import create_file_stream_reader, read_typed_sales
from salesmill.sources.lake import Lake
from salesmill.streaming.layers import refresh_gold
from salesmill.streaming.runner import run_available_now

log = logging.getLogger(__name__)

Command = Callable[[Lake, argparse.Namespace], None]


def run(lake: Lake, args: argparse.Namespace) -> None:
    """Build every layer that has no rows yet, and show the closing summary."""
    settings = medallion.Settings(
        args.source, lake.root, args.format, args.view_database
    )
    medallion.run(lake.spark, settings).show(truncate=False)


def ingest(lake: Lake, args: argparse.Namespace) -> None:
    """Take a later delivery through Bronze, Silver and Gold."""
    medallion.ingest(
        lake,
        medallion.SOURCE_READERS[args.format](lake.spark, args.source),
        args.delivery,
    )


def watch(lake: Lake, args: argparse.Namespace) -> None:
    """Ingest the CSV files that have arrived in a folder since the last time."""
    writer = refresh_gold(
        read_lines(create_file_stream_reader(lake.spark), args.source), lake
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Store typed sales of earlier years as Gold's history, which the views then include."""
    gold.backfill(lake, read_typed_sales(lake.spark, args.source))


def retrain(lake: Lake, args: argparse.Namespace) -> None:
    """Train the models on the current Gold, and show their metrics."""
    models.build(lake, refresh=True)
    lake.ml_metrics.read().show(truncate=False)


def quarantine(lake: Lake, args: argparse.Namespace) -> None:
    """Store the Bronze rows that Silver drops for an incomplete key, and count them by what they lack."""
    rows = lake.store("null_key_rows", null_key_rows(lake.bronze.read(), cleaned=True))
    rows.groupBy("missing_columns").count().orderBy("count", ascending=False).show(
        truncate=False
    )


def sql(lake: Lake, args: argparse.Namespace) -> None:
    """Query the views, under their English or Spanish names."""
    views.publish(lake.spark, views.gold_query(lake, ignore_case=args.ignore_case))
    views.publish_in_spanish(lake.spark)
    lake.spark.sql(args.statement).show(args.rows, truncate=False)


def withdraw(lake: Lake, args: argparse.Namespace) -> None:
    """Take a wrongly delivered file back out of Bronze, Silver and Gold."""
    withdrawal.withdraw_file(lake, args.file_name)


def replace(lake: Lake, args: argparse.Namespace) -> None:
    """Load a corrected CSV file in place of a wrongly delivered one."""
    medallion.replace_file(
        lake, args.file_name, read_records(lake.spark, args.source), args.delivery
    )


def export(lake: Lake, args: argparse.Namespace) -> None:
    """Copy the layers into the database that the session's settings name."""
    exchange.export(lake, _get_database(lake.spark)).drop("column_names").show()


def takeover(lake: Lake, args: argparse.Namespace) -> None:
    """Build the layers from the Bronze table of that database, and show by month where its Gold differs."""
    months = exchange.take_over(lake, _get_database(lake.spark)).orderBy("period_key")
    months.filter("database_only_rows + rebuilt_only_rows > 0").show(args.rows)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command that ``argv`` names, logging what each stage does."""
    args = _build_parser().parse_args(argv)
    to_file = (
        [logging.FileHandler(args.log_file, encoding="utf-8")] if args.log_file else []
    )
    logging.basicConfig(
        format="%(asctime)s %(message)s", handlers=[logging.StreamHandler(), *to_file]
    )
    logging.getLogger("salesmill").setLevel(logging.INFO)
    try:
        args.command(Lake(spark or build_session(), args.lake), args)
    except Exception as error:
        log.error("%s failed: %s", args.command.__name__, error)
        raise


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit(f"Set {JDBC_CONFIG_PREFIX}url to the database.")
    return database


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salesmill", description="Refine and analyse retail-sales extracts."
    )
    parser.add_argument("--lake", required=True, help="folder of the stored tables")
    parser.add_argument(
        "--log-file", help="local file to which the log is appended as well"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Command) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        return options

    def add_with_source(command: Command) -> argparse.ArgumentParser:
        options = add(command)
        options.add_argument("source", help="file, folder or pattern of the delivery")
        options.add_argument(
            "--format", choices=medallion.SOURCE_READERS, default="csv"
        )
        return options

    add_with_source(run).add_argument(
        "--view-database", help="catalog database for permanent views"
    )
    replacing = add(replace)
    for loading in (add_with_source(ingest), replacing):
        loading.add_argument(
            "--delivery", required=True, help="a name that no other delivery has"
        )
    watching = add(watch)
    watching.add_argument("source", help="folder into which whole files are moved")
    watching.add_argument(
        "--every", help="keep running, and look this often, such as '10 minutes'"
    )
    add(backfill).add_argument("source", help="Parquet table of typed sales")
    querying = add(sql)
    querying.add_argument("statement")
    querying.add_argument(
        "--ignore-case",
        action="store_true",
        help="group names that differ only in case together",
    )
    for showing in (querying, add(takeover)):
        showing.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )
    for removing in (add(withdraw), replacing):
        removing.add_argument("file_name", help="the wrong file, as Bronze names it")
    replacing.add_argument("source", help="the corrected CSV file")
    for command in (retrain, quarantine, export):
        add(command)
    return parser
