"""Command-line interface: ``python -m tillmart <command> WAREHOUSE ...``. Paths may be on any Hadoop file system."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillmart.plans import flows
from tillmart.plans.corrections import (
    ORDER_DELETIONS,
    add_placeholders,
    delete_orders,
    replace_resent_lines,
)
from tillmart.plans.staging import stage_csv
from tillmart.plans.versions import mart_differences
from tillmart.reports import extracts
from tillmart.reports.standard import save_standard_reports
from tillmart.schema import OPERATIONAL_TABLES, SALES_RAW
from tillmart.session import build_session
from tillmart.sources.catalog import register_tables, list_tables
from tillmart.sources.csv_exports import DATE_ORDERS, Exports
from tillmart.sources.database import Database
from tillmart.sources.store import Store
from tillmart.sources.warehouse import Warehouse
from tillmart.streaming.intake import start_csv_ingestion

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    packages = ("plans", "reports", "quality", "streaming", "models")
    return {
        name: query
        for module in (
            import_module(f"tillmart.{package}.queries") for package in packages
        )
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write its result."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmart").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif result:
        print("\n".join(f"{table}: {count} rows" for table, count in result.items()))


def _check_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """say which CSV exports would be accepted, without loading them"""
    return Exports.at(spark, args.csv).verdicts().orderBy("path").drop("path")


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """load CSV exports through staging into the operational tables"""
    warehouse = Warehouse(spark, args.warehouse)
    return flows.import_exports(
        warehouse, args.csv, args.staging_table, args.load_date, args.dates, args.audit
    )


def _run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """import the new CSV exports, reload the mart and report its monthly sales"""
    return flows.exports_to_report(
        Warehouse(spark, args.warehouse), args.csv, args.dates
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """take new CSV exports and deletion requests through to the mart and its reports, each file once"""
    deletions_df = (
        spark.read.schema(ORDER_DELETIONS.ddl).parquet(args.deletions)
        if args.deletions
        else None
    )
    return flows.update_warehouse(
        Warehouse(spark, args.warehouse), args.csv, deletions_df, args.dates
    )


def _diff_mart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """list what the last load changed in the mart, by business key"""
    mart = Warehouse(spark, args.warehouse).mart
    if len(versions := mart.versions()) < 2:
        raise LookupError("the mart has no earlier version to compare with")
    return mart_differences(*map(mart.at, versions[-2:]))


def _watch_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """stage each CSV export in a folder once, as it arrives"""
    staging = Warehouse(spark, args.warehouse).staging
    start_csv_ingestion(
        staging, args.csv, args.staging_table, args.every, args.dates
    ).awaitTermination()


def _apply_staging(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """merge the staged rows that aren't applied yet into the operational tables"""
    return flows.apply_staging(
        Warehouse(spark, args.warehouse), args.staging_table, args.audit
    )


def _delete_orders(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """delete the orders named in a Parquet table, with their lines"""
    deletions_df = spark.read.schema(ORDER_DELETIONS.ddl).parquet(args.requests)
    return delete_orders(
        Warehouse(spark, args.warehouse).operational, deletions_df
    ).row_counts(OPERATIONAL_TABLES)


def _replace_orders(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """replace the lines of the stored orders that CSV exports send again"""
    operational = Warehouse(spark, args.warehouse).operational
    temp_staging = Store.scratch(spark)
    stage_csv(temp_staging, args.csv, dates=args.dates)
    replace_resent_lines(operational, temp_staging.current().read(SALES_RAW))
    return operational.current().row_counts(OPERATIONAL_TABLES)


def _add_placeholders(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """add a placeholder for every customer and product that is referred to but missing"""
    operational = Warehouse(spark, args.warehouse).operational
    add_placeholders(operational)
    return operational.current().row_counts(OPERATIONAL_TABLES)


def _load_mart(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """publish the star from the operational tables"""
    warehouse = Warehouse(spark, args.warehouse)
    return flows.load_mart(
        spark,
        args.source or warehouse.operational.root,
        warehouse.mart.root,
        args.incremental,
    )


def _load_database(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """rebuild the star in a database from the operational tables there"""
    return flows.load_mart_in_database(_database(spark, args))


def _copy_mart(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """replace the star in a database by the published mart"""
    return flows.copy_mart_to_database(
        Warehouse(spark, args.warehouse).mart.current(), _database(spark, args)
    )


def _save_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """save the five standard reports of the published mart"""
    warehouse = Warehouse(spark, args.warehouse)
    save_standard_reports(warehouse.mart.current(), warehouse.reports)


def _save_extracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """save the published mart's flat sales, summary cube and reports together, and print the extracts' folders"""
    warehouse = Warehouse(spark, args.warehouse)
    extracts.refresh_dashboards(warehouse.mart.current(), warehouse.reports)
    for name in (extracts.FLAT_SALES, extracts.SUMMARY_CUBE):
        print(*warehouse.reports.current().folders[name])


def _tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """declare the tables in the catalog and list them with their row counts"""
    register_tables(Warehouse(spark, args.warehouse))
    return list_tables(spark)


def _unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """print the folders that only old versions or failed runs use; nothing is removed"""
    warehouse = Warehouse(spark, args.warehouse)
    for store in (*warehouse.layers.values(), warehouse.reports):
        for folder in store.unused_folders(args.keep_versions):
            print(folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a SQL query over staging.*, oltp.* and dw.*"""
    register_tables(Warehouse(spark, args.warehouse))
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a named report, audit, model or trial load over a warehouse or a folder of tables"""
    return named_queries()[args.name](spark, args.location)


def _database(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ.get(f"DATABASE_{key.upper()}") for key in ("user", "password")
    }
    properties = {key: value for key, value in credentials.items() if value}
    return Database(spark, args.jdbc_url, properties, text_type=args.text_type)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmart", description="A retail sales data mart on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    options = {
        "name": {"choices": sorted(named_queries()), "metavar": "name"},
        "warehouse": {
            "help": "the folder that holds all layers; the first import creates it"
        },
        "csv": {"help": "a CSV file, a folder of them, or a pattern"},
        "jdbc_url": {
            "help": "user and password are read from DATABASE_USER and DATABASE_PASSWORD"
        },
        "--audit": {
            "action": "store_true",
            "help": "keep dropped rows and overwritten values",
        },
        "--deletions": {"help": "a Parquet table of orders to delete"},
        "--staging-table": {"default": SALES_RAW.name},
        "--load-date": {
            "type": date.fromisoformat,
            "help": "the day to stamp on the rows; today by default",
        },
        "--dates": {
            "choices": DATE_ORDERS,
            "default": DATE_ORDERS[0],
            "help": "how to read a date like 3/4/2025",
        },
        "--keep-versions": {
            "type": int,
            "default": 3,
            "help": "how many of the latest versions must stay readable",
        },
        "--every": {"help": "keep running and look this often, such as '5 minutes'"},
        "--source": {
            "help": "a folder of operational tables to use instead of the warehouse's"
        },
        "--incremental": {
            "action": "store_true",
            "help": "add only what is new, where that is enough",
        },
        "--text-type": {"default": "TEXT", "help": "the database's type for long text"},
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--show": {
            "type": int,
            "default": 100,
            "help": "how many rows to print otherwise",
        },
    }
    output_options = ("--output", "--show")
    for handler, *arguments in (
        (_check_csv, "csv", *output_options),
        (
            _import_csv,
            "warehouse",
            "csv",
            "--staging-table",
            "--load-date",
            "--dates",
            "--audit",
        ),
        (_run_all, "warehouse", "csv", "--dates", *output_options),
        (_update, "warehouse", "csv", "--deletions", "--dates"),
        (_diff_mart, "warehouse", *output_options),
        (_watch_csv, "warehouse", "csv", "--staging-table", "--every", "--dates"),
        (_apply_staging, "warehouse", "--staging-table", "--audit"),
        (_delete_orders, "warehouse", "requests"),
        (_replace_orders, "warehouse", "csv", "--dates"),
        (_add_placeholders, "warehouse"),
        (_load_mart, "warehouse", "--source", "--incremental"),
        (_load_database, "jdbc_url", "--text-type"),
        (_copy_mart, "warehouse", "jdbc_url", "--text-type"),
        (_save_reports, "warehouse"),
        (_save_extracts, "warehouse"),
        (_tables, "warehouse", *output_options),
        (_unused_folders, "warehouse", "--keep-versions"),
        (_sql, "warehouse", "statement", *output_options),
        (_query, "name", "location", *output_options),
    ):
        subparser = subparsers.add_parser(
            handler.__name__.strip("_").replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **options.get(argument, {}))
    return parser
