"""Run batch jobs, streams and queries from the command line."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clickledger.catalog import QUERIES
from clickledger.errors import JobError
from clickledger.plans import (
    daily,
    dashboard,
    deliveries,
    history,
    loading,
    reloading,
    rollups,
    upkeep,
)
from clickledger.quality.queries import health_report
from clickledger.reports.named_views import create_views
from clickledger.scratch import new_scratch_path, materialize
from clickledger.session import build_session
from clickledger.sources.csv_files import export_tables, read_export, unpack_files
from clickledger.sources.exports import DATASETS
from clickledger.sources.tables import EXPORT_FILES, ORDERS, SESSIONS
from clickledger.sources.versions import VersionedDirectory
from clickledger.sources.warehouse import Warehouse, read_tables
from clickledger.streaming import alerts, ingest, journeys, monitors
from clickledger.streaming.batches import StreamConfig

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_DATASETS = {dataset.name: dataset for dataset in DATASETS}

_STREAMS = {
    "exports": ingest.ingest_exports,
    "channels": monitors.track_channels,
    "products": monitors.track_products,
    "sliding": monitors.track_sliding_windows,
    "orders": alerts.watch_orders,
}

# These streams also read campaigns, products or visitors from the warehouse.
_SHOP_STREAMS = {
    "visits": ingest.ingest_visits,
    "credit": ingest.credit_arriving_visits,
    "feeds": ingest.follow_both_feeds,
    "budgets": alerts.watch_budgets,
    "journeys": journeys.track_journeys,
}

_FOLDER_HELP = {
    "input": "folder with the tables visit_feed, campaigns and products",
    "export": "folder of campaigns.csv, sessions.csv and orders.csv",
    "deliveries": "folder with the table export_files, which holds whole CSV files",
    "feeds": "folder with the table visit_feed, and optionally campaign_feed and products",
    "tables": "folder with the tables campaigns, web_sessions and web_orders",
    "warehouse": "folder of the stored tables",
    "landing": "folder in which new files arrive",
    "target": "folder for the results",
}


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build sessions and orders from a visit feed and export them as CSV."""
    return history.build_history(spark, args.input, args.export)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the warehouse's campaigns, sessions and orders from an export."""
    warehouse = Warehouse(spark, args.warehouse)
    lines_df = read_export(spark, args.export)
    if args.skip == "lines":
        loading.require_every_dataset(lines_df)
        report_df = loading.load_valid_lines(lines_df, warehouse, args.run_date)
    else:
        report_df = loading.load_valid_files(
            lines_df, warehouse, args.run_date, strict=not args.skip
        )
    loading.write_reference_tables(
        warehouse, Warehouse(spark, args.plan) if args.plan else None
    )
    return report_df


def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the warehouse tables from each complete, valid delivery of CSV files."""
    files_df = Warehouse(spark, args.deliveries).read(EXPORT_FILES)
    staging_path = new_scratch_path(spark, "deliveries")
    unpack_files(files_df, staging_path)
    return reloading.reload_deliveries(
        staging_path, files_df, Warehouse(spark, args.warehouse)
    )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Initialize a new warehouse from Parquet tables of any layout."""
    source = Warehouse(spark, args.tables)
    warehouse = Warehouse(spark, args.warehouse)
    tables = [dataset.table for dataset in DATASETS]
    if any(map(warehouse.has, tables)):
        raise JobError(
            f"{warehouse.root} holds tables already; import into a new folder"
        )
    for table, row_count in zip(tables, warehouse.take_over(source, *tables)):
        log.info("imported %d rows into %s", row_count, table.name)
    loading.write_reference_tables(warehouse, source)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the warehouse's campaigns, sessions and orders as CSV."""
    export_tables(Warehouse(spark, args.warehouse), args.export)


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append one dataset from an export, skipping existing IDs by default."""
    append_fn = deliveries.append_all if args.keep_repeats else deliveries.append_new
    lines_df = read_export(spark, args.export)
    append_fn(
        Warehouse(spark, args.warehouse),
        lines_df,
        _DATASETS[args.dataset],
        args.run_date,
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert sessions from an export into the warehouse."""
    lines_df = read_export(spark, args.export)
    changes_df = deliveries.merge_sessions(
        Warehouse(spark, args.warehouse), lines_df, args.run_date
    )
    return changes_df.groupBy("change_type").count()


def _daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append one day's new campaigns, sessions and orders. Idempotent."""
    warehouse = Warehouse(spark, args.warehouse)
    feeds = Warehouse(spark, args.feeds)
    return daily.run_daily(warehouse, feeds, args.run_date, args.since)


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a new version of the four dashboard views."""
    return dashboard.refresh_dashboard(spark, args.warehouse, args.target)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the daily channel report for one run date, or build it if missing."""
    warehouse = Warehouse(spark, args.warehouse)
    target = Warehouse(spark, args.target)
    if target.has(rollups.CHANNEL_REPORT) and not args.all:
        rollups.refresh_channel_report(target, warehouse, args.run_date)
    else:
        rollups.build_channel_report(
            target, warehouse.read(SESSIONS), warehouse.read(ORDERS)
        )


def _totals(spark: SparkSession, args: Namespace) -> None:
    """Merge one completed month of orders into the running totals per campaign."""
    rollups.merge_month(
        VersionedDirectory(spark, args.target),
        Warehouse(spark, args.warehouse),
        args.month,
    )


def _touches(spark: SparkSession, args: Namespace) -> None:
    """Write each order's touchpoints and their credit under five attribution models."""
    rollups.write_order_touches(
        Warehouse(spark, args.target), Warehouse(spark, args.warehouse)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate, cluster and compact the fragmented daily partitions of sessions and orders."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (SESSIONS, ORDERS):
        days = (
            None
            if args.all
            else args.day or upkeep.find_fragmented_partitions(warehouse, table)
        )
        log.info(
            "%s: %d rows rewritten", table.name, upkeep.compact(warehouse, table, days)
        )


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all data quality checks on the warehouse and exit with an error if any fail."""
    report_df = materialize(health_report(spark, args.warehouse, args.since))
    failed = {row.check_name for row in report_df.filter("not passed").collect()} - set(
        args.allow
    )
    if failed:
        _save_or_show(report_df, args)
        raise SystemExit(f"failed checks: {', '.join(sorted(failed))}")
    return report_df


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Create a pending order for each conversion that has no order."""
    fact_dfs = read_tables(spark, args.warehouse, SESSIONS, ORDERS)
    upkeep.create_pending_orders(Warehouse(spark, args.warehouse), *fact_dfs)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query on the files arriving in a landing directory."""
    landing = Warehouse(spark, args.landing)
    target = Warehouse(spark, args.target)
    config = StreamConfig(landing, target, args.every, args.files_per_batch)
    if args.name in _SHOP_STREAMS:
        query = _SHOP_STREAMS[args.name](
            config, Warehouse(spark, args.warehouse or args.target)
        )
    else:
        query = _STREAMS[args.name](config)
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, check, model or dry run on a warehouse directory."""
    return QUERIES[args.name](spark, args.warehouse)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement on campaigns, sessions, orders and the four dashboard views."""
    create_views(spark, args.warehouse)
    return spark.sql(args.statement)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(run=None)

    def add_command(
        name: str, handler: Command, *folders: str, name_choices: Sequence[str] = ()
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if name_choices:
            subparser.add_argument(
                "name",
                choices=name_choices,
                metavar="name",
                help=", ".join(name_choices),
            )
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDER_HELP[folder])
        return subparser

    history_cmd = add_command("history", _history, "input", "export")
    load_cmd = add_command("load", _load, "export", "warehouse")
    load_cmd.add_argument(
        "--skip",
        choices=["files", "lines"],
        help="leave out bad lines or their files, and go on",
    )
    load_cmd.add_argument(
        "--plan", metavar="FOLDER", help="take channels and products from there"
    )
    reload_cmd = add_command("reload", _reload, "deliveries", "warehouse")
    append_cmd = add_command("append", _append, "export", "warehouse")
    append_cmd.add_argument("dataset", choices=_DATASETS)
    append_cmd.add_argument(
        "--keep-repeats", action="store_true", help="do not check ids"
    )
    merge_cmd = add_command("merge", _merge, "export", "warehouse")
    add_command("import", _import, "tables", "warehouse")
    add_command("export", _export, "warehouse", "export")

    daily_cmd = add_command("daily", _daily, "feeds", "warehouse")
    daily_cmd.add_argument(
        "--since", type=date.fromisoformat, help="catch up on the runs from this date"
    )
    dashboard_cmd = add_command("dashboard", _dashboard, "warehouse", "target")
    refresh_cmd = add_command("refresh", _refresh, "warehouse", "target")
    refresh_cmd.add_argument("--all", action="store_true", help="rebuild every day")
    totals_cmd = add_command("totals", _totals, "warehouse", "target")
    totals_cmd.add_argument("month", type=_parse_month, help="such as 2024-05")
    add_command("touches", _touches, "warehouse", "target")

    check_cmd = add_command("check", _check, "warehouse")
    check_cmd.add_argument(
        "--since", type=date.fromisoformat, help="leave out the days before this"
    )
    check_cmd.add_argument(
        "--allow", nargs="+", default=[], help="checks that may have findings"
    )
    compact_group = add_command(
        "compact", _compact, "warehouse"
    ).add_mutually_exclusive_group()
    compact_group.add_argument(
        "--day", type=date.fromisoformat, action="append", help="these days"
    )
    compact_group.add_argument(
        "--all", action="store_true", help="every day, fragmented or not"
    )
    add_command("repair", _repair, "warehouse")

    stream_cmd = add_command(
        "stream", _stream, "landing", "target", name_choices=[*_SHOP_STREAMS, *_STREAMS]
    )
    stream_cmd.add_argument(
        "--warehouse", help="where the stored tables are, if not in target"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="the most files to take at a time"
    )
    query_cmd = add_command("query", _query, "warehouse", name_choices=list(QUERIES))
    sql_cmd = add_command("sql", _sql, "warehouse")
    sql_cmd.add_argument("statement")

    for dated_cmd in (load_cmd, append_cmd, merge_cmd, daily_cmd, refresh_cmd):
        dated_cmd.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for report_cmd in (
        history_cmd,
        load_cmd,
        reload_cmd,
        merge_cmd,
        daily_cmd,
        dashboard_cmd,
        check_cmd,
        query_cmd,
        sql_cmd,
    ):
        report_cmd.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        report_cmd.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
    return parser


def _save_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or save its result."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    try:
        result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
        if result_df is not None:
            _save_or_show(result_df, args)
    except (JobError, FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"clickledger: {str(error).splitlines()[0]}") from error
