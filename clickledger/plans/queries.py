"""Dry runs of the jobs on the tables in a folder.

Each runs the actual job logic and returns its result, but writes only to a scratch folder under
``spark.checkpoint.dir``. The commands in :mod:`clickledger.cli` run the same jobs in place.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.money import to_cents, to_dollars
from clickledger.functions.rates import is_paid
from clickledger.operators.attribution import credit_visits
from clickledger.operators.calendar import collect_distinct_dates
from clickledger.operators.numbering import assign_ids, get_high_water_mark
from clickledger.operators.pricing import price_baskets, filter_priced, filter_unpriced
from clickledger.operators.totals import union_and_sum, union_by_name
from clickledger.operators.visits import REQUIRED_COLUMNS, get_valid_visits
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
from clickledger.reports.visitors import attribution_by_model
from clickledger.scratch import new_scratch_path, materialize
from clickledger.sources.csv_files import (
    export_tables,
    read_csv,
    read_export,
    unpack_files,
    write_csv,
)
from clickledger.sources.exports import (
    CAMPAIGN_EXPORT,
    DATASETS,
    ORDER_EXPORT,
    SESSION_EXPORT,
    find_invalid_lines,
    validate_lines,
    filter_valid_lines,
    one_line_per_id,
    split_possible_duplicate_lines,
)
from clickledger.sources.tables import (
    CAMPAIGN_FEED,
    CAMPAIGNS,
    EXPORT_FILES,
    ORDERS,
    PENDING_ORDERS,
    PRODUCTS,
    QUARANTINE,
    SESSIONS,
    UNPRICED_CONVERSIONS,
    VISIT_FEED,
)
from clickledger.sources.versions import VersionedDirectory
from clickledger.sources.warehouse import Warehouse, read_tables


def history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history from raw visits, export it as CSV, and return a per-channel summary."""
    return history.build_history(spark, folder, new_scratch_path(spark, "history"))


def allocate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session id each new visit would be assigned, continuing the existing sequence."""
    feed, sessions = read_tables(spark, folder, VISIT_FEED, SESSIONS)
    visits = (
        feed.dropna(subset=REQUIRED_COLUMNS).select("visit_id", "run_date").distinct()
    )
    return assign_ids(
        visits,
        SESSIONS.ids,
        daily.ARRIVAL_ORDER,
        get_high_water_mark(sessions, SESSIONS.ids),
    )


def attribute_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each new visit with the active campaign it is attributed to and its discount."""
    feed, campaigns = read_tables(spark, folder, VISIT_FEED, CAMPAIGNS)
    return credit_visits(
        get_valid_visits(feed.select("visit_id", *REQUIRED_COLUMNS)), campaigns
    ).select(
        "visit_id",
        "session_date",
        "channel",
        "live_campaigns",
        "campaign_id",
        "discount_pct",
    )


def price_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders for new conversions, exact to the cent, and quarantine unpriced conversions."""
    feed, campaigns, products = read_tables(
        spark, folder, VISIT_FEED, CAMPAIGNS, PRODUCTS
    )
    conversions = feed.filter("converted").select(
        "visit_id", "run_date", "basket", *REQUIRED_COLUMNS
    )
    baskets = materialize(
        price_baskets(credit_visits(get_valid_visits(conversions), campaigns), products)
    )
    Warehouse.scratch(spark, "pricing").replace(
        UNPRICED_CONVERSIONS, filter_unpriced(baskets)
    )
    return filter_priced(baskets).select("visit_id", *ORDER_EXPORT.schema.names[2:])


def scan_csv_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of the session files into typed rows."""
    validated_lines = validate_lines(read_export(spark, folder), SESSION_EXPORT)
    return filter_valid_lines(validated_lines).select(
        "line_id", *SESSION_EXPORT.schema.names
    )


def scan_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every invalid export line with its rejection reason and field number."""
    lines = read_export(spark, folder)
    warehouse = Warehouse.scratch(spark, "rejects")
    warehouse.replace(
        QUARANTINE, union_by_name(find_invalid_lines(lines, d) for d in DATASETS)
    )
    return warehouse.read(QUARANTINE).select(
        "line_id", "dataset", "file_name", "line_no", "reason", "field_no", "line_text"
    )


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the campaigns as CSV and read them back as a downstream consumer would see them."""
    export_path = new_scratch_path(spark, "export")
    write_csv(Warehouse(spark, folder).read(CAMPAIGNS), CAMPAIGN_EXPORT, export_path)
    return read_csv(spark, CAMPAIGN_EXPORT, export_path)


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export files that contain no invalid lines, and return a per-file summary."""
    target = Warehouse.scratch(spark, "load")
    return loading.load_valid_files(read_export(spark, folder), target, date.today())


def export_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export's valid lines, quarantine invalid ones, and return a per-channel summary."""
    target = Warehouse.scratch(spark, "load")
    return loading.load_valid_lines(read_export(spark, folder), target, date.today())


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the tables as CSV, reload the valid lines, and return row counts per dataset."""
    source = Warehouse(spark, folder)
    export_path = new_scratch_path(spark, "export")
    export_tables(source, export_path)
    lines = read_export(spark, export_path)
    target = Warehouse.scratch(spark, "reload")
    loading.load_valid_lines(lines, target, date.today())

    def label_rows_by_dataset(warehouse: Warehouse) -> DataFrame:
        return union_by_name(
            warehouse.read(d.table).select(F.lit(d.name).alias("dataset"))
            for d in DATASETS
        )

    counts = _row_counts(
        "dataset",
        rows_exported=label_rows_by_dataset(source),
        rows_loaded=label_rows_by_dataset(target),
        rows_quarantined=target.read(QUARANTINE),
    )
    _, possible_duplicates = split_possible_duplicate_lines(lines)
    deduplicated_dfs = [
        one_line_per_id(
            filter_valid_lines(validate_lines(possible_duplicates, d)), d, newest=True
        )
        for d in DATASETS
    ]
    superseded_counts = union_by_name(deduplicated_dfs).selectExpr(
        "dataset", "versions - 1 as rows_superseded"
    )
    return union_and_sum([*counts, superseded_counts], ["dataset"])


def reload_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the tables from each complete, valid delivery of raw CSV files."""
    source = Warehouse(spark, folder)
    staging_path = new_scratch_path(spark, "deliveries")
    warehouse = source.working_copy("reload", CAMPAIGNS, SESSIONS, ORDERS)
    unpack_files(source.read(EXPORT_FILES), staging_path)
    return reloading.reload_deliveries(
        staging_path, source.read(EXPORT_FILES), warehouse
    )


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Partition orders by date, cluster by channel and product, and count files per partition."""
    return upkeep.summarize_file_layout(
        Warehouse(spark, folder).working_copy("by-day", ORDERS), ORDERS
    )


def load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the exported orders to the existing ones, and return row counts and revenue by date."""
    source = Warehouse(spark, folder)
    warehouse = source.working_copy("append", ORDERS)
    appended_orders = deliveries.append_all(
        warehouse, read_export(spark, folder), ORDER_EXPORT, date.today()
    )
    counts = _row_counts(
        "order_date", rows_before=source.read(ORDERS), rows_appended=appended_orders
    )
    post_load_measures = warehouse.read(ORDERS).select(
        "order_date",
        F.lit(1).alias("rows_after"),
        to_cents("revenue_usd").alias("revenue_cents"),
    )
    return union_and_sum([*counts, post_load_measures], ["order_date"]).select(
        "order_date",
        "rows_before",
        "rows_appended",
        "rows_after",
        to_dollars("revenue"),
    )


def idempotent_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported sessions twice, and count the rows each load appended per date."""
    source = Warehouse(spark, folder)
    lines = read_export(spark, folder)
    warehouse = source.working_copy("append", SESSIONS)
    first_append = deliveries.append_new(warehouse, lines, SESSION_EXPORT, date.today())
    second_append = deliveries.append_new(
        warehouse, lines, SESSION_EXPORT, date.today()
    )
    counts = _row_counts(
        SESSIONS.day,
        rows_before=source.read(SESSIONS),
        appended_first=first_append,
        appended_second=second_append,
        rows_after=warehouse.read(SESSIONS),
    )
    return union_and_sum(counts, [SESSIONS.day])


def _row_counts(key: str, **named_dfs: DataFrame) -> list[DataFrame]:
    """Build a row-count measure by ``key`` for each DataFrame, named after its keyword argument."""
    return [df.select(key, F.lit(1).alias(name)) for name, df in named_dfs.items()]


def merge_session_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the exported sessions, and return the inserted and updated rows."""
    target = Warehouse.scratch(spark, "merge")
    today = date.today()
    changes = deliveries.merge_sessions(
        Warehouse(spark, folder), read_export(spark, folder), today, into=target
    )
    loaded_today = target.read(SESSIONS).filter(F.col("loaded_on") == today)
    records = loaded_today.select(*SESSION_EXPORT.schema.names)
    return changes.select("session_id", "change_type").join(records, "session_id")


def partition_pruned_scan(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 2, 26),
    last: date = date(2024, 3, 3),
) -> DataFrame:
    """Partition sessions by date, then read a date range's paid conversions with partition pruning."""
    sessions = Warehouse(spark, folder).working_copy("by-day", SESSIONS).read(SESSIONS)
    predicate = (
        F.col("session_date").between(first, last) & is_paid() & F.col("converted")
    )
    return sessions.filter(predicate).select(
        "session_id",
        "session_date",
        "session_ts",
        "channel",
        "campaign_id",
        "discount_pct",
        "device",
        "country",
    )


def compact_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and rewrite the sessions, clustered by date, and return a per-date summary."""
    target = Warehouse.scratch(spark, "compact")
    return upkeep.compact_sessions(Warehouse(spark, folder), into=target)


def repair_missing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Create a pending order for each conversion that an interrupted run left without an order."""
    target = Warehouse.scratch(spark, "repair")
    upkeep.create_pending_orders(target, *read_tables(spark, folder, SESSIONS, ORDERS))
    return target.read(PENDING_ORDERS)


def register_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ids and names to the requested campaigns, and return the updated campaigns table."""
    source = Warehouse(spark, folder)
    warehouse = source.working_copy("register", CAMPAIGNS)
    daily.register_campaigns(warehouse, source.read(CAMPAIGN_FEED))
    key, *attribute_columns = CAMPAIGN_EXPORT.schema.names
    return warehouse.read(CAMPAIGNS).select(key, "request_id", *attribute_columns)


def daily_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Process all pending daily runs in the feeds, and return a per-run summary."""
    feeds = Warehouse(spark, folder)
    warehouse = feeds.working_copy("daily", CAMPAIGNS, SESSIONS, ORDERS)
    return daily.run_daily(warehouse, feeds, date.max, since=date.min)


def daily_increment_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interrupted run and a repeated run, and return the appended orders.

    The first run with visits stops after writing its sessions and is restarted. The remaining
    runs are then processed, and the last is run twice.
    """
    feeds = Warehouse(spark, folder)
    warehouse = feeds.working_copy("restart", CAMPAIGNS, SESSIONS, ORDERS)
    visit_run_dates = collect_distinct_dates(feeds.read(VISIT_FEED), "run_date")
    if visit_run_dates:
        first_run = visit_run_dates[0]
        last_run = max(
            visit_run_dates
            + collect_distinct_dates(feeds.read(CAMPAIGN_FEED), "run_date")
        )
        daily.append_campaigns_and_sessions(
            warehouse, daily.Arrivals.of_runs(feeds, date.min, first_run)
        )
        daily.run_daily(warehouse, feeds, first_run)
        daily.run_daily(warehouse, feeds, last_run, since=first_run + timedelta(1))
        daily.run_daily(warehouse, feeds, last_run)
    return (
        warehouse.read(ORDERS)
        .filter("visit_id is not null")
        .withColumnRenamed("loaded_on", "run_date")
        .select(
            "order_id",
            "session_id",
            "visit_id",
            "run_date",
            "channel",
            "order_date",
            "product",
            "quantity",
        )
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four dashboard views from one snapshot of the tables, and return their totals."""
    return dashboard.refresh_dashboard(
        spark, folder, new_scratch_path(spark, "dashboard")
    )


def refresh_days(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily channel report without the latest run, then refresh it for that run."""
    sessions, orders = read_tables(spark, folder, SESSIONS, ORDERS)
    latest_load_date = (
        union_by_name([sessions, orders]).agg(F.max("loaded_on")).first()[0]
        or date.today()
    )
    is_prior_load = F.col("loaded_on") < latest_load_date
    target = Warehouse.scratch(spark, "report")
    rollups.build_channel_report(
        target, sessions.filter(is_prior_load), orders.filter(is_prior_load)
    )
    rollups.refresh_channel_report(target, Warehouse(spark, folder), latest_load_date)
    return target.read(rollups.CHANNEL_REPORT).select(
        *rollups.CHANNEL_REPORT.schema.names[:-1],
        F.isnotnull("refreshed_for").alias("refreshed")
    )


def campaign_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert order totals per campaign in monthly batches, replaying the last month."""
    warehouse = Warehouse(spark, folder).working_copy("by-day", ORDERS)
    totals = VersionedDirectory(spark, new_scratch_path(spark, "campaign-totals"))
    months = sorted(
        {run_date.replace(day=1) for run_date in warehouse.runs(ORDERS).dates()}
    )
    for month in months + months[-1:]:
        rollups.merge_month(totals, warehouse, month)
    return totals.read(rollups.CAMPAIGN_TOTALS)


def multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order across the visits that led to it, using five attribution models."""
    target = Warehouse.scratch(spark, "touches")
    rollups.write_order_touches(target, Warehouse(spark, folder))
    return attribution_by_model(target.read(rollups.ORDER_TOUCHES))
