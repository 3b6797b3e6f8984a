"""Entry points that run the data quality checks on the tables in a folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.quality import health, keys, runs, values
from clickledger.sources.csv_files import read_export
from clickledger.sources.tables import CAMPAIGNS, CHANNELS, ORDERS, PRODUCTS, SESSIONS
from clickledger.sources.warehouse import read_tables


def health_report(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """Run all checks on the warehouse tables and return the number of findings for each."""
    tables = read_tables(spark, folder, CAMPAIGNS, SESSIONS, ORDERS, CHANNELS, PRODUCTS)
    return health.health_report(*tables, since)


def id_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's row count, id high-water mark and the next id a daily run would assign."""
    return keys.id_high_water(*read_tables(spark, folder, CAMPAIGNS, SESSIONS, ORDERS))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate session and order ids."""
    return keys.duplicate_keys(*read_tables(spark, folder, SESSIONS, ORDERS))


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that reference a missing campaign or session."""
    return keys.fk_orphans(*read_tables(spark, folder, CAMPAIGNS, SESSIONS, ORDERS))


def conversion_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find session ids whose conversions and orders do not match one-to-one."""
    return keys.conversion_order_gaps(*read_tables(spark, folder, SESSIONS, ORDERS))


def id_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing session numbers, which indicate lost rows."""
    return keys.id_sequence_gaps(*read_tables(spark, folder, SESSIONS))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored values that fall outside each allowed list or range."""
    tables = read_tables(spark, folder, CAMPAIGNS, SESSIONS, ORDERS, CHANNELS, PRODUCTS)
    return values.domain_violations(*tables)


def order_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that have inconsistent amounts or do not match their session."""
    return values.order_reconcile(*read_tables(spark, folder, ORDERS, SESSIONS))


def attribution_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions whose campaign or discount violates the attribution rules."""
    return values.attribution_violations(
        *read_tables(spark, folder, SESSIONS, CAMPAIGNS)
    )


def margin_rate_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders per product whose margin is outside 55 to 75 percent of revenue."""
    return values.margin_rate_bounds(*read_tables(spark, folder, ORDERS))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize what each run loaded and flag runs that stopped before writing orders."""
    return runs.daily_summary(*read_tables(spark, folder, SESSIONS, ORDERS))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the ingestion lag of sessions and revenue, to size the refresh lookback window."""
    return runs.late_arrival_profile(*read_tables(spark, folder, SESSIONS, ORDERS))


def required_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values in each required field of the export before it is loaded."""
    return values.required_nulls(read_export(spark, folder))
