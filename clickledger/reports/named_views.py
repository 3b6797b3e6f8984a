"""Expose the warehouse tables and dashboard views to analysts as Spark SQL temp views."""

from pyspark.sql import SparkSession

from clickledger.reports.views import dashboard_views
from clickledger.sources.exports import DATASETS
from clickledger.sources.warehouse import read_tables


def create_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Register ``campaigns``, ``sessions``, ``orders`` and the dashboard views as temp views.

    The tables use the column names of the CSV exports. Filter sessions on ``session_date`` and
    orders on ``order_date`` for partition pruning. Call this again to pick up newly appended rows.
    """
    tables = read_tables(spark, warehouse_dir, *[dataset.table for dataset in DATASETS])
    for dataset, df in zip(DATASETS, tables):
        renamed = df.withColumnsRenamed(dict(zip(dataset.schema.names, dataset.header)))
        renamed.createOrReplaceTempView(dataset.name)
    for name, view in dashboard_views(*tables).items():
        view.createOrReplaceTempView(name)
