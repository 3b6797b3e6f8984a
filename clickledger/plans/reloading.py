"""Fully reload the campaign, session and order tables from successive raw CSV deliveries."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.money import total
from clickledger.operators.calendar import date_literal
from clickledger.operators.joins import prefilter_by_keys
from clickledger.operators.totals import union_and_sum, union_by_name, sum_columns
from clickledger.scratch import materialize
from clickledger.sources.csv_files import read_listed_files
from clickledger.sources.exports import (
    DATASETS,
    Dataset,
    find_invalid_lines,
    validate_lines,
    filter_valid_lines,
    find_invalid_headers,
)
from clickledger.sources.tables import QUARANTINE
from clickledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """delivered_on date, dataset string, files bigint, records bigint, bad_lines bigint,
    outcome string, table_rows bigint, text_length bigint"""


def reload_deliveries(folder: str, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load ``files`` (file_path, dataset, delivered_on) from a folder in delivery date order.

    A dataset is ``replaced`` only if it has files and all of their lines are valid. Otherwise it is
    ``missing`` or ``refused``, its table is unchanged, and the downstream datasets in that delivery,
    which reference it, are ``skipped``. All invalid lines are quarantined with their paths and line
    numbers. Returns each outcome with the resulting table size.
    """
    files = materialize(files.select("file_path", "dataset", "delivered_on"))
    lines = read_listed_files(folder, files)
    files = files.withColumnRenamed("file_path", "file_name")
    invalid_lines = [find_invalid_lines(lines, dataset) for dataset in DATASETS]
    invalid_headers = [
        find_invalid_headers(lines, dataset, allow_quotes=False) for dataset in DATASETS
    ]
    warehouse.replace(QUARANTINE, union_by_name([*invalid_lines, *invalid_headers]))
    counts = _collect_delivery_counts(files, lines, warehouse.read(QUARANTINE))

    report_rows, table_sizes = [], {}
    for day in sorted({day for day, _ in counts}):
        outcome = "replaced"
        for dataset in DATASETS:
            file_count, record_count, invalid_count = counts.get(
                (day, dataset.name), (0, 0, 0)
            )
            if outcome != "replaced":
                outcome = "skipped"
            elif invalid_count or not file_count:
                outcome = "refused" if file_count else "missing"
            else:
                warehouse.replace(
                    dataset.table, _parse_delivery_records(lines, files, dataset, day)
                )
            if outcome == "replaced" or dataset not in table_sizes:
                table_sizes[dataset] = _measure_table_size(warehouse, dataset)
            log.info("%s, %s: %s", day, dataset.name, outcome)
            report_rows.append(
                (
                    day,
                    dataset.name,
                    file_count,
                    record_count,
                    invalid_count,
                    outcome,
                    *table_sizes[dataset],
                )
            )
    return warehouse.spark.createDataFrame(report_rows, _REPORT_SCHEMA)


def _collect_delivery_counts(
    files: DataFrame, lines: DataFrame, invalid_lines: DataFrame
) -> dict[tuple, tuple]:
    """Count files, valid records and invalid lines per delivery date and dataset.

    The result is bounded by the number of dates, so it is safe to collect to the driver.
    """
    is_data = (F.col("line_no") > 1).cast("int")
    line_counts = [
        lines.select("file_name", is_data.alias("records")),
        invalid_lines.select(
            "file_name", (-is_data).alias("records"), F.lit(1).alias("bad_lines")
        ),
    ]
    totals = (
        files.join(union_and_sum(line_counts, ["file_name"]), "file_name", "left")
        .groupBy("delivered_on", "dataset")
        .agg(F.count("*"), *sum_columns("records", "bad_lines"))
    )
    return {row[:2]: row[2:] for row in totals.collect()}


def _parse_delivery_records(
    lines: DataFrame, files: DataFrame, dataset: Dataset, day: date
) -> DataFrame:
    delivery_files = files.filter(F.col("delivered_on") == date_literal(day))
    delivery_lines = prefilter_by_keys(lines, delivery_files, ["file_name"]).join(
        delivery_files, "file_name", "left_semi"
    )
    return filter_valid_lines(validate_lines(delivery_lines, dataset)).withColumn(
        "loaded_on", date_literal(day)
    )


def _measure_table_size(warehouse: Warehouse, dataset: Dataset) -> tuple[int, int]:
    """Return the row count and the total length of the dataset's string fields in code points."""
    string_columns = [
        field.name for field in dataset.schema if field.dataType.typeName() == "string"
    ]
    text_length = sum(total(F.length(name)) for name in string_columns)
    return tuple(
        warehouse.read_or_empty(dataset.table).agg(F.count("*"), text_length).first()
    )
