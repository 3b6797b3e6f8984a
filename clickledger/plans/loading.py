"""Full loads: overwrite the campaigns, sessions and orders tables from an export."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.errors import BadLinesError, ReconciliationError
from clickledger.functions.money import to_dollars, total
from clickledger.functions.rates import roas
from clickledger.operators.joins import join_lookup, without_keys
from clickledger.operators.totals import (
    union_and_sum,
    campaign_measures,
    order_measures,
    session_measures,
    union_by_name,
    sum_columns,
)
from clickledger.policy import CATALOGUE, CHANNEL_PLAN
from clickledger.reports.views import sales_metrics
from clickledger.scratch import materialize
from clickledger.session import run_concurrently, scale_partitions_for_rows
from clickledger.sources.exports import (
    DATASETS,
    Dataset,
    find_invalid_lines,
    validate_lines,
    filter_valid_lines,
    one_line_per_id,
    split_possible_duplicate_lines,
    find_invalid_headers,
)
from clickledger.sources.tables import (
    CAMPAIGNS,
    CHANNELS,
    ORDERS,
    PRODUCTS,
    QUARANTINE,
    SESSIONS,
)
from clickledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FILE = ("dataset", "file_name")


class ValidatedExport(NamedTuple):
    """The parsed valid rows of each dataset, in load order, and all invalid lines."""

    good: dict[Dataset, DataFrame]
    bad: DataFrame


def write_reference_tables(
    warehouse: Warehouse, source: Warehouse | None = None
) -> None:
    """Copy the channel plan and product catalogue from ``source`` to the warehouse.

    If a source table is unavailable, keep the existing table, or write defaults if there is none.
    """
    for table, defaults in ((CHANNELS, CHANNEL_PLAN), (PRODUCTS, CATALOGUE)):
        if source and source.has(table):
            warehouse.replace(table, materialize(source.read(table)))
        elif not warehouse.has(table):
            defaults_df = warehouse.spark.createDataFrame(defaults, table.schema)
            warehouse.replace(table, defaults_df.repartition(1))


def require_every_dataset(lines: DataFrame) -> None:
    """Fail if a dataset has no file, since loading it would leave its table empty."""
    counts = lines.agg(
        *[F.count_if(F.col("dataset") == d.name) for d in DATASETS]
    ).first()
    missing_datasets = [
        dataset.name for dataset, count in zip(DATASETS, counts) if count == 0
    ]
    if missing_datasets:
        raise FileNotFoundError(
            f"the export has no file for: {', '.join(missing_datasets)}"
        )


def validate_export(
    lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> ValidatedExport:
    """Split lines into valid and invalid. An invalid header invalidates every line in its file.

    Only the invalid lines are materialized in the shared folder. Valid lines are parsed again on
    use, which is cheaper than an extra write.
    """
    lines, invalid_lines = _validate_files(lines, datasets)
    return ValidatedExport(
        {
            dataset: filter_valid_lines(validate_lines(lines, dataset))
            for dataset in datasets
        },
        invalid_lines,
    )


def _validate_files(
    lines: DataFrame, datasets: Sequence[Dataset]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines from files with a valid header, and all invalid lines."""
    invalid_lines, invalid_headers = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            union_by_name(find_invalid_lines(lines, dataset) for dataset in datasets)
        ),
        lambda: materialize(
            union_by_name(find_invalid_headers(lines, dataset) for dataset in datasets)
        ),
    )
    if not invalid_headers.isEmpty():
        flagged_lines = join_lookup(
            lines, invalid_headers.select(*_FILE, "reason").distinct(), _FILE
        )
        invalid_lines = materialize(
            union_by_name(
                [
                    without_keys(invalid_lines, invalid_headers, _FILE),
                    flagged_lines.filter("reason is not null"),
                ]
            )
        )
        lines = flagged_lines.filter("reason is null")
    return lines, invalid_lines


def load_valid_files(
    lines: DataFrame, warehouse: Warehouse, loaded_on: date, strict: bool = False
) -> DataFrame:
    """Load the files that contain no invalid lines, and return a per-file summary.

    Invalid lines are quarantined so that rejected files can be fixed. Nothing is written if a
    dataset has no files or, with ``strict``, if any line is invalid.
    """
    (valid_by_dataset, invalid_lines), _ = run_concurrently(
        warehouse.spark,
        lambda: validate_export(lines),
        lambda: require_every_dataset(lines),
    )
    rejected_files = materialize(
        invalid_lines.groupBy(*_FILE).agg(F.count("*").alias("bad_lines"))
    )
    if strict and not rejected_files.isEmpty():
        line = invalid_lines.orderBy(*_FILE, "line_no").first()
        location = f"{line.dataset}, {line.file_name}, line {line.line_no}"
        raise BadLinesError(
            f"nothing was loaded; the first bad line is {location}: {line.reason}"
        )

    def load_in_order() -> None:
        rejection_lookup = rejected_files.withColumnRenamed("file_name", "source_file")
        for dataset, valid_rows in valid_by_dataset.items():
            flagged_rows = join_lookup(
                valid_rows, rejection_lookup, ["dataset", "source_file"]
            )
            accepted_rows = flagged_rows.filter("bad_lines is null")
            written_count = warehouse.replace(
                dataset.table, _with_load_date(accepted_rows, loaded_on)
            )
            log.info("loaded %d rows into %s", written_count, dataset.table.name)

    _, quarantined_count, rejected_file_count = run_concurrently(
        warehouse.spark,
        load_in_order,
        lambda: warehouse.replace(QUARANTINE, invalid_lines),
        rejected_files.count,
    )
    log.info(
        "refused %d files for %d bad lines", rejected_file_count, quarantined_count
    )
    return _summarize_files(lines, rejected_files, warehouse)


def _with_load_date(df: DataFrame, loaded_on: date) -> DataFrame:
    return df.withColumn("loaded_on", F.lit(loaded_on))


def _summarize_files(
    lines: DataFrame, rejected_files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    line_counts = lines.groupBy(*_FILE).agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines")
    )
    loaded_dfs = [
        warehouse.read(dataset.table).select(
            F.lit(dataset.name).alias("dataset"),
            F.col("source_file").alias("file_name"),
            F.col(dataset.dated_by).alias("day"),
        )
        for dataset in DATASETS
    ]
    return (
        union_by_name([line_counts, rejected_files, *loaded_dfs])
        .groupBy(*_FILE)
        .agg(
            *sum_columns("data_lines", "bad_lines"),
            (total("bad_lines") == 0).alias("accepted"),
            F.count("day").alias("rows_loaded"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def load_valid_lines(
    lines: DataFrame, warehouse: Warehouse, loaded_on: date
) -> DataFrame:
    """Load the latest valid line per id, quarantine invalid lines, and summarize by channel.

    Only possible duplicates are sorted by id; other lines go directly to their date partitions.
    """
    readable_lines, invalid_lines = _validate_files(lines, DATASETS)
    # Assume exactly one header per file, regardless of how its lines are numbered.
    input_count, splits = run_concurrently(
        warehouse.spark,
        lambda: lines.groupBy(*_FILE).count().agg(total(F.col("count") - 1)).first()[0],
        lambda: split_possible_duplicate_lines(readable_lines),
    )

    def load_dataset(dataset: Dataset) -> int:
        unique_rows, possible_duplicates = (
            filter_valid_lines(validate_lines(split, dataset)) for split in splits
        )
        latest_rows = one_line_per_id(possible_duplicates, dataset, newest=True)
        written_count, superseded_count = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                dataset.table,
                _with_load_date(union_by_name([unique_rows, latest_rows]), loaded_on),
            ),
            lambda: latest_rows.agg(total(F.col("versions") - 1)).first()[0],
        )
        log.info(
            "%s: %d lines loaded, %d superseded",
            dataset.name,
            written_count,
            superseded_count,
        )
        return written_count + superseded_count

    with scale_partitions_for_rows(warehouse.spark, input_count):
        processed_counts = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(QUARANTINE, invalid_lines)
            - invalid_lines.filter("line_no = 1").count(),
            *[partial(load_dataset, dataset) for dataset in DATASETS],
        )
    if sum(processed_counts) != input_count:
        raise ReconciliationError(
            f"{input_count} lines were read, but {sum(processed_counts)} loaded, superseded or quarantined"
        )
    return _summarize_channels(warehouse)


def _summarize_channels(warehouse: Warehouse) -> DataFrame:
    measures = [
        campaign_measures(warehouse.read(CAMPAIGNS), "channel"),
        session_measures(warehouse.read(SESSIONS), "channel"),
        order_measures(warehouse.read(ORDERS), "channel"),
    ]
    return union_and_sum(measures, ["channel"]).select(
        "channel", "campaigns", *sales_metrics(), to_dollars("spend"), roas()
    )
