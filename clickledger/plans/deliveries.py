"""Incremental loads of an export into existing tables: append, idempotent append, or upsert."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.calendar import collect_distinct_dates
from clickledger.operators.joins import (
    split_possible_matches,
    split_possible_duplicates,
    prefilter_by_keys,
    without_keys,
)
from clickledger.operators.ordering import first_per_key
from clickledger.operators.totals import union_by_name
from clickledger.plans.loading import validate_export
from clickledger.scratch import materialize
from clickledger.session import scale_partitions_for_rows
from clickledger.sources.exports import SESSION_EXPORT, Dataset, one_line_per_id
from clickledger.sources.tables import QUARANTINE, SESSIONS
from clickledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine(warehouse: Warehouse, invalid_lines: DataFrame) -> int:
    """Append invalid lines to the quarantine table, skipping those already quarantined."""
    dedup_keys = ["file_name", "dataset", "line_no", "line_text"]
    return warehouse.append_unseen(QUARANTINE, invalid_lines, dedup_keys)


def _validate_and_quarantine(
    warehouse: Warehouse, lines: DataFrame, dataset: Dataset, day: date
) -> DataFrame:
    """Quarantine the dataset's invalid lines and return the valid rows with load date ``day``."""
    valid_by_dataset, invalid_lines = validate_export(lines, [dataset])
    log.info(
        "%s: %d lines set aside", dataset.name, quarantine(warehouse, invalid_lines)
    )
    return materialize(
        dataset.table.with_day(valid_by_dataset[dataset]).withColumn(
            "loaded_on", F.lit(day)
        )
    )


def append_all(
    warehouse: Warehouse, lines: DataFrame, dataset: Dataset, loaded_on: date
) -> DataFrame:
    """Append a dataset's valid lines without deduplicating, and return the appended rows."""
    valid_rows = _validate_and_quarantine(warehouse, lines, dataset, loaded_on)
    log.info(
        "%s: %d rows appended",
        dataset.name,
        warehouse.append(dataset.table, valid_rows),
    )
    return valid_rows


def append_new(
    warehouse: Warehouse, lines: DataFrame, dataset: Dataset, loaded_on: date
) -> DataFrame:
    """Append and return the first valid row for each id that is not already in any partition."""
    valid_rows = _validate_and_quarantine(warehouse, lines, dataset, loaded_on)
    existing = prefilter_by_keys(
        warehouse.read_or_empty(dataset.table), valid_rows, [dataset.key]
    )
    new_rows = materialize(
        without_keys(
            one_line_per_id(valid_rows, dataset, newest=False), existing, [dataset.key]
        )
    )
    log.info(
        "%s: %d rows appended", dataset.name, warehouse.append(dataset.table, new_rows)
    )
    return new_rows


def merge_sessions(
    warehouse: Warehouse,
    lines: DataFrame,
    loaded_on: date,
    into: Warehouse | None = None,
) -> DataFrame:
    """Upsert the export's sessions, using the last valid line for each id.

    An in-place merge rewrites only the date partitions that gain or lose a row. With ``into``, the
    full merged table is written there instead. Returns the changed rows with their ``change_type``.
    """
    existing = warehouse.read_or_empty(SESSIONS)
    changes = _detect_changes(
        existing,
        _validate_and_quarantine(into or warehouse, lines, SESSION_EXPORT, loaded_on),
    )

    def apply_changes(sessions: DataFrame) -> DataFrame:
        """Upsert the changes, shuffling by id only the rows that may be updated or duplicated."""
        unique_rows, possible_duplicates = split_possible_duplicates(
            sessions, ["session_id"]
        )
        unmatched, possible_matches = split_possible_matches(
            unique_rows, changes, ["session_id"]
        )
        unchanged = without_keys(
            union_by_name(
                [possible_matches, _get_latest_sessions(possible_duplicates)]
            ),
            changes,
            ["session_id"],
        )
        return union_by_name([unmatched, unchanged, changes])

    if into:
        with scale_partitions_for_rows(into.spark, existing.count()):
            into.replace(SESSIONS, apply_changes(existing))
        return changes

    upsert_dates = set(collect_distinct_dates(changes, "session_date"))
    delete_only_dates = (
        set(collect_distinct_dates(changes, "stored_date")) - upsert_dates
    )
    remaining_rows = apply_changes(
        warehouse.read_days(SESSIONS, sorted(delete_only_dates))
    )
    dates_to_truncate = delete_only_dates - set(
        collect_distinct_dates(remaining_rows, "session_date")
    )
    # Truncate partitions first: a retry restores a missing row, but would not detect a stale one.
    for day in dates_to_truncate:
        warehouse.empty_day(SESSIONS, day)
    affected_partitions = warehouse.read_days(
        SESSIONS, sorted(upsert_dates | delete_only_dates)
    )
    with scale_partitions_for_rows(warehouse.spark, affected_partitions.count()):
        warehouse.replace_days(SESSIONS, apply_changes(affected_partitions))
    return changes


def _get_latest_sessions(sessions: DataFrame) -> DataFrame:
    """Return the most recently loaded row per session, in case a load stored several versions."""
    newest_first = [
        F.desc(name) for name in ("loaded_on", "source_file", "source_line")
    ]
    return first_per_key(sessions, ["session_id"], newest_first)


def _detect_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each id's latest incoming row if new or changed, keeping its stored visit id and basket."""
    record = F.struct(*SESSION_EXPORT.schema.names)
    _, possible_matches = split_possible_matches(
        prefilter_by_keys(existing, incoming, ["session_id"]), incoming, ["session_id"]
    )
    latest_existing = _get_latest_sessions(possible_matches).select(
        "session_id",
        "visit_id",
        "basket",
        record.alias("stored_record"),
        F.col("session_date").alias("stored_date"),
    )
    change_type = F.when(F.isnull("stored_record"), "inserted").otherwise("updated")
    changes = (
        one_line_per_id(incoming, SESSION_EXPORT, newest=True)
        .join(latest_existing, "session_id", "left")
        .filter(~record.eqNullSafe(F.col("stored_record")))
        .withColumn("change_type", change_type)
        .drop("stored_record")
    )
    with scale_partitions_for_rows(incoming.sparkSession, incoming.count()):
        return materialize(changes)
