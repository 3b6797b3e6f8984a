"""Table compaction and repair after frequent appends, retried loads or interrupted runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.ids import ORDER_IDS, SESSION_IDS
from clickledger.operators.calendar import collect_distinct_dates
from clickledger.operators.joins import split_possible_duplicates, without_keys
from clickledger.operators.numbering import assign_ids, get_high_water_mark
from clickledger.operators.ordering import first_per_key
from clickledger.operators.totals import session_counts, union_by_name
from clickledger.scratch import materialize
from clickledger.session import scale_partitions_for_rows
from clickledger.sources.tables import PENDING_ORDERS, SESSIONS, Table
from clickledger.sources.warehouse import Warehouse

# A partition is fragmented if it has multiple files whose average size is below this threshold.
SMALL_FILE_BYTES = 8 * 1024 * 1024


def summarize_file_layout(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the row count, file count and ``fragmented`` flag for each date partition."""
    files = warehouse.read(table).select(
        F.col(table.day).alias("day"), "_metadata.file_path", "_metadata.file_size"
    )
    return (
        files.groupBy(*files.columns)
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("files"),
            ((F.count("*") > 1) & (F.avg("file_size") < SMALL_FILE_BYTES)).alias(
                "fragmented"
            ),
        )
    )


def find_fragmented_partitions(warehouse: Warehouse, table: Table) -> list[date]:
    """Return the dates of the partitions that would benefit from compaction."""
    return collect_distinct_dates(
        summarize_file_layout(warehouse, table).filter("fragmented"), "day"
    )


def compact(
    warehouse: Warehouse,
    table: Table,
    days: Sequence[date] | None = None,
    into: Warehouse | None = None,
) -> int:
    """Deduplicate and compact partitions into clustered files, returning the output row count.

    The partitions for ``days`` (default: all) are overwritten in place, or written to ``into`` if
    given. Only candidate duplicates are sorted, and the number of tasks scales with the row count
    to keep task size bounded.
    """
    existing = _read_partitions(warehouse, table, days)
    # Ignore lineage columns when comparing rows, and keep the row from the first source line.
    lineage_columns = ["source_file", "source_line"]
    dedup_keys = [name for name in existing.columns if name not in lineage_columns]
    with scale_partitions_for_rows(warehouse.spark, existing.count()):
        unique_rows, candidates = split_possible_duplicates(existing, dedup_keys)
        deduplicated = union_by_name(
            [unique_rows, first_per_key(candidates, dedup_keys, lineage_columns)]
        )
        return (into or warehouse).replace_days(table, deduplicated)


def compact_sessions(
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    into: Warehouse | None = None,
) -> DataFrame:
    """Run :func:`compact` on the sessions and report per-partition counts before and after."""
    existing = _read_partitions(warehouse, SESSIONS, days)
    counts_before = materialize(
        existing.groupBy("session_date").agg(F.count("*").alias("rows_before"))
    )
    compact(warehouse, SESSIONS, days, into)
    counts_after = (
        session_counts(
            _read_partitions(into or warehouse, SESSIONS, days),
            "session_date",
            "loaded_on",
        )
        .groupBy("session_date")
        .agg(
            F.sum("sessions").alias("rows_after"),
            F.sum("conversions").alias("conversions_after"),
            F.count("*").alias("runs"),
        )
    )
    return counts_before.join(counts_after, "session_date").select(
        "session_date",
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("copies_removed"),
        "conversions_after",
        "runs",
    )


def _read_partitions(
    warehouse: Warehouse, table: Table, days: Sequence[date] | None
) -> DataFrame:
    return (
        warehouse.read_or_empty(table)
        if days is None
        else warehouse.read_days(table, days)
    )


def create_pending_orders(
    warehouse: Warehouse, sessions: DataFrame, orders: DataFrame
) -> int:
    """Reserve the next order ids for conversions that have no completed or pending order.

    Ids are assigned in session number order. If an interrupted run saved the basket, the next run
    completes the order under the reserved id. Returns the number of pending orders created.
    """
    existing_orders = union_by_name([orders, warehouse.read_or_empty(PENDING_ORDERS)])
    conversions = first_per_key(sessions.filter("converted"), ["session_id"])
    missing_orders = without_keys(conversions, existing_orders, ["session_id"]).select(
        "session_id",
        "channel",
        "campaign_id",
        "discount_pct",
        F.col("session_date").alias("order_date"),
        F.col("loaded_on").alias("run_date"),
        SESSION_IDS.number().alias("session_no"),
    )
    sort_keys = [F.asc_nulls_last("session_no"), "session_id"]
    pending_orders = assign_ids(
        missing_orders,
        ORDER_IDS,
        sort_keys,
        get_high_water_mark(existing_orders, ORDER_IDS),
    )
    return warehouse.append(PENDING_ORDERS, pending_orders)
