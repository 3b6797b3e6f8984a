"""Tests for loading, appending and merging exports, and for the resulting file layout.

The malformed lines are synthetic test data.
"""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickledger.errors import BadLinesError, LayoutError, ReconciliationError
from clickledger.plans import deliveries, loading
from clickledger.plans.queries import clustered_write
from clickledger.plans.upkeep import (
    compact,
    compact_sessions,
    summarize_file_layout,
    find_fragmented_partitions,
)
from clickledger.session import overriding
from clickledger.sources.exports import SESSION_EXPORT
from clickledger.sources.tables import (
    CAMPAIGNS,
    EXPORT_LINES,
    ORDERS,
    PRODUCTS,
    QUARANTINE,
    SESSIONS,
)
from tests.faults import stopping_at
from tests.shop import (
    make_campaign,
    csv_line,
    list_data_files,
    day,
    export_lines,
    make_order,
    session,
    values,
)


@pytest.fixture
def export(shop):
    """Return a factory that builds a DataFrame of export lines with one file per dataset."""

    def make_export(**datasets):
        files = {
            f"{name}-1.csv": [
                row if isinstance(row, str) else csv_line(row) for row in rows
            ]
            for name, rows in datasets.items()
        }
        return shop(export_lines=export_lines(files)).read(EXPORT_LINES)

    return make_export


def test_load_overwrites_existing_data(export, warehouse):
    first = export(
        campaigns=[make_campaign(1)], sessions=[session(1, on=0)], orders=["bad line"]
    )
    second = export(
        campaigns=[], sessions=[session(2, on=1)] * 2, orders=[make_order(2)]
    )
    for lines in (first, second):
        loading.load_valid_files(lines, warehouse, day(9))
    assert (
        values(warehouse.read(SESSIONS), "session_no", "loaded_on") == [(2, day(9))] * 2
    )
    assert warehouse.read(CAMPAIGNS).count() == warehouse.read(QUARANTINE).count() == 0


def test_source_product_catalog_replaces_the_default_and_is_retained(shop, warehouse):
    for source in (None, shop(), None):
        loading.write_reference_tables(warehouse, source)
    assert values(warehouse.read(PRODUCTS), "product") == ["clinic", "course", "relay"]


def test_missing_dataset_fails_before_any_write(export, warehouse):
    with pytest.raises(FileNotFoundError, match="orders"):
        loading.load_valid_files(
            export(campaigns=[make_campaign(1)], sessions=[]), warehouse, day(0)
        )
    assert not Path(warehouse.root).exists()


def test_strict_load_with_an_invalid_line_leaves_tables_unchanged(export, warehouse):
    valid_export = export(campaigns=[], sessions=[session(1)], orders=[])
    invalid_export = export(campaigns=[], sessions=[session(2), "bad line"], orders=[])
    loading.load_valid_files(valid_export, warehouse, day(0), strict=True)
    with pytest.raises(BadLinesError, match="sessions-1.csv, line 3: field_count"):
        loading.load_valid_files(invalid_export, warehouse, day(1), strict=True)
    assert values(warehouse.read(SESSIONS), "session_no") == [1]


def test_writes_to_tables_with_an_incompatible_layout_are_rejected(shop, warehouse):
    single_file_warehouse = shop(
        campaigns=[make_campaign(1)], web_sessions=[session(1)]
    )
    sessions = single_file_warehouse.read(SESSIONS)
    sessions.write.parquet(warehouse.path(SESSIONS))
    for write in (
        single_file_warehouse.append,
        warehouse.append,
        warehouse.replace_days,
    ):
        with pytest.raises(LayoutError):
            write(SESSIONS, sessions)
    with pytest.raises(LayoutError):
        warehouse.empty_day(SESSIONS, day(0))
    with pytest.raises(LayoutError):
        single_file_warehouse.append(CAMPAIGNS, single_file_warehouse.read(CAMPAIGNS))
    assert warehouse.read(SESSIONS).count() == 1


def test_lines_from_an_unknown_dataset_fail_reconciliation(export, warehouse):
    lines = export(campaigns=[], sessions=[session(1)], orders=[])
    unmatched_lines = lines.withColumn("dataset", F.lit("refunds"))
    with pytest.raises(ReconciliationError):
        loading.load_valid_lines(lines.union(unmatched_lines), warehouse, day(0))


@pytest.mark.parametrize("table", [SESSIONS, ORDERS], ids=lambda table: table.name)
def test_writes_one_sorted_file_per_partition(awkward, warehouse, table):
    df = awkward.read(table)
    assert warehouse.replace(table, df.repartition(5)) == df.count()
    files = sorted(list_data_files(warehouse, table))
    days = sorted(set(values(df, table.day)))
    assert [file.split("/")[0] for file in files] == [
        f"{table.day}={day}" for day in days
    ]
    for file in files:
        arrow_table = pq.ParquetFile(f"{warehouse.path(table)}/{file}").read(
            table.cluster_by
        )
        keys = [tuple(row.values()) for row in arrow_table.to_pylist()]
        assert keys == sorted(keys)


def test_skewed_partition_is_split_across_tasks_even_with_identical_rows(
    spark, shop, warehouse
):
    df = shop(web_sessions=[session(1)] * 20_000).read(SESSIONS).repartition(4)
    with overriding(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        assert warehouse.replace(SESSIONS, df.checkpoint()) == 20_000
    assert len(list_data_files(warehouse, SESSIONS)) == 4


def test_null_in_a_required_column_fails_the_write(awkward, warehouse):
    with pytest.raises(Exception, match="web_sessions.channel is required"):
        warehouse.append(SESSIONS, awkward.read(SESSIONS).replace("direct", None))


def test_failed_overwrite_leaves_the_table_unchanged(shop, awkward, warehouse):
    warehouse.replace(SESSIONS, shop(web_sessions=[session(1)]).read(SESSIONS))
    with pytest.raises(Exception, match="channel is required"):
        warehouse.replace(SESSIONS, awkward.read(SESSIONS).replace("direct", None))
    assert values(warehouse.read(SESSIONS), "session_no") == [1]
    assert warehouse.runs(SESSIONS).highest == 1


def test_reading_a_missing_table_fails(warehouse):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.read(SESSIONS)


def test_append_is_idempotent_for_table_and_quarantine(export, warehouse):
    lines = export(sessions=[session(1), session(1, on=4), "bad line", "bad line"])
    appended = [
        deliveries.append_new(warehouse, lines, SESSION_EXPORT, day(9))
        for _ in range(2)
    ]
    assert [df.count() for df in appended] == [1, 0]
    assert values(warehouse.read(SESSIONS), "session_date") == [day(0)]
    assert values(warehouse.read(QUARANTINE), "line_no") == [4, 5]


def test_in_place_merge_moves_rows_and_skips_unaffected_partitions(
    shop, export, warehouse
):
    existing = [session(1, on=0), session(2, on=1), session(3, on=1), session(4, on=2)]
    warehouse.replace(SESSIONS, shop(web_sessions=existing).read(SESSIONS))
    unaffected_files = {
        file for file in list_data_files(warehouse, SESSIONS) if str(day(2)) in file
    }
    lines = export(
        sessions=[session(1, on=5), session(2, on=5), existing[3], session(9, on=5)]
    )

    changes = deliveries.merge_sessions(warehouse, lines, day(9))
    assert values(changes, "change_type") == ["inserted", "updated", "updated"]
    expected = {1: day(5), 2: day(5), 3: day(1), 4: day(2), 9: day(5)}
    assert values(warehouse.read(SESSIONS), "session_no", "session_date") == list(
        expected.items()
    )
    files_after_merge = list_data_files(warehouse, SESSIONS)
    assert unaffected_files < files_after_merge

    assert deliveries.merge_sessions(warehouse, lines, day(10)).isEmpty()
    assert list_data_files(warehouse, SESSIONS) == files_after_merge


def test_in_place_compaction_can_be_limited_to_selected_partitions(shop, warehouse):
    df = shop(web_sessions=[session(1, on=0), session(2, on=0), session(3, on=1)]).read(
        SESSIONS
    )
    for _ in range(2):
        warehouse.append(SESSIONS, df)
    assert values(
        compact_sessions(warehouse, [day(0)]), "rows_before", "rows_after"
    ) == [(4, 2)]
    assert len(list_data_files(warehouse, SESSIONS)) == 3
    duplicates_removed = values(
        compact_sessions(warehouse), "session_date", "copies_removed"
    )
    assert duplicates_removed == [(day(0), 0), (day(1), 1)]


def test_only_partitions_with_multiple_small_files_are_fragmented(shop, warehouse):
    df = shop(web_orders=[make_order(1, on=0), make_order(2, on=1)]).read(ORDERS)
    warehouse.append(ORDERS, df)
    warehouse.append(ORDERS, df.filter(df.order_date == day(1)))
    assert find_fragmented_partitions(warehouse, ORDERS) == [day(1)]
    assert compact(warehouse, ORDERS, [day(1)]) == 1
    layout = values(
        summarize_file_layout(warehouse, ORDERS),
        "day",
        "row_count",
        "files",
        "fragmented",
    )
    assert layout == [(day(0), 1, 1, False), (day(1), 1, 1, False)]


def test_clustered_write_preserves_all_orders_in_one_file_per_partition(spark, awkward):
    orders_per_day = Counter(values(awkward.read(ORDERS), "order_date"))
    actual = values(clustered_write(spark, awkward.root), "day", "row_count", "files")
    assert actual == [(day, count, 1) for day, count in orders_per_day.items()]


def test_read_days_lists_only_requested_partitions(shop, warehouse):
    source = shop(web_sessions=[session(n, on=n) for n in range(3)])
    warehouse.replace(SESSIONS, source.read(SESSIONS))
    for store in (source, warehouse):
        pruned_df = store.read_days(SESSIONS, [day(1), day(7)])
        assert values(pruned_df, "session_date") == [day(1)]
        assert len(pruned_df.inputFiles()) == 1
        assert store.read_days(SESSIONS, [day(7)]).isEmpty()


def test_retry_completes_an_interrupted_merge(shop, export, warehouse):
    warehouse.replace(SESSIONS, shop(web_sessions=[session(1, on=0)]).read(SESSIONS))
    lines = export(sessions=[session(1, on=5)])
    with stopping_at(SESSIONS.name, "replace_days"):
        deliveries.merge_sessions(warehouse, lines, day(9))
    deliveries.merge_sessions(warehouse, lines, day(9))
    assert values(warehouse.read(SESSIONS), "session_no", "session_date") == [
        (1, day(5))
    ]
