"""End-to-end tests for the CLI commands, run in typical workflow order."""

import pytest

from clickledger.catalog import QUERIES
from clickledger.cli import main
from clickledger.plans.rollups import CAMPAIGN_TOTALS, CHANNEL_REPORT
from clickledger.sources.csv_files import read_csv
from clickledger.sources.exports import DATASETS, ORDER_EXPORT, SESSION_EXPORT
from clickledger.sources.tables import ORDERS, QUARANTINE, SESSIONS, VISIT_FEED
from clickledger.sources.versions import VersionedDirectory
from clickledger.sources.warehouse import Warehouse
from tests.shop import (
    make_basket,
    make_campaign,
    csv_line,
    day,
    export_lines,
    write_landing_file,
    make_timestamp,
    make_campaign_request,
    session,
    values,
    make_visit,
)


def run(*args):
    main([str(arg) for arg in args])


def test_list_prints_all_queries(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_end_to_end_from_raw_visits_to_dashboard(spark, shop, warehouse, tmp_path):
    history = shop(
        campaigns=[make_campaign(1)],
        visit_feed=[make_visit(1, basket=make_basket()), make_visit(2)],
    )
    feeds = shop(
        campaign_feed=[make_campaign_request(1, run=1)],
        visit_feed=[make_visit(3, on=1, basket=make_basket())],
    )
    export_dir = tmp_path / "export"
    landing = Warehouse(spark, str(tmp_path / "landing"))
    write_landing_file(
        landing, VISIT_FEED, [make_visit(4, on=2, basket=make_basket("api_access"))]
    )

    run("history", history.root, export_dir)
    run("load", export_dir, warehouse.root, "--run-date", day(0))
    run(
        "append",
        export_dir,
        warehouse.root,
        "sessions",
        "--keep-repeats",
        "--run-date",
        day(0),
    )
    run("compact", warehouse.root)
    run("merge", export_dir, warehouse.root)
    run("refresh", warehouse.root, warehouse.root)
    run("daily", feeds.root, warehouse.root, "--run-date", day(1))
    run("refresh", warehouse.root, warehouse.root, "--run-date", day(1))
    run("stream", "visits", landing.root, warehouse.root)
    run("repair", warehouse.root)
    # Only one check should fail: the feeds contain a product missing from the default catalogue.
    with pytest.raises(SystemExit, match="failed checks: domain_violations$"):
        run("check", warehouse.root)
    run("totals", warehouse.root, tmp_path / "totals", "2024-03")
    run("dashboard", warehouse.root, tmp_path / "dashboard")
    run("query", "cvr_gap", warehouse.root, "--save", tmp_path / "gap")
    run("export", warehouse.root, export_dir)

    assert values(warehouse.read(SESSIONS), "session_no") == [1, 2, 3, 4]
    for orders_df in (
        warehouse.read(ORDERS),
        read_csv(spark, ORDER_EXPORT, str(export_dir)),
    ):
        assert values(orders_df, "revenue_usd") == [22.05, 22.05, 26.1]
    report_df = warehouse.read(CHANNEL_REPORT)
    totals = VersionedDirectory(spark, str(tmp_path / "totals"))
    assert values(report_df, "report_date", "sessions") == [(day(0), 2), (day(1), 1)]
    assert values(totals.read(CAMPAIGN_TOTALS), "orders") == [1, 1]
    assert VersionedDirectory(spark, str(tmp_path / "dashboard")).latest() == 1
    assert values(
        spark.read.parquet(str(tmp_path / "gap")), "sessions", "conversions"
    ) == [(4, 3)]


def write_export(folder, *session_headers):
    """Write one 100-session file per header, plus header-only files for the other datasets.

    The session files have the same name and are in separate partition folders.
    """
    for dataset in set(DATASETS) - {SESSION_EXPORT}:
        (folder / f"{dataset.name}.csv").write_text(",".join(dataset.header))
    for partition, header in enumerate(session_headers):
        path = folder / f"sessions.csv/day={partition} + 1%/part-0.csv"
        path.parent.mkdir(parents=True)
        records = [csv_line(session(100 * partition + n)) for n in range(100)]
        path.write_text("\n".join([header, *records]))


@pytest.mark.parametrize(
    "mode", [[], ["--skip", "files"], ["--skip", "lines"]], ids=str
)
def test_load_reads_same_named_files_from_different_partitions(
    warehouse, tmp_path, mode
):
    write_export(tmp_path, *[",".join(SESSION_EXPORT.header)] * 2)
    run("load", tmp_path, warehouse.root, *mode)
    assert values(warehouse.read(SESSIONS), "session_no", "source_file") == [
        (n, f"sessions.csv/day={n // 100} + 1%/part-0.csv") for n in range(200)
    ]


def test_load_rejects_file_with_swapped_columns(warehouse, tmp_path):
    header = ",".join(SESSION_EXPORT.header)
    write_export(tmp_path, header, header.replace("device,country", "country,device"))
    with pytest.raises(SystemExit, match="line 1: bad_header"):
        run("load", tmp_path, warehouse.root)
    run("load", tmp_path, warehouse.root, "--skip", "lines")
    assert values(warehouse.read(SESSIONS), "session_no") == list(range(100))
    assert values(warehouse.read(QUARANTINE), "reason") == ["bad_header"] * 101


def test_imported_tables_accept_incremental_loads_but_not_reimport(shop, warehouse):
    source = shop(web_sessions=[session(7)], visit_feed=[make_visit(1)])
    run("import", source.root, warehouse.root)
    run("daily", source.root, warehouse.root, "--run-date", day(0))
    with pytest.raises(SystemExit, match="holds tables already"):
        run("import", source.root, warehouse.root)
    assert values(warehouse.read(SESSIONS), "session_no") == [7, 8]


def test_check_fails_on_violations_unless_allowed_or_before_since_date(shop):
    late_invalid_session = session(2, on=0, loaded_on=day(5), converted=True)
    recent_sessions = [
        session(1, on=5, device="watch"),
        session(3, on=5),
        session(3, on=5),
    ]
    source = shop(web_sessions=[late_invalid_session, *recent_sessions])
    with pytest.raises(SystemExit, match="failed checks: duplicate_keys$"):
        run("check", source.root, "--since", day(5), "--allow", "domain_violations")


def test_sql_exposes_tables_and_views_under_exported_names(spark, shop, tmp_path):
    statement = "select timestamp, cvr from sessions join channel_daily using (channel)"
    run(
        "sql",
        shop(web_sessions=[session(1)]).root,
        statement,
        "--save",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [
        (make_timestamp(0), 0.0)
    ]


def test_missing_input_exits_with_error_message(shop, warehouse):
    with pytest.raises(SystemExit, match="PATH_NOT_FOUND"):
        run("query", "channel_daily", warehouse.root)
    sessions_only = shop(export_lines=export_lines({"sessions-1.csv": []}))
    with pytest.raises(SystemExit, match="no file for: campaigns, orders"):
        run("load", sessions_only.root, warehouse.root, "--skip", "lines")
