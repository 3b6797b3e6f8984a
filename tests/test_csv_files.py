"""Tests for writing CSV files to disk, reading them back and splitting them into records.

The malformed files are synthetic.
"""

import csv
import itertools
import random
from pathlib import Path

import pytest

from clickledger.plans.history import build_history
from clickledger.quality.keys import conversion_order_gaps
from clickledger.quality.values import order_reconcile
from clickledger.session import overriding
from clickledger.sources.csv_files import read_csv, read_export, write_csv
from clickledger.sources.exports import (
    CAMPAIGN_EXPORT,
    DATASETS,
    validate_lines,
    filter_valid_lines,
)
from clickledger.sources.tables import CAMPAIGNS, REJECTED_VISITS, UNPRICED_CONVERSIONS
from tests.shop import make_basket, make_campaign, csv_line, values, make_visit

HEADER = ",".join(make_campaign(1))


def make_edge_case_names():
    """Generate names from characters that CSV writers and readers often mishandle."""
    rng = random.Random(1)
    fragments = [*'",\\\n\r \t#a\0é🎈\u2028\ufeff', "\r\n", '""', "null"]
    random_names = [
        "".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(300)
    ]
    return [*fragments, *random_names, 'long "name", ' * 20_000]


def test_text_and_amounts_round_trip_through_both_readers(spark, shop, tmp_path):
    rows = [
        make_campaign(
            n, campaign_name=name, budget_usd=[None, 0.01, 123456789012.34, -5.0][n % 4]
        )
        for n, name in enumerate(make_edge_case_names())
    ]
    write_csv(
        shop(campaigns=rows).read(CAMPAIGNS).repartition(3),
        CAMPAIGN_EXPORT,
        str(tmp_path),
    )
    parsed_df = read_csv(spark, CAMPAIGN_EXPORT, str(tmp_path))
    valid_df = filter_valid_lines(
        validate_lines(read_export(spark, str(tmp_path)), CAMPAIGN_EXPORT)
    )
    for result_df in (parsed_df, valid_df):
        assert values(result_df, *rows[0]) == [tuple(row.values()) for row in rows]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_stay_intact_across_input_splits(spark, tmp_path, line_end):
    names = ["plain", 'one "\n" two', "\n" * 400, "a,\r\nb"] * 10
    records = [
        HEADER,
        *[
            csv_line(make_campaign(n, campaign_name=name))
            for n, name in enumerate(names)
        ],
    ]
    (tmp_path / "campaigns.csv").write_text(
        line_end.join(records) + line_end, newline=""
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        actual = values(read_export(spark, str(tmp_path)), "line_no", "line_text")
    start_lines = itertools.accumulate(
        (record.count("\n") + 1 for record in records), initial=1
    )
    assert actual == list(zip(start_lines, records))


def test_unclosed_quote_invalidates_only_its_own_line(spark, tmp_path):
    records = [
        HEADER,
        'CMP0001,email,"cut off',
        csv_line(make_campaign(2)),
        csv_line(make_campaign(3)),
    ]
    (tmp_path / "campaigns.csv").write_text("\n".join(records))
    validated_df = validate_lines(read_export(spark, str(tmp_path)), CAMPAIGN_EXPORT)
    assert values(validated_df, "line_no", "reason") == [
        (2, "field_count"),
        (3, None),
        (4, None),
    ]


def test_unclosed_quotes_and_text_after_quote_invalidate_only_their_own_lines(
    spark, tmp_path
):
    records = [csv_line(make_campaign(n)) for n in range(1000)]
    for index, name in ((1, '"cut off'), (500, '"closed" late'), (998, '"cut off')):
        records[index] = csv_line(make_campaign(index), campaign_name=name)
    (tmp_path / "campaigns.csv").write_text("\n".join([HEADER, *records]))
    validated_df = validate_lines(read_export(spark, str(tmp_path)), CAMPAIGN_EXPORT)
    reasons = dict(values(validated_df, "line_no", "reason"))
    assert reasons == dict.fromkeys(range(2, 1002)) | dict.fromkeys(
        (3, 502, 1000), "bad_quoting"
    )


def test_read_csv_raises_on_malformed_value(spark, tmp_path):
    (tmp_path / "campaigns.csv").write_text(
        f"{HEADER}\n{csv_line(make_campaign(1), cpc_usd='cheap')}\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, CAMPAIGN_EXPORT, str(tmp_path)).collect()


def test_read_csv_raises_on_swapped_columns(spark, tmp_path):
    swapped_header = HEADER.replace("budget_usd,cpc_usd", "cpc_usd,budget_usd")
    (tmp_path / "campaigns.csv").write_text(
        f"{swapped_header}\n{csv_line(make_campaign(1))}\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, CAMPAIGN_EXPORT, str(tmp_path)).collect()


def test_read_export_raises_on_empty_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path))


def test_build_history_overwrites_previous_export_with_consistent_data(
    spark, shop, awkward, warehouse
):
    visits = [
        make_visit(n, on=n % 3, basket=make_basket(quantity=n % 4)) for n in range(1, 9)
    ]
    source = shop(
        campaigns=[make_campaign(1)],
        visit_feed=[*visits, make_visit(9), make_visit(10, channel=None)],
    )
    for folder in (awkward.root, source.root):
        build_history(spark, folder, warehouse.root)

    campaigns_df, sessions_df, orders_df = (
        read_csv(spark, dataset, warehouse.root) for dataset in DATASETS
    )
    assert values(sessions_df, "session_id") == [f"S{n:07}" for n in range(1, 10)]
    assert values(orders_df, "order_id") == [f"ORD{n:07}" for n in range(1, 7)]
    assert order_reconcile(orders_df, sessions_df).isEmpty()
    assert set(values(orders_df, "campaign_id")) == set(
        values(campaigns_df, "campaign_id")
    )
    assert values(conversion_order_gaps(sessions_df, orders_df), "session_id") == [
        "S0000004",
        "S0000008",
    ]
    assert values(warehouse.read(UNPRICED_CONVERSIONS), "visit_id") == [4, 8]
    assert values(warehouse.read(REJECTED_VISITS), "visit_id") == [10]
    with next(Path(warehouse.root, "sessions.csv").glob("part-*")).open() as file:
        assert next(csv.reader(file))[:3] == ["session_id", "timestamp", "channel"]
