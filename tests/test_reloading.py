"""Test raw CSV reloads against a sequential reference parser, using synthetic malformed data."""

import random
import re

import pytest

from clickledger.cli import main
from clickledger.errors import LayoutError
from clickledger.plans.queries import reload_export_files
from clickledger.session import overriding
from clickledger.sources.csv_files import read_listed_files, unpack_files
from clickledger.sources.exports import DATASETS, SESSION_EXPORT, validate_lines
from clickledger.sources.tables import EXPORT_FILES, QUARANTINE
from tests.shop import make_campaign, csv_line, day, make_order, session, values
from tests.test_export_lines import validate_line

FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n]*)'


def make_export_file(file_id, day_offset, dataset_name, *lines, header=None):
    (dataset,) = (dataset for dataset in DATASETS if dataset.name == dataset_name)
    content = "\n".join(
        [",".join(dataset.header) if header is None else header, *lines]
    )
    metadata = {
        "delivered_on": day(day_offset),
        "dataset": dataset_name,
        "file_path": f"{file_id}/part.csv",
    }
    return {"file_id": file_id, "content": content} | metadata


def validate_lines_sequentially(lines):
    """Yield (starting line number, is valid) for each record, counting the header as line 1."""

    def is_valid(text):
        well_quoted = re.fullmatch(f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*", text)
        return well_quoted and validate_line(text, SESSION_EXPORT.schema)[0] is None

    start = 0
    while start < len(lines):
        ends = range(start + 1, len(lines) + 1)
        end = next((end for end in ends if is_valid("\n".join(lines[start:end]))), None)
        yield start + 2, end is not None
        start = end or start + 1


def test_record_boundaries_match_sequential_parser(spark, shop, tmp_path):
    valid_line = csv_line(session(1))
    opening = valid_line.removesuffix("mobile,KE") + '"a'
    closing = 'b",KE'
    variants = [
        valid_line,
        opening,
        closing,
        opening + '","c',
        '"',
        'x","y',
        'a ""b""',
        "",
    ]
    # Both lines close a quoted first field; the second also opens a quoted last field.
    variants += ['1"' + valid_line[8:], '1"' + valid_line[8:-2] + '"']
    contents = [random.Random(n).choices(variants, k=60) for n in range(40)]
    source = shop(
        export_files=[
            make_export_file(n, 0, "sessions", *c, "") for n, c in enumerate(contents)
        ]
    )
    unpack_files(source.read(EXPORT_FILES), str(tmp_path))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        lines = read_listed_files(str(tmp_path), source.read(EXPORT_FILES))
    validated_df = validate_lines(lines, SESSION_EXPORT)
    assert values(
        validated_df, "file_name", "line_no", validated_df.reason.isNull()
    ) == sorted(
        (f"{n}/part.csv", *record)
        for n, c in enumerate(contents)
        for record in validate_lines_sequentially(c)
    )


def test_reload_overwrites_tables_only_for_complete_and_valid_datasets(spark, shop):
    campaign_line = csv_line(make_campaign(1, campaign_name="é\n🎈"))
    files = [
        make_export_file(1, 0, "campaigns", campaign_line, campaign_line),
        make_export_file(2, 0, "sessions", csv_line(session(1)), "bad", ""),
        make_export_file(3, 0, "orders", csv_line(make_order(1))),
        make_export_file(4, 7, "campaigns", header=""),
        make_export_file(5, 7, "sessions"),
    ]
    source = shop(export_files=files, web_sessions=[session(5)] * 2)
    report = reload_export_files(spark, source.root)
    assert values(report, *report.columns) == [
        (day(0), "campaigns", 1, 2, 0, "replaced", 2, 30),
        (day(0), "orders", 1, 1, 0, "skipped", 0, 0),
        (day(0), "sessions", 1, 1, 1, "refused", 2, 42),
        (day(7), "campaigns", 1, 0, 0, "replaced", 0, 0),
        (day(7), "orders", 0, 0, 0, "missing", 0, 0),
        (day(7), "sessions", 1, 0, 0, "replaced", 0, 0),
    ]


def test_reload_command_quarantines_invalid_lines_with_path_and_line_number(
    shop, warehouse
):
    multiline_record = csv_line(make_campaign(1, campaign_name="a\nb"))
    source = shop(
        export_files=[
            make_export_file(
                1, 0, "campaigns", multiline_record, "bad", header="channel"
            )
        ]
    )
    main(["reload", source.root, warehouse.root])
    assert values(warehouse.read(QUARANTINE), "file_name", "line_no", "reason") == [
        ("1/part.csv", 1, "bad_header"),
        ("1/part.csv", 4, "field_count"),
    ]


def test_unpack_files_rejects_path_traversal(shop, tmp_path):
    source = shop(
        export_files=[make_export_file(1, 0, "orders") | {"file_path": "../out.csv"}]
    )
    with pytest.raises(Exception, match="does not lie inside"):
        unpack_files(source.read(EXPORT_FILES), str(tmp_path / "data"))


def test_rejects_hidden_paths_that_spark_would_skip(shop, tmp_path):
    source = shop(
        export_files=[
            make_export_file(1, 0, "orders") | {"file_path": "_late/part.csv"}
        ]
    )
    with pytest.raises(LayoutError, match="_late/part.csv"):
        read_listed_files(str(tmp_path), source.read(EXPORT_FILES))
