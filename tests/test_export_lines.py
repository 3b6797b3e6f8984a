"""Tests for export line validation, using Python's CSV reader and parsers as the reference.

All lines are synthetic, and most are deliberately malformed.
"""

import csv
import random
from datetime import date, datetime

import pytest

from clickledger.sources.exports import (
    CAMPAIGN_EXPORT,
    ORDER_EXPORT,
    SESSION_EXPORT,
    find_invalid_lines,
    validate_lines,
)
from clickledger.sources.tables import EXPORT_LINES
from tests.shop import (
    make_campaign,
    csv_line,
    export_lines,
    make_order,
    session,
    values,
)

EDGE_CASE_STRINGS = [
    "",
    '""',
    " ",
    "NA",
    "null",
    "\\",
    '"a,b"',
    '"""a"""',
    '","',
    ",",
    "é🎈",
]
EDGE_CASE_NUMBERS = [
    "007",
    "-0",
    "-",
    ".",
    "1.",
    "-.5",
    "1.2.3",
    "--1",
    "1 ",
    "1d",
    "0x1",
    "inf",
    '"12"',
]
EDGE_CASE_BOOLEANS = ["TRUE", "falsE", "t", "0", "falſe"]
EDGE_CASE_DATES = [
    "2023-02-29",
    "2024-02-29",
    "2024-13-01",
    "2024-01-00",
    "1582-10-10",
    "20240229",
]
EDGE_CASE_TIMES = [
    "00:00:00",
    "23:59:60",
    "23:60:00",
    "24:00:00",
    "10:00",
    "10:00:00.5",
    "10:00:00Z",
]
EDGE_CASE_FIELDS = [
    *EDGE_CASE_STRINGS,
    *EDGE_CASE_NUMBERS,
    *[str(2**63 + offset) for offset in (-1, 0)],
    *EDGE_CASE_BOOLEANS,
    *EDGE_CASE_DATES,
    *[f"2024-10-06 {time}" for time in [*EDGE_CASE_TIMES, "02:30:00"]],
]


def parse(text, dtype):
    """Parse a non-empty field as ``dtype``, raising ``ValueError`` if it is invalid."""
    if dtype == "boolean":
        return bool(["false", "true"].index(text.lower()))
    if dtype in ("bigint", "double"):
        value = int(text) if dtype == "bigint" else float(text)
        is_valid = set(text) <= set("-.0123456789") and (
            dtype == "double" or -(2**63) <= value < 2**63
        )
    elif dtype in ("date", "timestamp_ntz"):
        value = (date if dtype == "date" else datetime).fromisoformat(text)
        is_valid = str(value) == text
    else:
        value, is_valid = text, True
    if not is_valid:
        raise ValueError(text)
    return value


def validate_line(line, schema):
    """Return a line's rejection reason, failing field number, and parsed values (if valid)."""
    (raw_values,) = csv.reader([line])
    if len(raw_values) != len(schema):
        return "field_count", None, None
    parsed = []
    for text, field in zip(raw_values, schema):
        try:
            parsed.append(parse(text, field.dataType.simpleString()) if text else None)
        except ValueError:
            return "bad_type", len(parsed) + 1, None
    for field_no, (value, field) in enumerate(zip(parsed, schema), start=1):
        if value is None and not field.nullable:
            return "missing_required", field_no, None
    return None, None, parsed


@pytest.mark.parametrize(
    "dataset, row",
    [
        (CAMPAIGN_EXPORT, make_campaign(1)),
        (SESSION_EXPORT, session(1)),
        (ORDER_EXPORT, make_order(1)),
    ],
    ids=["campaigns", "sessions", "orders"],
)
def test_line_validation_matches_reference_parser(shop, dataset, row):
    rng = random.Random(2)
    columns = dataset.schema.names
    single_overrides = [
        {column: text} for column in columns for text in EDGE_CASE_FIELDS
    ]
    paired_overrides = [
        rng.choice(single_overrides) | rng.choice(single_overrides) for _ in range(1000)
    ]
    lines = [
        csv_line(row, **overrides) for overrides in single_overrides + paired_overrides
    ]
    source = shop(export_lines=export_lines({f"{dataset.name}-1.csv": lines}))

    validated_df = validate_lines(source.read(EXPORT_LINES), dataset)
    actual = values(validated_df, "line_no", "reason", "field_no", *columns)
    for line, (_, reason, field_no, *parsed) in zip(lines, actual, strict=True):
        assert (reason, field_no, None if reason else parsed) == validate_line(
            line, dataset.schema
        ), line
    invalid_df = find_invalid_lines(source.read(EXPORT_LINES), dataset)
    assert values(invalid_df, "line_no", "reason", "field_no") == [
        row[:3] for row in actual if row[1]
    ]


def test_rejects_exactly_the_invalid_calendar_dates(shop):
    dates = [
        f"{y}-{m:02}-{d:02}" for y in (2023, 2024) for m in range(14) for d in range(33)
    ]
    lines = [csv_line(make_order(1), order_date=text) for text in dates]
    source = shop(export_lines=export_lines({"orders-1.csv": lines}))

    invalid_df = find_invalid_lines(source.read(EXPORT_LINES), ORDER_EXPORT)
    expected = {line for line in lines if validate_line(line, ORDER_EXPORT.schema)[0]}
    assert len(lines) - len(expected) == 365 + 366
    assert {row.line_text for row in invalid_df.collect()} == expected
