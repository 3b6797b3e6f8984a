"""Row factories and helpers for writing and comparing test data. All values are synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickledger import policy
from clickledger.sources import tables
from clickledger.sources.exports import DATASETS

SCHEMAS = {
    "campaigns": tables.CAMPAIGN_RECORD_DDL,
    "web_sessions": f"{tables.SESSION_RECORD_DDL}, loaded_on date",
    "web_orders": f"{tables.ORDER_RECORD_DDL}, loaded_on date",
    "visit_feed": tables.VISIT_FEED.columns,
    "campaign_feed": tables.CAMPAIGN_FEED.columns,
    "export_lines": tables.EXPORT_LINES.columns,
    "export_files": tables.EXPORT_FILES.columns,
    "session_visitors": tables.VISITORS.columns,
    "market_days": tables.MARKET_DAYS.columns,
    "channels": tables.CHANNELS.columns,
    "products": tables.PRODUCTS.columns,
}

PRODUCTS = [
    {"product": "relay", "base_price_usd": 24.5, "category": "software"},
    {"product": "course", "base_price_usd": 79.99, "category": "education"},
    {"product": "clinic", "base_price_usd": 135.0, "category": "services"},
]


def day(number):
    """Return the date ``number`` days after 2024-02-29, a leap day."""
    return date(2024, 2, 29) + timedelta(number)


def make_timestamp(number, hour=12, minute=0):
    return datetime(2024, 2, 29, hour, minute) + timedelta(number)


def make_campaign(number, start=0, end=9, **values):
    return {
        "campaign_id": f"CMP{number:04}",
        "channel": "email",
        "campaign_name": f"Campaign {number}",
        "start_date": day(start),
        "end_date": day(end),
        "discount_pct": 0.1,
        "budget_usd": 100.0,
        "cpc_usd": 1.0,
    } | values


def session(number, on=0, **values):
    return {
        "session_id": f"S{number:07}",
        "session_ts": make_timestamp(on),
        "channel": "email",
        "campaign_id": None,
        "discount_pct": 0.0,
        "converted": False,
        "session_duration_s": 120,
        "pages_viewed": 3,
        "device": "mobile",
        "country": "KE",
        "loaded_on": day(on),
    } | values


def make_order(number, on=0, **values):
    return {
        "order_id": f"ORD{number:07}",
        "session_id": f"S{number:07}",
        "channel": "email",
        "campaign_id": None,
        "order_date": day(on),
        "product": "relay",
        "category": "software",
        "base_price_usd": 24.5,
        "discount_pct": 0.0,
        "final_price_usd": 24.5,
        "quantity": 1,
        "revenue_usd": 24.5,
        "gross_margin_usd": 15.0,
        "loaded_on": day(on),
    } | values


def make_basket(product="relay", quantity=1, cogs_rate=0.3):
    return {"product": product, "quantity": quantity, "cogs_rate": cogs_rate}


def make_visit(number, on=0, run=None, **values):
    return {
        "visit_id": number,
        "run_date": day(on if run is None else run),
        "session_ts": make_timestamp(on),
        "channel": "email",
        "converted": "basket" in values,
    } | values


def make_campaign_request(number, run=0, **values):
    request_fields = {
        "request_id": number,
        "run_date": day(run),
        "slogan": "Fresh start",
    }
    return make_campaign(0, start=run - 1, end=run + 9) | request_fields | values


def export_lines(files):
    """Build export line rows from ``{"<dataset>-<anything>.csv": [text, ...]}``, adding headers."""
    headers = {dataset.name: ",".join(dataset.header) for dataset in DATASETS}
    rows = []
    for file_name, lines in files.items():
        dataset = file_name.split("-")[0]
        for line_no, text in enumerate([headers[dataset], *lines], start=1):
            location = {"dataset": dataset, "file_name": file_name, "line_no": line_no}
            rows.append({"line_id": len(rows) + 1, "line_text": text} | location)
    return rows


def csv_line(row, **texts):
    """Serialize a row as a CSV record. Field overrides in ``texts`` are inserted unescaped."""

    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
        )

    return ",".join(
        texts.get(k, format_field(v)) for k, v in row.items() if k != "loaded_on"
    )


def write_table(path, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_shop(folder, **rows_by_table):
    """Write all tables. Omitted tables are empty, except ``channels`` and ``products``."""
    default_channels = [
        dict(zip(tables.CHANNELS.schema.names, row)) for row in policy.CHANNEL_PLAN
    ]
    rows_by_table = {"channels": default_channels, "products": PRODUCTS} | rows_by_table
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def write_landing_file(landing, table, rows):
    """Atomically add a Parquet file to a stream's landing folder via a hidden temporary file."""
    folder = Path(landing.path(table))
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / ".incoming"
    write_table(temp_path, table.name, rows)
    temp_path.rename(folder / f"{uuid4().hex}.parquet")


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(warehouse, table):
    """Return the table's data file paths, relative to its root folder."""
    root = Path(warehouse.path(table))
    return {str(path.relative_to(root)) for path in root.rglob("part-*")}


def run_sql(folder, sql):
    """Run a DuckDB query over the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"create view {name} as from '{folder}/{name}.parquet'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df, folder, sql):
    """Assert that the DataFrame's columns and rows match the SQL result within float tolerance."""
    columns, expected = run_sql(folder, sql)
    assert result_df.columns == columns
    actual = sorted(result_df.collect(), key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert all(
            map(_values_match, columns, row, expected_row)
        ), f"{row} should be {expected_row}"


def _sort_key(row):
    return [
        (v is not None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row
    ]


def _values_match(column, found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        tolerance = 1e-6 if column == "p_value" else 1e-9
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=tolerance)
    return found == wanted
