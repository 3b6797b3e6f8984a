"""Define the CSV export format, and parse and validate export lines against it.

A line is one complete CSV record, and line 1 of each file is the header. Fields may be
double-quoted, with ``""`` escaping a quote. Whitespace is preserved, backslashes are literal, and
empty fields are null. Spark's CSV reader is too lenient to report which field is invalid and why:
it trims, and accepts ``1e3`` or ``2024-1-5``. Fields are therefore split, then cast individually.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickledger.operators.joins import split_possible_duplicates
from clickledger.sources import tables
from clickledger.sources.tables import Table

# Patterns that a raw value must match before it is cast to its type.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": r"(?i:true|false)",
    "bigint": r"-?[0-9]+",
    "double": r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)",
}

# Common formats that are known to be valid without a cast. Excludes 29 February.
_FAST_PATH_DATE_PATTERN = (
    r"[1-9][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_FAST_PATH_TYPE_PATTERNS = {
    "string": r'[^",]++',
    "date": _FAST_PATH_DATE_PATTERN,
    "timestamp_ntz": _FAST_PATH_DATE_PATTERN
    + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "boolean": _TYPE_PATTERNS["boolean"],
    "bigint": r"[0-9]{1,18}+",
    "double": r"[0-9]{1,18}+(?:\.[0-9]++)?+",
}

# Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = f",({_QUOTED_FIELD_PATTERN}|[^,]*+)"
_VALID_QUOTING_PATTERN = rf'\A(?:,(?:{_QUOTED_FIELD_PATTERN}|[^",]*+))++\z'

_HEADER_NAMES = {"session_ts": "timestamp"}

_LINE_COLUMNS = ("line_id", "dataset", "file_name", "line_no", "line_text")


@dataclass(frozen=True)
class Dataset:
    """An export dataset with its record schema, target table and date column."""

    name: str
    record: str
    table: Table
    dated_by: str

    @cached_property
    def schema(self) -> StructType:
        """The record schema in CSV column order. Non-nullable fields are required."""
        return StructType.fromDDL(self.record)

    @property
    def header(self) -> list[str]:
        """The column names as they appear in the CSV header."""
        return [_HEADER_NAMES.get(name, name) for name in self.schema.names]

    @property
    def key(self) -> str:
        """The name of the ID column."""
        return self.schema.names[0]


CAMPAIGN_EXPORT = Dataset(
    "campaigns", tables.CAMPAIGN_RECORD_DDL, tables.CAMPAIGNS, "start_date"
)
SESSION_EXPORT = Dataset(
    "sessions", tables.SESSION_RECORD_DDL, tables.SESSIONS, "session_date"
)
ORDER_EXPORT = Dataset("orders", tables.ORDER_RECORD_DDL, tables.ORDERS, "order_date")

# In load order: each dataset's foreign keys reference only earlier datasets.
DATASETS = (CAMPAIGN_EXPORT, SESSION_EXPORT, ORDER_EXPORT)


def split_lines(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Split the dataset's non-header lines into string columns and add ``field_count``."""
    extract_sql = f"regexp_extract_all(',' || line_text, r'{_FIELD_PATTERN}')"
    fields_sql = f"""if(contains(line_text, '"'), {extract_sql}, split(line_text, ',')) as fields"""
    field_exprs = [
        f"{_unquote_sql(f'get(fields, {index})')} as {name}"
        for index, name in enumerate(dataset.schema.names)
    ]
    return (
        lines_df.filter(f"dataset = '{dataset.name}' and line_no > 1")
        .selectExpr(*_LINE_COLUMNS, _pushdown_barrier_sql(fields_sql))
        .selectExpr(*_LINE_COLUMNS, "size(fields) as field_count", *field_exprs)
    )


def validate_lines(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the dataset's non-header lines into typed columns and add the validation result.

    ``reason`` is null for a valid line. Otherwise it is the first failed check of ``field_count``,
    ``bad_quoting``, ``bad_type`` and ``missing_required``. For the last two, ``field_no`` is the
    position of the first field that fails that check. Only invalid lines retain ``line_text``.
    """
    fields = dataset.schema.fields
    bad_type_sql = _first_invalid_field_sql(
        f"{f.name} is not null and typed_{f.name} is null" for f in fields
    )
    missing_sql = _first_invalid_field_sql(
        "false" if f.nullable else f"{f.name} is null" for f in fields
    )
    bad_quoting_sql = f"""contains(line_text, '"') and ',' || line_text not rlike r'{_VALID_QUOTING_PATTERN}'"""
    cast_exprs = [f"{_cast_field_sql(field)} as typed_{field.name}" for field in fields]
    validation_sql = _pushdown_barrier_sql(
        f"""case when field_count != {len(fields)} then 'field_count'
            when misquoted then 'bad_quoting'
            when {bad_type_sql} is not null then 'bad_type'
            when {missing_sql} is not null then 'missing_required' end as reason""",
        f"""if(field_count != {len(fields)} or misquoted, null, coalesce({bad_type_sql}, {missing_sql}))
            as field_no""",
        *[f"typed_{field.name} as {field.name}" for field in fields],
    )
    return (
        split_lines(lines_df, dataset)
        .selectExpr("*", f"{bad_quoting_sql} as misquoted", *cast_exprs)
        .selectExpr(*_LINE_COLUMNS, validation_sql)
        .withColumn("line_text", F.expr("if(reason is null, null, line_text)"))
    )


def find_invalid_headers(
    lines_df: DataFrame, dataset: Dataset, allow_quotes: bool = True
) -> DataFrame:
    """Return quarantine rows for headers that do not list the dataset's columns in order."""
    header_text = (
        F.replace("line_text", F.lit('"')) if allow_quotes else F.col("line_text")
    )
    headers_df = lines_df.filter(f"dataset = '{dataset.name}' and line_no = 1")
    invalid_df = headers_df.filter(header_text != ",".join(dataset.header))
    return invalid_df.select(*_LINE_COLUMNS, F.lit("bad_header").alias("reason"))


def filter_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines, with ``source_file`` and ``source_line`` lineage columns."""
    valid_df = validated_df.filter("reason is null").drop(
        "line_text", "reason", "field_no"
    )
    return valid_df.withColumnsRenamed(
        {"file_name": "source_file", "line_no": "source_line"}
    )


def find_invalid_lines(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the dataset's invalid lines as quarantine rows.

    A fast-path regex filters out clearly valid lines, so only the remaining few are fully parsed.
    """
    fast_path_pattern = ",".join(
        f"(?:{_FAST_PATH_TYPE_PATTERNS[field.dataType.simpleString()]}){'?' if field.nullable else ''}"
        for field in dataset.schema
    )
    validated_df = validate_lines(
        lines_df.filter(~F.col("line_text").rlike(rf"\A{fast_path_pattern}\z")), dataset
    )
    return validated_df.filter("reason is not null").select(
        *tables.QUARANTINE.schema.names
    )


def split_possible_duplicate_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into those whose ID no other valid line shares, and possible duplicates.

    With quotes removed, lines with the same ID match up to the first comma, so no type parsing
    is needed.
    """
    id_prefix = F.replace(F.substring_index("line_text", ",", 1), F.lit('"'))
    return split_possible_duplicates(lines_df, ["dataset", id_prefix])


def one_line_per_id(valid_df: DataFrame, dataset: Dataset, newest: bool) -> DataFrame:
    """Keep each ID's last line if ``newest``, else its first, with a line count in ``versions``."""
    non_key_columns = [name for name in valid_df.columns if name != dataset.key]
    agg_func = F.max_by if newest else F.min_by
    deduplicated_df = valid_df.groupBy(dataset.key).agg(
        agg_func(F.struct(*non_key_columns), "line_id").alias("line"),
        F.count("*").alias("versions"),
    )
    return deduplicated_df.select(dataset.key, "line.*", "versions")


def _unquote_sql(field: str) -> str:
    unescaped_sql = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""case when {field} in ('', '""') then null
        when startswith({field}, '"') then {unescaped_sql} else {field} end"""


def _cast_field_sql(field: StructField) -> str:
    """Build SQL that casts a field to its declared type, yielding null for invalid values."""
    column = field.name
    data_type = field.dataType.simpleString()
    if data_type == "string":
        return column
    is_valid_sql = rf"{column} rlike r'\A{_TYPE_PATTERNS[data_type]}\z'"
    if data_type == "double":
        # Only numbers with over 300 digits can overflow, and Spark parses those as infinity.
        is_valid_sql += f" and (octet_length({column}) <= 300 or abs(double({column})) < double('inf'))"
    return f"if({is_valid_sql}, try_cast({column} as {data_type}), null)"


def _first_invalid_field_sql(conditions: Iterable[str]) -> str:
    """Build SQL that returns the 1-based position of the first true condition."""
    cases = " ".join(
        f"when {condition} then {position}"
        for position, condition in enumerate(conditions, start=1)
    )
    return f"case {cases} end"


def _pushdown_barrier_sql(*columns: str) -> str:
    """Wrap column expressions in a generator to block predicate pushdown.

    With a plain projection, Spark would inline the full parsing logic into every filter on them.
    """
    return f"inline(array(struct({', '.join(columns)})))"
