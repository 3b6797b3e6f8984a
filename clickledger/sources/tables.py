"""Schemas and storage layouts for the shop's tables and feeds."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickledger.functions.ids import CAMPAIGN_IDS, ORDER_IDS, SESSION_IDS, IdFormat


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    ``day`` is the date partition column, either declared in ``columns`` or derived from the
    timestamp column ``day_from``. Each file is sorted by ``cluster_by``. A table with ``ids`` also
    stores the numeric part of each ID and maintains a run summary. New rows matching the
    ``unsettled`` predicate flag their partitions in that summary as pending downstream processing.
    With ``distinct_writes``, no single write contains duplicate rows.
    """

    name: str
    columns: str
    day: str | None = None
    day_from: str | None = None
    cluster_by: tuple[str, ...] = ()
    ids: IdFormat | None = None
    unsettled: str = "false"
    distinct_writes: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The stored schema, without any derived partition column. Requires a SparkSession."""
        id_number_ddl = f", {self.ids.number_column} bigint" if self.ids else ""
        return StructType.fromDDL(self.columns + id_number_ddl)

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the date partition column if it is derived and not already present."""
        if self.day_from is None or self.day in df.columns:
            return df
        return df.withColumn(self.day, F.col(self.day_from).cast("date"))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the declared schema.

        Nullable columns missing from ``df`` are filled with null. Spark does not enforce
        ``not null`` on files, so an explicit check fails the job on a null in a required column.
        """
        if self.ids:
            df = df.withColumn(self.ids.number_column, self.ids.number())
        input_columns = set(df.columns)
        return self.with_day(
            df.selectExpr(*[self._value(f, input_columns) for f in self.schema])
        )

    def _value(self, field: StructField, input_columns: set[str]) -> str:
        expr = (
            "null" if field.nullable and field.name not in input_columns else field.name
        )
        if not field.nullable:
            expr = (
                f"coalesce({expr}, raise_error('{self.name}.{field.name} is required'))"
            )
        return f"cast({expr} as {field.dataType.simpleString()}) as {field.name}"


CAMPAIGN_RECORD_DDL = """
    campaign_id string not null,
    channel string not null,
    campaign_name string,
    start_date date not null,
    end_date date not null,
    discount_pct double not null,
    budget_usd double,
    cpc_usd double"""

SESSION_RECORD_DDL = """
    session_id string not null,
    session_ts timestamp_ntz not null,
    channel string not null,
    campaign_id string,
    discount_pct double not null,
    converted boolean not null,
    session_duration_s bigint,
    pages_viewed bigint,
    device string,
    country string"""

ORDER_RECORD_DDL = """
    order_id string not null,
    session_id string not null,
    channel string not null,
    campaign_id string,
    order_date date not null,
    product string not null,
    category string,
    base_price_usd double not null,
    discount_pct double not null,
    final_price_usd double not null,
    quantity bigint not null,
    revenue_usd double not null,
    gross_margin_usd double"""

BASKET_DDL = "basket struct<product: string, quantity: bigint, cogs_rate: double>"

# Lineage columns follow the record columns in each stored table and identify the source CSV line,
# or the request or visit ingested by a daily run. These keys make the jobs idempotent.
_LINEAGE_DDL = "source_file string, source_line bigint"

CAMPAIGNS = Table(
    "campaigns",
    f"{CAMPAIGN_RECORD_DDL}, {_LINEAGE_DDL}, request_id bigint, added_on date",
    ids=CAMPAIGN_IDS,
)

SESSIONS = Table(
    "web_sessions",
    f"{SESSION_RECORD_DDL}, loaded_on date not null, {_LINEAGE_DDL}, visit_id bigint, {BASKET_DDL}",
    day="session_date",
    day_from="session_ts",
    cluster_by=("channel", "converted"),
    ids=SESSION_IDS,
    # A conversion ingested by a daily run still needs an order.
    unsettled="converted and visit_id is not null and source_file is null",
)

ORDERS = Table(
    "web_orders",
    f"{ORDER_RECORD_DDL}, loaded_on date not null, {_LINEAGE_DDL}, visit_id bigint",
    day="order_date",
    cluster_by=("channel", "product"),
    ids=ORDER_IDS,
)

VISIT_FEED = Table(
    "visit_feed",
    f"""visit_id bigint not null, run_date date not null, session_ts timestamp_ntz,
    channel string, converted boolean, session_duration_s bigint, pages_viewed bigint,
    device string, country string, {BASKET_DDL}""",
)

CAMPAIGN_FEED = Table(
    "campaign_feed",
    """request_id bigint not null, run_date date not null, channel string not null, slogan string,
    start_date date not null, end_date date not null, discount_pct double not null,
    budget_usd double, cpc_usd double""",
)

EXPORT_LINES = Table(
    "export_lines",
    """line_id bigint not null, dataset string not null, file_name string not null,
    line_no bigint not null, line_text string not null""",
)

EXPORT_FILES = Table(
    "export_files",
    """file_id bigint not null, delivered_on date not null, dataset string not null,
    file_path string not null, content string not null""",
)

VISITORS = Table("session_visitors", "session_id string not null, visitor_id bigint")

MARKET_DAYS = Table(
    "market_days",
    """row_id bigint not null, market_id bigint not null, report_date date not null,
    paid_search_usd double, email_usd double, paid_social_usd double, discount_pct double,
    revenue_usd double""",
)

CHANNELS = Table(
    "channels",
    """channel string not null, planned_share double not null, base_cvr double not null,
    elasticity double not null, base_duration_s bigint not null, base_pages double not null""",
)

PRODUCTS = Table(
    "products",
    "product string not null, base_price_usd double not null, category string not null",
)

# Rows rejected during a load, each with its rejection reason.
QUARANTINE = Table(
    "quarantine",
    f"{EXPORT_LINES.columns}, reason string not null, field_no int",
    cluster_by=("dataset", "file_name"),
)

REJECTED_VISITS = Table(
    "rejected_visits", f"{VISIT_FEED.columns}, reason string not null", day="run_date"
)

UNPRICED_CONVERSIONS = Table(
    "unpriced_conversions",
    f"visit_id bigint not null, run_date date not null, {BASKET_DDL}, reason string not null",
    day="run_date",
)

# Order IDs reserved for conversions whose product and amounts are unknown.
PENDING_ORDERS = Table(
    "pending_orders",
    """order_id string not null, session_id string not null, channel string not null,
    campaign_id string, discount_pct double not null, order_date date not null,
    run_date date not null""",
)
