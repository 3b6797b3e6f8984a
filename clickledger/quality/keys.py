"""Key uniqueness, id sequence and referential integrity checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.ids import SESSION_IDS
from clickledger.functions.money import to_dollars
from clickledger.operators.joins import fits_broadcast, prefilter_by_keys, without_keys
from clickledger.operators.totals import orders_per_session, union_by_name, sum_columns
from clickledger.scratch import materialize
from clickledger.sources.tables import CAMPAIGNS, ORDERS, SESSIONS, Table

# Gap detection is hierarchical: within blocks of 2^22 ids, then blocks of 2^43, then globally.
# At each level a task sorts at most 2^21 rows, regardless of how the ids are distributed.
_BLOCK_BITS = (22, 43, 63)


def prefilter_order_sessions(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter out unconverted sessions that no order references, on a best-effort basis.

    This drops nearly all sessions before any shuffle. If the orders' session ids are too large to
    broadcast, only the few that match no converted session are needed for the filter.
    """
    join_keys = ["session_id"]
    converted = sessions.filter("converted")
    referenced_ids = orders.select(join_keys)
    if not fits_broadcast(referenced_ids):
        referenced_ids = materialize(
            without_keys(referenced_ids.distinct(), converted, join_keys)
        )
    return converted.unionByName(
        prefilter_by_keys(sessions.filter("not converted"), referenced_ids, join_keys)
    )


def id_high_water(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each table's row count, id high-water mark and next id."""

    def summarize_ids(table: Table, df: DataFrame) -> DataFrame:
        high_water_mark = F.zeroifnull(F.max(table.ids.number()))
        return df.agg(
            F.lit(table.name).alias("source_table"),
            F.count("*").alias("row_count"),
            high_water_mark.alias("high_water"),
            table.ids.spell(high_water_mark + 1).alias("next_id"),
        )

    return union_by_name(
        [
            summarize_ids(CAMPAIGNS, campaigns),
            summarize_ids(SESSIONS, sessions),
            summarize_ids(ORDERS, orders),
        ]
    )


def duplicate_keys(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Find duplicate session and order ids."""

    def count_by_key(table: Table, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(F.col(table.ids.column).alias("key_value"))
            .agg(
                F.count("*").alias("occurrences"), F.min("loaded_on").alias("loaded_on")
            )
            .select(F.lit(table.name).alias("source_table"), "*")
        )

    return union_by_name(
        [count_by_key(SESSIONS, sessions), count_by_key(ORDERS, orders)]
    ).filter("occurrences > 1")


def fk_orphans(
    campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find foreign keys that reference a missing campaign or session."""

    def find_orphans(
        link_name: str, children: DataFrame, parents: DataFrame, key: str
    ) -> DataFrame:
        referenced_keys = (
            children.dropna(subset=[key])
            .groupBy(key)
            .agg(
                F.count("*").alias("orphan_rows"),
                F.min("loaded_on").alias("first_loaded_on"),
            )
        )
        orphans = without_keys(referenced_keys, parents, [key]).withColumnRenamed(
            key, "missing_key"
        )
        return orphans.select(F.lit(link_name).alias("link_name"), "*")

    return union_by_name(
        [
            find_orphans("session_campaign", sessions, campaigns, "campaign_id"),
            find_orphans("order_campaign", orders, campaigns, "campaign_id"),
            find_orphans(
                "order_session",
                orders,
                prefilter_order_sessions(sessions, orders),
                "session_id",
            ),
        ]
    )


def conversion_order_gaps(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Find session ids whose conversions and orders do not match one-to-one."""
    converted = F.col("converted")
    order_count = F.col("order_count")
    problem = (
        F.when(converted.isNull(), "unknown_session")
        .when(~converted & (order_count > 0), "not_converted")
        .when(converted & (order_count == 0), "missing_order")
        .when(converted & (order_count > 1), "multiple_orders")
    )
    candidate_sessions = prefilter_order_sessions(sessions, orders).select(
        "session_id", "converted", "session_date"
    )
    return (
        union_by_name([candidate_sessions, orders_per_session(orders)])
        .groupBy("session_id")
        .agg(
            F.max("converted").alias("converted"),
            F.max("session_date").alias("session_date"),
            *sum_columns("order_count", "revenue_cents"),
        )
        .withColumn("problem", problem)
        .filter("problem is not null")
        .select(
            "session_id",
            "problem",
            "session_date",
            "order_count",
            to_dollars("revenue"),
        )
    )


def id_sequence_gaps(sessions: DataFrame) -> DataFrame:
    """Find ranges of missing session numbers between the stored minimum and maximum."""
    ranges = _find_consecutive_ranges(
        sessions.select(SESSION_IDS.number().alias("number"))
    )
    gaps = []
    for bits in _BLOCK_BITS:
        blocks = ranges.withColumn("block", F.shiftright("low", bits))
        next_low = F.lead("low").over(Window.partitionBy("block").orderBy("low"))
        gaps.append(blocks.select("high", next_low.alias("next_low")))
        ranges = blocks.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        union_by_name(gaps)
        .filter("next_low - high > 1")
        .selectExpr("high + 1 as gap_start", "next_low - 1 as gap_end")
        .selectExpr("*", "gap_end - gap_start + 1 as missing")
    )


def _find_consecutive_ranges(numbers: DataFrame) -> DataFrame:
    """Group consecutive numbers into ``low`` to ``high`` ranges, shuffling them as 64-bit masks."""
    bitmasks = numbers.groupBy(F.shiftright("number", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(number & 63)))").alias("bits")
    )

    def set_bit_positions_sql(mask: str) -> str:
        return f"filter(sequence(0, 63), bit -> getbit({mask}, bit) = 1)"

    starts = set_bit_positions_sql("bits & ~shiftleft(bits, 1)")
    ends = set_bit_positions_sql("bits & ~shiftrightunsigned(bits, 1)")
    ranges = bitmasks.selectExpr(
        "word", f"inline(arrays_zip({starts}, {ends})) as (first, last)"
    )
    return ranges.selectExpr("word * 64 + first as low", "word * 64 + last as high")
