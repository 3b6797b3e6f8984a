"""Date helpers and operations on campaign date ranges.

A list of dates, or a table with one row per paid channel and date, is bounded by the date range
regardless of data volume, so it can be collected or broadcast without a size check.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.operators.totals import union_and_sum


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the distinct non-null dates in a column, sorted."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def collect_date_range(df: DataFrame, column: str) -> list[date]:
    """Return every date from the column's minimum to its maximum, inclusive."""
    min_date, max_date = df.agg(F.min(column), F.max(column)).first()
    if min_date is None:
        return []
    return [
        min_date + timedelta(offset) for offset in range((max_date - min_date).days + 1)
    ]


def _date_literals_sql(dates: Sequence[date]) -> str:
    return ", ".join(f"date'{day.isoformat()}'" for day in dates)


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports very early dates from faulty clocks."""
    return F.expr(_date_literals_sql([day]))


def date_array(dates: Sequence[date]) -> Column:
    """Build a constant array from distinct dates. Element order is not guaranteed."""
    if dates and (max(dates) - min(dates)).days + 1 == len(dates):
        return F.sequence(date_literal(min(dates)), date_literal(max(dates)))
    return F.expr(f"cast(array({_date_literals_sql(dates)}) as array<date>)")


def date_partition_filter(column: str, dates: Sequence[date]) -> Column:
    """Build a filter on the given dates that allows partition pruning."""
    return (
        F.expr(f"`{column}` in ({_date_literals_sql(dates)})")
        if dates
        else F.lit(False)
    )


def truncate_to_month(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month").alias("month_start")


def has_valid_window() -> Column:
    """Check that a campaign starts on or before its end date; otherwise it is never active."""
    return F.col("start_date") <= F.col("end_date")


def is_live_on(day: Column) -> Column:
    """Check whether a campaign is active on a date. Start and end dates are inclusive."""
    return day.between(F.col("start_date"), F.col("end_date"))


def window_days() -> Column:
    """Return the campaign duration in days, including the start and end dates."""
    return F.datediff("end_date", "start_date") + 1


def explode_active_dates(
    campaigns: DataFrame, dates: Sequence[date], output_col: str
) -> DataFrame:
    """Return one row per campaign and active date in ``dates``, with the date as ``output_col``.

    This turns an interval join into an equi-join. Campaigns outside the date range are filtered
    at scan time, and open-ended campaigns expand only to the requested dates.
    """
    overlaps_range = F.lit(False)
    if dates:
        min_date = date_literal(min(dates))
        max_date = date_literal(max(dates))
        overlaps_range = (F.col("start_date") <= max_date) & (
            F.col("end_date") >= min_date
        )
    active_dates = F.filter(date_array(dates), is_live_on)
    return campaigns.filter(overlaps_range).withColumn(
        output_col, F.explode(active_dates)
    )


def delta_event(day: Column, **deltas: Column | int) -> Column:
    """Build an event that adds ``deltas`` to a channel's running totals, effective from ``day``."""
    delta_cols = [
        F.lit(delta).cast("long").alias(name) for name, delta in deltas.items()
    ]
    return F.struct(day.alias("first_day"), *delta_cols)


def levels(campaigns: DataFrame, *events: Column) -> DataFrame:
    """Return per-channel intervals (``first_day`` to ``last_day``) with constant running totals.

    Only the delta events are summed, so the cost is independent of campaign duration. The interval
    after the last campaign has a null ``last_day``.
    """
    deltas = campaigns.filter(has_valid_window()).select(
        "channel", F.inline(F.array(*events))
    )
    channel_window = Window.partitionBy("channel").orderBy("first_day")
    return union_and_sum([deltas], ["channel", "first_day"]).select(
        "channel",
        "first_day",
        F.date_sub(F.lead("first_day").over(channel_window), 1).alias("last_day"),
        *[F.sum(name).over(channel_window).alias(name) for name in deltas.columns[2:]],
    )


def merge_campaign_intervals(campaigns: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent campaign intervals within each channel."""
    start_event = delta_event(F.col("start_date"), live=1)
    end_event = delta_event(F.date_add("end_date", 1), live=-1)
    channel_window = Window.partitionBy("channel").orderBy("first_day")
    return (
        levels(campaigns, start_event, end_event)
        .withColumn("earlier_gaps", F.count_if(F.col("live") == 0).over(channel_window))
        .filter(F.col("live") > 0)
        .groupBy("channel", "earlier_gaps")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("earlier_gaps")
    )
