"""Incrementally maintain the visitor journeys table, including late-arriving sessions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators.calendar import collect_distinct_dates
from clickledger.operators.joins import (
    join_lookup,
    split_possible_matches,
    prefilter_by_keys,
    without_keys,
)
from clickledger.operators.journeys import (
    JOURNEY_GAP_HOURS,
    TOUCH_COLUMNS,
    hours_between,
    assign_journeys,
    summarize_journeys,
    with_visitors,
)
from clickledger.operators.totals import union_by_name
from clickledger.scratch import materialize
from clickledger.session import scale_partitions_for_rows
from clickledger.sources.tables import SESSIONS, VISITORS, Table
from clickledger.sources.warehouse import Warehouse
from clickledger.streaming.batches import StreamConfig

JOURNEYS = Table(
    "journeys",
    """first_session_id string not null, visitor_id bigint, started_at timestamp_ntz not null,
    ended_at timestamp_ntz not null, sessions bigint not null, first_channel string not null,
    last_channel string not null, converted boolean not null, last_session_id string not null""",
    day="ended_on",
    day_from="ended_at",
    cluster_by=("visitor_id",),
    distinct_writes=True,
)

# Session history of known visitors, used to recompute their journeys. May contain duplicates.
TOUCHES = Table(
    "journey_sessions",
    """session_id string not null, session_ts timestamp_ntz not null, channel string not null,
    converted boolean not null, visitor_id bigint not null""",
    day="session_date",
    day_from="session_ts",
    cluster_by=("visitor_id",),
    distinct_writes=True,
)


def track_journeys(stream: StreamConfig, shop: Warehouse) -> StreamingQuery:
    """Update ``JOURNEYS`` as sessions arrive, looking up their visitors in ``shop``.

    A session may extend, merge or split those of its visitor's journeys that are within the
    inactivity gap. Only these are recomputed, and only their partitions are overwritten.
    """
    target = stream.target

    def process_batch(sessions: DataFrame, _batch_id: int) -> None:
        row_count = sessions.count()
        # A micro-batch has its own SparkSession, configured separately from the target's.
        with scale_partitions_for_rows(
            sessions.sparkSession, row_count
        ), scale_partitions_for_rows(target.spark, row_count):
            update_journeys(sessions)

    def update_journeys(sessions: DataFrame) -> None:
        visitors = prefilter_by_keys(shop.read(VISITORS), sessions, ["session_id"])
        # Repartition by the join key so that deduplication and the join share one shuffle.
        new_sessions = with_visitors(
            sessions, visitors.repartition("session_id").distinct()
        )
        new_sessions = materialize(new_sessions.select(TOUCHES.schema.names))
        dates = collect_distinct_dates(TOUCHES.with_day(new_sessions), TOUCHES.day)
        if not dates:
            return
        stale_journeys = materialize(
            _read_adjacent_journeys(target, new_sessions, dates[0])
        )
        existing_sessions = materialize(
            _read_journey_sessions(target, stale_journeys).select(new_sessions.columns)
        )
        _, possible_duplicates = split_possible_matches(
            new_sessions, existing_sessions, ["session_id"]
        )
        touchpoints = union_by_name(
            [new_sessions, materialize(existing_sessions.subtract(possible_duplicates))]
        )
        updated_journeys = JOURNEYS.with_day(
            assign_journeys(touchpoints, summarize_journeys)
        )
        _replace_journeys(target, stale_journeys, updated_journeys)
        target.append(TOUCHES, new_sessions.filter("visitor_id is not null"))

    return stream.start(
        "journeys", stream.read(SESSIONS).select(*TOUCH_COLUMNS), process_batch
    )


def _read_adjacent_journeys(
    target: Warehouse, new_sessions: DataFrame, min_date: date
) -> DataFrame:
    """Read journeys within the inactivity gap of the time range of their visitor's new sessions."""
    lookback = timedelta(hours=JOURNEY_GAP_HOURS + 24)
    dates = [day for day in target.days(JOURNEYS) if min_date - day < lookback]
    gap_hours = F.greatest(
        hours_between("ended_at", "earliest"), hours_between("latest", "started_at")
    )
    existing_journeys = target.read_days(JOURNEYS, dates).filter(
        "visitor_id is not null"
    )
    _, candidate_sessions = split_possible_matches(
        new_sessions, existing_journeys, ["visitor_id"]
    )
    time_ranges = candidate_sessions.groupBy("visitor_id").agg(
        F.min("session_ts").alias("earliest"), F.max("session_ts").alias("latest")
    )
    return join_lookup(
        existing_journeys, materialize(time_ranges), ["visitor_id"]
    ).filter(gap_hours <= JOURNEY_GAP_HOURS)


def _read_journey_sessions(target: Warehouse, journeys: DataFrame) -> DataFrame:
    """Read the sessions in ``journeys``. Each visitor's journeys must be consecutive."""

    def build_sort_key(timestamp_col: str, session_id_col: str) -> Column:
        return F.struct(
            F.col(timestamp_col).alias("time"), F.col(session_id_col).alias("session")
        )

    bounds = journeys.groupBy("visitor_id").agg(
        F.min(build_sort_key("started_at", "first_session_id")).alias("first"),
        F.max(build_sort_key("ended_at", "last_session_id")).alias("last"),
    )
    min_date, max_date = journeys.agg(
        F.min("started_at").cast("date"), F.max("ended_on")
    ).first()
    dates = [
        day for day in target.days(TOUCHES) if min_date and min_date <= day <= max_date
    ]
    in_bounds = build_sort_key("session_ts", "session_id").between(
        F.col("first"), F.col("last")
    )
    return join_lookup(target.read_days(TOUCHES, dates), bounds, ["visitor_id"]).filter(
        in_bounds
    )


def _replace_journeys(
    target: Warehouse, stale_journeys: DataFrame, updated_journeys: DataFrame
) -> None:
    """Delete the stale journeys and upsert the updated ones."""
    affected_journeys = union_by_name([stale_journeys, updated_journeys])
    dates = collect_distinct_dates(affected_journeys, JOURNEYS.day)
    upserted_df = union_by_name(
        [
            materialize(
                _filter_unchanged_journeys(
                    target.read_days(JOURNEYS, dates), affected_journeys
                )
            ),
            updated_journeys,
        ]
    )
    target.replace_days(JOURNEYS, upserted_df)
    # Truncate partitions last: a retried batch can delete a stale journey but cannot restore one.
    for day in set(dates) - set(collect_distinct_dates(upserted_df, JOURNEYS.day)):
        target.empty_day(JOURNEYS, day)


def _filter_unchanged_journeys(
    existing_journeys: DataFrame, affected_journeys: DataFrame
) -> DataFrame:
    """Anti-join existing journeys against the affected ones, shuffling only possible matches."""
    key = "first_session_id"
    low, high = existing_journeys.agg(F.min(key), F.max(key)).first()
    if low is None:
        return existing_journeys
    affected_in_range = affected_journeys.filter(F.col(key).between(low, high))
    unmatched_df, candidates = split_possible_matches(
        existing_journeys, affected_in_range, [key]
    )
    return union_by_name(
        [unmatched_df, without_keys(candidates, affected_in_range, [key])]
    )
