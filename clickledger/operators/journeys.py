"""Group each visitor's sessions into journeys.

A journey ends with a conversion or after more than ``JOURNEY_GAP_HOURS`` of inactivity.
A session without a known visitor forms its own journey.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickledger.operators.joins import join_lookup, get_shuffle_partitions
from clickledger.operators.ordering import first_per_key, number_rows
from clickledger.operators.totals import union_by_name
from clickledger.scratch import materialize

JOURNEY_GAP_HOURS = 720

# Maximum number of one visitor's sessions to process in a single window partition.
BLOCK_ROWS = 50_000

# High enough that each bucket gets far fewer than ``BLOCK_ROWS`` of a task's sessions.
BUCKETS_PER_TASK = 128

TOUCH_COLUMNS = ("session_id", "session_ts", "channel", "campaign_id", "converted")

# The shuffle keys of the steps, followed by the journey id. ``apart`` is a salt that distributes
# sessions without a visitor.
JOURNEY_KEY = ("visitor_id", "apart", "journey")


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the exact, fractional hours between two timestamp columns."""
    return F.expr(f"timestampdiff(microsecond, {start_col}, {end_col}) / 3600e6")


def with_visitors(sessions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return deduplicated sessions with ``TOUCH_COLUMNS`` and a nullable ``visitor_id``."""
    deduplicated = first_per_key(sessions.select(*TOUCH_COLUMNS), ["session_id"])
    return deduplicated.join(
        visitors.select("session_id", "visitor_id").dropna(), "session_id", "left"
    )


def assign_journeys(
    touchpoints: DataFrame,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
    skewed_like: DataFrame | None = None,
    until: Column | None = None,
) -> DataFrame:
    """Add ``step``, ``journey`` and ``came_from`` to distinct sessions with a ``visitor_id`` column.

    ``step`` is globally unique and consecutive within a visitor, ordered by timestamp and id.
    ``journey`` is the journey's first step, and ``came_from`` is the previous channel in the same
    journey. Sessions are shuffled once, by visitor. Visitors with more than ``BLOCK_ROWS`` sessions
    (such as shared terminals) are processed in blocks instead, to handle any degree of skew.

    The result is materialized. If given, ``summarize`` is applied to the steps first. It receives
    complete journeys that are still partitioned by visitor, so grouping by ``JOURNEY_KEY`` needs
    no additional shuffle.

    If ``touchpoints`` is expensive to compute, pass a cheaper DataFrame as ``skewed_like`` for skew
    detection. It never affects the journeys. With ``until``, steps after a visitor's last matching
    step may be dropped, or all of the visitor's steps if none match.
    """
    skewed_visitors = _find_skewed_visitors(
        touchpoints if skewed_like is None else skewed_like
    )
    if skewed_visitors.isEmpty():
        dfs = [_assign_journeys_by_visitor(touchpoints, until)]
    else:
        flagged = materialize(
            touchpoints.join(F.broadcast(skewed_visitors), "visitor_id", "left")
        )
        skewed = flagged.filter("size is not null").select(touchpoints.columns)
        non_skewed = flagged.filter("size is null").select(touchpoints.columns)
        dfs = [
            _assign_journeys_by_visitor(non_skewed, until, after=skewed.count()),
            _assign_journeys_by_block(skewed),
        ]
    return materialize(union_by_name(map(summarize, dfs) if summarize else dfs)).drop(
        "apart"
    )


def _find_skewed_visitors(df: DataFrame) -> DataFrame:
    """Return visitors with more than ``BLOCK_ROWS`` rows, with the row count as ``size``.

    Rows are counted per hash bucket first, then per visitor only in buckets above the threshold.
    """
    num_buckets = F.lit(BUCKETS_PER_TASK * get_shuffle_partitions(df))
    bucket = F.pmod(F.xxhash64("visitor_id"), num_buckets).alias("bucket")
    bucketed = df.filter("visitor_id is not null").select("visitor_id", bucket)

    def find_hot_keys(visits: DataFrame, key: str) -> DataFrame:
        return (
            visits.groupBy(key)
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > BLOCK_ROWS)
        )

    candidates = bucketed.join(
        F.broadcast(find_hot_keys(bucketed, "bucket")), "bucket", "left_semi"
    )
    return materialize(find_hot_keys(candidates, "visitor_id"))


def _assign_journeys_by_visitor(
    touchpoints: DataFrame, until: Column | None, after: int = 0
) -> DataFrame:
    """Assign journeys with one window partition per visitor. Step numbers start above ``after``."""
    visitor_window = Window.partitionBy("visitor_id", "apart").orderBy(
        "session_ts", "session_id"
    )
    running_window = visitor_window.rowsBetween(Window.unboundedPreceding, 0)
    steps = (
        touchpoints.withColumn(
            "apart", F.when(F.isnull("visitor_id"), F.hash("session_id"))
        )
        .withColumn("before", _previous_session(visitor_window))
        .withColumn("step", F.monotonically_increasing_id() + (after + 1))
        .select(
            *touchpoints.columns,
            "step",
            _journey_start_step().over(running_window).alias("journey"),
            _previous_channel(),
            "apart",
        )
    )
    if until is None:
        return steps
    last_matching_step = F.max(F.when(until, F.col("step"))).over(
        Window.partitionBy("visitor_id", "apart")
    )
    return (
        steps.withColumn("needed", F.col("step") <= last_matching_step)
        .filter("needed")
        .drop("needed")
    )


def _previous_session(window: WindowSpec) -> Column:
    """Return the previous session as a struct.

    Fields are lagged individually because Spark would otherwise build the struct before the shuffle.
    """
    fields = ("visitor_id", "session_ts", "channel", "converted")
    return F.struct(*[F.lag(name).over(window).alias(name) for name in fields])


def _continues_journey() -> Column:
    """Check whether a session continues the journey of the previous session (``before``)."""
    return (
        (F.col("visitor_id") == F.col("before.visitor_id"))
        & ~F.col("before.converted")
        & (hours_between("before.session_ts", "session_ts") <= JOURNEY_GAP_HOURS)
    )


def _journey_start_step() -> Column:
    return F.max(F.when(_continues_journey(), None).otherwise(F.col("step")))


def _previous_channel() -> Column:
    return F.when(_continues_journey(), F.col("before.channel")).alias("came_from")


def _assign_journeys_by_block(touchpoints: DataFrame) -> DataFrame:
    """Assign journeys in blocks so a visitor's sessions can span tasks. Step numbers start at 1."""
    numbered = number_rows(
        touchpoints, ["visitor_id", "session_ts", "session_id"], "step"
    )
    block_id = F.expr(f"step div {BLOCK_ROWS}")
    # Copy each block's last session into the next block so that lag works across the boundary.
    blocks = F.sequence(block_id, F.expr(f"(step + 1) div {BLOCK_ROWS}"))
    block_window = Window.partitionBy("block").orderBy("step")
    with_starts = (
        numbered.withColumn("block", F.explode(blocks))
        .withColumn("before", _previous_session(block_window))
        .filter(F.col("block") == block_id)
        .withColumn("opened", _journey_start_step().over(block_window))
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    open_journeys = with_starts.groupBy("block").agg(
        F.max(F.max("opened")).over(preceding_blocks).alias("open")
    )
    return join_lookup(with_starts, materialize(open_journeys), ["block"]).select(
        *numbered.columns,
        F.coalesce("opened", "open").alias("journey"),
        _previous_channel(),
        F.lit(None).cast("int").alias("apart"),
    )


def explode_journey_steps(df: DataFrame, id_column: str) -> DataFrame:
    """Explode each row into one row per ``step`` from its ``journey`` start to its ``last_step``.

    Long journeys are repartitioned by block first, so no single task expands all of their steps.
    """
    blocks_sql = f"sequence(journey div {BLOCK_ROWS}, last_step div {BLOCK_ROWS})"
    start_step = F.greatest("journey", F.col("block") * BLOCK_ROWS)
    end_step = F.least("last_step", (F.col("block") + 1) * BLOCK_ROWS - 1)
    return (
        df.withColumn("block", F.explode(F.expr(blocks_sql)))
        .repartition(get_shuffle_partitions(df), id_column, "block")
        .select(*df.columns, F.explode(F.sequence(start_step, end_step)).alias("step"))
    )


def summarize_journeys(steps: DataFrame, *more: Column) -> DataFrame:
    """Return each journey's first and last touchpoint, session count and any extra aggregates.

    Intended as the ``summarize`` callback of :func:`assign_journeys`.
    """

    def extract_fields(struct_col: Column, **aliases: str) -> list[Column]:
        return [struct_col[field].alias(name) for name, field in aliases.items()]

    touch_cols = ("step", "session_id", "session_ts", "channel")
    first = F.min(F.struct(*touch_cols))
    last = F.max(F.struct(*touch_cols, "converted"))
    return steps.groupBy(*JOURNEY_KEY).agg(
        *extract_fields(
            first,
            first_session_id="session_id",
            started_at="session_ts",
            first_channel="channel",
        ),
        *extract_fields(
            last,
            last_session_id="session_id",
            ended_at="session_ts",
            last_channel="channel",
        ),
        *extract_fields(last, converted="converted"),
        F.count("*").alias("sessions"),
        *more,
    )
