"""Cross-session visitor reports. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.money import to_dollars
from clickledger.operators.calendar import truncate_to_month
from clickledger.operators.joins import join_many_to_one
from clickledger.operators.journeys import (
    JOURNEY_KEY,
    explode_journey_steps,
    hours_between,
    assign_journeys,
    with_visitors,
)
from clickledger.operators.ordering import (
    first_per_key,
    histogram_median,
    with_running_totals,
)
from clickledger.operators.totals import (
    union_and_sum,
    order_measures,
    orders_per_session,
    union_by_name,
    sum_columns,
)
from clickledger.scratch import materialize, stage_as_parquet
from clickledger.session import halve_shuffle_partition_size, scale_partitions_for_rows

ATTRIBUTION_MODELS = ("first_touch", "last_touch", "linear", "time_decay", "position")

# Time-decay model: a touch gets half the weight of one that occurs this many hours later.
HALF_LIFE_HOURS = 168
# Position-based model: the first and last touches each get this share of the credit.
END_SHARE = 0.4


def order_touches(
    sessions: DataFrame, orders: DataFrame, visitors: DataFrame
) -> DataFrame:
    """Return each order's touches, with one credit share column per attribution model.

    Touches are the sessions in a journey up to and including the order's session. An order with
    no matching session gets one touch with a null ``session_id`` and the order's own channel and
    campaign. The joins are skew-aware: very long journeys and sessions with very many orders are
    spread across tasks. Sessions that lead to no order are dropped during journey assignment, so
    they never reach the downstream joins.
    """
    order_session_ids = first_per_key(orders.select("session_id"), ["session_id"])
    order_flags = order_session_ids.withColumn("ordered", F.lit(True))
    visits = with_visitors(sessions, visitors).join(order_flags, "session_id", "left")
    with scale_partitions_for_rows(sessions.sparkSession, sessions.count()):
        steps = assign_journeys(visits, skewed_like=visitors, until=F.col("ordered"))
    steps = stage_as_parquet(steps, "journeys")
    last_touches = steps.filter("ordered").selectExpr(
        "session_id", "journey", "step as last_step", "session_ts as last_ts"
    )
    order_details = orders.select(
        "order_id", "session_id", "channel", "campaign_id", "revenue_usd"
    )
    order_details = materialize(
        join_many_to_one(
            order_details.distinct(), last_touches, ["session_id"], skewed_like=orders
        )
    )

    decay_weight = F.pow(0.5, hours_between("session_ts", "last_ts") / HALF_LIFE_HOURS)
    order_steps = explode_journey_steps(
        order_details.drop("session_id", "channel", "campaign_id"), "order_id"
    )
    step_details = steps.select(
        "step", "session_id", "session_ts", "channel", "campaign_id"
    )
    touches = join_many_to_one(order_steps, step_details, ["step"]).withColumn(
        "weight", decay_weight
    )
    touches = stage_as_parquet(touches, "order-touches")
    weight_totals = touches.groupBy("order_id").agg(
        F.sum("weight").alias("all_weights")
    )
    touch_count = F.col("last_step") - F.col("journey") + 1
    is_first = F.col("step") == F.col("journey")
    is_last = F.col("step") == F.col("last_step")
    position_share = (
        F.when(touch_count < 3, 1 / touch_count)
        .when(is_first | is_last, END_SHARE)
        .otherwise((1 - 2 * END_SHARE) / (touch_count - 2))
    )
    shares = (
        is_first,
        is_last,
        1 / touch_count,
        F.col("weight") / F.col("all_weights"),
        position_share,
    )
    output_cols = ["order_id", "revenue_usd", "channel", "campaign_id"]
    matched_touches = join_many_to_one(touches, weight_totals, ["order_id"]).select(
        *output_cols,
        "session_id",
        *[
            share.cast("double").alias(model)
            for model, share in zip(ATTRIBUTION_MODELS, shares)
        ],
    )
    unmatched_orders = order_details.filter("journey is null").select(output_cols)
    return union_by_name(
        [
            matched_touches,
            unmatched_orders.withColumns(dict.fromkeys(ATTRIBUTION_MODELS, F.lit(1.0))),
        ]
    )


def attribution_by_model(touches: DataFrame) -> DataFrame:
    """Aggregate credited orders and revenue by attribution model, channel and campaign."""
    id_cols = ["channel", "campaign_id", "revenue_usd"]
    return (
        touches.unpivot(id_cols, list(ATTRIBUTION_MODELS), "model", "share")
        .groupBy("model", "channel", "campaign_id")
        .agg(
            F.sum("share").alias("credited_orders"),
            F.sum(F.col("share") * F.col("revenue_usd")).alias("credited_revenue_usd"),
        )
    )


def conversion_paths(
    sessions: DataFrame, orders: DataFrame, visitors: DataFrame
) -> DataFrame:
    """Compute journey count, conversion rate, time to convert and revenue per channel path.

    Consecutive repeats of a channel are collapsed. ``median_hours`` covers converted journeys
    only. It is derived from cumulative counts, so no single task holds every duration for the
    most common path.
    """
    session_revenue = orders_per_session(orders).drop("order_count")
    visits = with_visitors(sessions, visitors).join(
        session_revenue, "session_id", "left"
    )
    # Halve the partition size because each task sorts twice: to assign journeys and to group them.
    with scale_partitions_for_rows(
        sessions.sparkSession, sessions.count()
    ), halve_shuffle_partition_size(sessions.sparkSession):
        journeys = assign_journeys(visits, _journey_paths, skewed_like=visitors)
    hours_to_convert = F.when(
        F.col("converted"), hours_between("started_at", "ended_at")
    )
    histogram = journeys.groupBy("path", hours_to_convert.alias("hours")).agg(
        F.count("*").alias("journeys"),
        F.count_if("converted").alias("conversions"),
        *sum_columns("sessions", "revenue_cents"),
    )
    cumulative_histogram = with_running_totals(
        histogram, ["hours"], {"timed": F.col("conversions")}, within=["path"]
    )
    return cumulative_histogram.groupBy("path").agg(
        *sum_columns("journeys", "sessions", "conversions"),
        (F.sum("conversions") / F.sum("journeys")).alias("cvr"),
        (F.sum("revenue_cents") / 100).alias("revenue_usd"),
        histogram_median("hours", "timed").alias("median_hours"),
    )


def _journey_paths(steps: DataFrame) -> DataFrame:
    """Return each journey's path, session count, conversion flag, time range and revenue."""
    channel_change = F.when(
        ~F.equal_null("came_from", "channel"), F.struct("step", "channel")
    )
    return steps.groupBy(*JOURNEY_KEY).agg(
        F.array_join(
            F.sort_array(F.collect_list(channel_change))["channel"], " > "
        ).alias("path"),
        F.count("*").alias("sessions"),
        F.max("converted").alias("converted"),
        F.min("session_ts").alias("started_at"),
        F.max("session_ts").alias("ended_at"),
        *sum_columns("revenue_cents"),
    )


def customer_cohorts(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Compute retention, revenue and margin per cohort by months since the first order.

    Cohorts are defined by the month, channel and discount status of each customer's first order.
    Orders without a known visitor are excluded.
    """
    cohort_cols = ["cohort_month", "channel", "discounted"]
    max_order_date = orders.agg(F.max("order_date")).first()[0]
    deduped_orders = first_per_key(orders, ["order_id"])
    visitor_orders = join_many_to_one(
        deduped_orders, visitors, ["session_id"], orders
    ).filter("visitor_id is not null")
    order_struct = F.struct(
        "order_date", "order_id", "channel", F.expr("discount_pct > 0 as discounted")
    )
    first_order = F.min(F.min("origin")).over(Window.partitionBy("visitor_id"))
    sum_exprs = sum_columns("orders", "revenue_cents", "gross_margin_cents")
    cohort_activity = (
        order_measures(
            visitor_orders,
            "visitor_id",
            truncate_to_month("order_date"),
            order_struct.alias("origin"),
        )
        .groupBy("visitor_id", "month_start")
        .agg(first_order.alias("origin"), *sum_exprs)
        .select(
            "*", "origin.*", F.trunc("origin.order_date", "month").alias("cohort_month")
        )
        .withColumn(
            "month_no", F.months_between("month_start", "cohort_month").cast("int")
        )
        .groupBy(*cohort_cols, "month_no")
        .agg(F.count("*").alias("buyers"), *sum_exprs)
    )
    cohort_activity = materialize(cohort_activity)
    max_month_no = F.months_between(
        F.trunc(F.lit(max_order_date), "month"), "cohort_month"
    ).cast("int")
    month_no = F.explode(F.sequence(F.lit(0), max_month_no)).alias("month_no")
    cumulative_window = Window.partitionBy(*cohort_cols).orderBy("month_no")
    cohort_size = F.first("buyers").over(cumulative_window)
    cumulative_margin = F.sum("gross_margin_cents").over(cumulative_window) / 100
    month_spine = cohort_activity.filter("month_no = 0").select(*cohort_cols, month_no)
    return union_and_sum(
        [cohort_activity, month_spine], [*cohort_cols, "month_no"]
    ).select(
        *cohort_cols,
        "month_no",
        cohort_size.alias("customers"),
        "buyers",
        "orders",
        to_dollars("revenue"),
        to_dollars("gross_margin"),
        (F.col("buyers") / cohort_size).alias("retention"),
        (cumulative_margin / cohort_size).alias("margin_per_customer_usd"),
    )
