"""Budget reallocation towards campaigns with a higher return on ad spend (ROAS)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.money import to_dollars
from clickledger.functions.rates import clamp
from clickledger.operators.joins import join_lookup
from clickledger.operators.ordering import with_running_totals
from clickledger.operators.totals import campaign_totals, order_measures
from clickledger.scratch import materialize

# Lower and upper bounds on the budget multiplier.
LEAST, MOST = 0.5, 2.0


def budget_reallocation(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Reallocate budgets to maximize each channel's revenue, assuming it scales with sqrt(spend).

    At the optimum, marginal revenue is equal across all campaigns that are not at a bound. Each
    budget is therefore multiplied by ``level * roas**2``, clamped to the bounds, with one
    ``level`` per channel chosen to spend the channel's total budget.
    """
    funded = campaigns.filter("budget_usd > 0").select(
        "campaign_id", "channel", "budget_usd"
    )
    totals = campaign_totals(funded, order_measures(orders, "campaign_id"))
    campaign_revenue = materialize(
        totals.select(*funded.columns, to_dollars("revenue"))
    )
    multiplier = F.when(F.col("revenue_usd") <= 0, LEAST).otherwise(
        F.coalesce(clamp(F.col("level") * _squared_roas(), LEAST, MOST), F.lit(MOST))
    )
    return join_lookup(
        campaign_revenue,
        materialize(_solve_channel_levels(campaign_revenue)),
        ["channel"],
    ).select(
        *campaign_revenue.columns,
        (F.col("budget_usd") * multiplier).alias("new_budget_usd"),
        (F.col("revenue_usd") * F.sqrt(multiplier)).alias("projected_revenue_usd"),
    )


def _squared_roas() -> Column:
    """Return the squared ROAS, to which the unclamped budget multiplier is proportional."""
    return (F.col("revenue_usd") / F.col("budget_usd")) ** 2


def _solve_channel_levels(campaign_revenue: DataFrame) -> DataFrame:
    """Solve for each channel's level; null if even the maximum budgets leave money unspent.

    Spend in excess of the original budgets is piecewise linear: ``fixed + rate * level``, with
    breakpoints where a campaign leaves its upper bound or reaches its lower bound. Running totals
    in descending level order give the excess at every breakpoint. The root is found by linear
    interpolation between the two breakpoints that bracket it.
    """
    budget = F.col("budget_usd")
    roas_squared = _squared_roas()

    def make_breakpoint(level: Column, fixed: float, rate: Column) -> Column:
        return F.struct(
            level.alias("level"), (budget * fixed).alias("fixed"), rate.alias("rate")
        )

    # The null-level breakpoint sorts first and sets the campaign's spend at the highest levels.
    revenue_breakpoints = F.array(
        make_breakpoint(F.lit(None), MOST - 1, F.lit(0.0)),
        make_breakpoint(MOST / roas_squared, -MOST, budget * roas_squared),
        make_breakpoint(LEAST / roas_squared, LEAST, -budget * roas_squared),
    )
    no_revenue_breakpoints = F.array(
        make_breakpoint(F.lit(None).cast("double"), LEAST - 1, F.lit(0.0))
    )
    campaign_breakpoints = F.when(
        F.col("revenue_usd") > 0, revenue_breakpoints
    ).otherwise(no_revenue_breakpoints)
    breakpoints = campaign_revenue.select(
        "channel", "campaign_id", F.inline(campaign_breakpoints)
    )
    running_totals = with_running_totals(
        breakpoints,
        [F.desc_nulls_first("level"), "campaign_id"],
        {"fixed": F.col("fixed"), "rate": F.col("rate")},
        within=["channel"],
    )
    fraction = "-under.excess / (over.excess - under.excess)"
    return (
        running_totals.selectExpr(
            "channel", "level", "fixed_so_far + rate_so_far * level as excess"
        )
        .groupBy("channel")
        .agg(
            F.expr("min(struct(level, excess)) filter (where excess > 0)").alias(
                "over"
            ),
            F.expr("max(struct(level, excess)) filter (where excess <= 0)").alias(
                "under"
            ),
        )
        .selectExpr(
            "channel", f"under.level + (over.level - under.level) * {fraction} as level"
        )
    )
