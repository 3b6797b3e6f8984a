"""Combined data quality report for the warehouse tables, to run after each load or daily run."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.money import total
from clickledger.operators.calendar import date_literal
from clickledger.operators.totals import union_by_name
from clickledger.quality import keys, runs, values


def health_report(
    campaigns: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    products: DataFrame,
    since: date | None = None,
) -> DataFrame:
    """Return one row per check with its ``findings`` count and the ``unit`` being counted.

    Each check is named after the query that lists its findings. If ``since`` is given, only sessions
    and orders dated on or after it are checked, and the sequence check covers ids assigned since then.
    """
    sessions_for_gap_check = sessions
    if since:
        start_date = date_literal(since)
        sessions_for_gap_check = sessions.filter(F.col("loaded_on") >= start_date)
        sessions = sessions.filter(F.col("session_date") >= start_date)
        orders = orders.filter(F.col("order_date") >= start_date)
    out_of_domain = values.domain_violations(
        campaigns, sessions, orders, channels, products
    )
    margins = values.margin_rate_bounds(orders)
    checks = [
        _count_findings("duplicate_keys", "ids", keys.duplicate_keys(sessions, orders)),
        _count_findings(
            "fk_orphans",
            "rows",
            keys.fk_orphans(campaigns, sessions, orders),
            "orphan_rows",
        ),
        _count_findings(
            "conversion_order_gaps",
            "sessions",
            keys.conversion_order_gaps(sessions, orders),
        ),
        _count_findings(
            "id_sequence_gaps",
            "ids",
            keys.id_sequence_gaps(sessions_for_gap_check),
            "missing",
        ),
        _count_findings("domain_violations", "values", out_of_domain, "violations"),
        _count_findings(
            "order_reconcile", "orders", values.order_reconcile(orders, sessions)
        ),
        _count_findings(
            "attribution_violations",
            "sessions",
            values.attribution_violations(sessions, campaigns),
        ),
        _count_findings(
            "margin_rate_bounds",
            "orders",
            margins,
            F.col("below_band") + F.col("above_band"),
        ),
        _count_findings(
            "daily_summary", "runs", runs.daily_summary(sessions, orders).filter("torn")
        ),
    ]
    return union_by_name(checks).withColumn("passed", F.col("findings") == 0)


def _count_findings(
    name: str, unit: str, results: DataFrame, count_column: str | Column | None = None
) -> DataFrame:
    """Count a check's result rows, or sum ``count_column`` if they are already aggregated."""
    findings = F.count("*") if count_column is None else total(count_column)
    return results.agg(
        F.lit(name).alias("check_name"),
        findings.alias("findings"),
        F.lit(unit).alias("unit"),
    )
