"""Attribute visits to the campaigns that were active on the visit date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.ids import SESSION_IDS
from clickledger.functions.rates import is_paid
from clickledger.operators.calendar import (
    collect_distinct_dates,
    is_live_on,
    explode_active_dates,
)
from clickledger.operators.joins import fits_broadcast, join_lookup
from clickledger.operators.ordering import number_rows
from clickledger.scratch import materialize


def credit_visits(
    visits: DataFrame,
    campaigns: DataFrame,
    as_of_run: bool = False,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Add ``live_campaigns``, ``campaign_id`` and ``discount_pct`` to each visit.

    Given the n campaigns active on its channel and date, sorted by id, a paid visit is assigned the
    one at index ``visit_id mod n``, so the split is even and deterministic. Other visits get no
    campaign or discount. ``as_of_run`` excludes campaigns added after the visit's ``run_date``.

    Visits are never joined to all n candidates, since n grows with the size of the shop. Pass the
    visit ``dates``, if known, to avoid an extra scan.
    """
    pool = ["channel", "session_date"]
    paid_visits = visits.filter(is_paid())
    dates = (
        collect_distinct_dates(paid_visits, "session_date") if dates is None else dates
    )
    candidates = explode_active_dates(
        campaigns.filter(is_paid()), dates, "session_date"
    )
    if as_of_run:
        pool.append("run_date")
        # Safe to broadcast: distinct date pairs are bounded by the date range, not by traffic.
        run_dates = F.broadcast(
            paid_visits.select("session_date", "run_date").distinct()
        )
        added_by_run_date = F.coalesce("added_on", "run_date") <= F.col("run_date")
        candidates = candidates.join(run_dates, "session_date").filter(
            added_by_run_date
        )
    candidates = candidates.select(*pool, "campaign_id", "discount_pct")

    assign_campaigns = (
        _assign_by_broadcast if fits_broadcast(candidates) else _assign_by_index_join
    )
    return assign_campaigns(visits, candidates, pool).select(
        *visits.columns,
        F.zeroifnull("live_campaigns").alias("live_campaigns"),
        "campaign_id",
        F.zeroifnull("discount_pct").alias("discount_pct"),
    )


def with_campaign_terms(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the campaign's dates, channel (``offered_on``) and discount (``offered_pct``)."""
    campaign_terms = campaigns.select(
        "campaign_id",
        "start_date",
        "end_date",
        F.col("channel").alias("offered_on"),
        F.col("discount_pct").alias("offered_pct"),
    )
    return join_lookup(sessions, campaign_terms, ["campaign_id"])


def reattribute_sessions(sessions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the stored sessions, deduplicated, with their correct campaign and discount.

    Valid attributions are kept and use that campaign's discount. Other paid sessions are attributed
    like visits, by session number. ``corrected`` flags rows that differ from the stored values.
    """
    session_cols = ["session_id", "session_date", "channel"]
    attribution = F.struct("campaign_id", "discount_pct")
    enriched = with_campaign_terms(
        sessions.select(*session_cols, "campaign_id", attribution.alias("stored")),
        campaigns,
    )
    is_valid = (
        is_paid()
        & F.equal_null("offered_on", "channel")
        & is_live_on(F.col("session_date"))
    )
    resolved = enriched.filter(is_valid | ~is_paid()).withColumns(
        {
            "campaign_id": F.when(is_valid, F.col("campaign_id")),
            "discount_pct": F.when(is_valid, F.col("offered_pct")).otherwise(0.0),
        }
    )
    visit_id = F.zeroifnull(SESSION_IDS.number()).alias("visit_id")
    unattributed = materialize(
        enriched.filter(is_paid() & ~is_valid)
        .select(*session_cols, "stored", visit_id)
        .distinct()
    )
    return (
        resolved.unionByName(
            credit_visits(unattributed, campaigns), allowMissingColumns=True
        )
        .withColumn("corrected", attribution != F.col("stored"))
        .select(*session_cols, "campaign_id", "discount_pct", "corrected")
        .distinct()
    )


def _assign_by_broadcast(
    visits: DataFrame, candidates: DataFrame, pool: list[str]
) -> DataFrame:
    """Assign from a small candidate set by broadcasting sorted arrays, without shuffling visits."""
    candidate_arrays = candidates.groupBy(*pool).agg(
        F.count("*").alias("live_campaigns"),
        F.sort_array(F.collect_list(F.struct("campaign_id", "discount_pct"))).alias(
            "offers"
        ),
    )
    selected = F.get("offers", F.pmod("visit_id", "live_campaigns").cast("int"))
    return visits.join(F.broadcast(candidate_arrays), pool, "left").withColumns(
        {
            "campaign_id": selected["campaign_id"],
            "discount_pct": selected["discount_pct"],
        }
    )


def _assign_by_index_join(
    visits: DataFrame, candidates: DataFrame, pool: list[str]
) -> DataFrame:
    """Assign from a candidate set of any size by joining each visit on a computed row index."""
    indexed_candidates = number_rows(candidates, [*pool, "campaign_id"], "slot")
    # One row per paid channel and date, so this side can always be broadcast.
    pool_offsets = indexed_candidates.groupBy(*pool).agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("live_campaigns")
    )
    # Give each visit without candidates its own negative slot to avoid null-key skew.
    unmatched_slot = -F.pmod("visit_id", F.lit(2**62))
    slot = F.coalesce(
        F.col("first_slot") + F.pmod("visit_id", "live_campaigns"), unmatched_slot
    )
    indexed_visits = visits.join(F.broadcast(pool_offsets), pool, "left").withColumn(
        "slot", slot
    )
    return indexed_visits.join(
        indexed_candidates.select("slot", "campaign_id", "discount_pct"), "slot", "left"
    )
