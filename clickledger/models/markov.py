"""Markov chain attribution of conversions to channels by removal effect."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.journeys import assign_journeys, with_visitors
from clickledger.operators.totals import session_counts
from clickledger.scratch import stage_as_parquet

_EFFECTS_SCHEMA = "channel string, removal_effect double, attributed_conversions double"


def markov_attribution(sessions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Compute each channel's removal effect in a first-order Markov chain.

    The chain covers all journeys, converted or not, and is solved from one transition count per
    pair of channels. The removal effect is the share of conversions that would be lost if every
    journey failed on reaching the channel. Conversions are attributed in proportion to it. Both
    values are null if no journey converted.
    """
    touchpoints = assign_journeys(
        with_visitors(sessions, visitors), skewed_like=visitors
    )
    touchpoints = stage_as_parquet(
        touchpoints.select("journey", "came_from", "channel", "converted"), "moves"
    )
    transitions = session_counts(touchpoints, "came_from", "channel")
    journey_counts = touchpoints.groupBy("channel").agg(
        F.count_distinct("journey").alias("journeys")
    )
    return journey_counts.join(
        transitions.groupBy().applyInPandas(_compute_removal_effects, _EFFECTS_SCHEMA),
        "channel",
    )


def _compute_removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """Compute removal effects from P(reaching the channel) * P(converting from the channel)."""
    target_indices, channels = pd.factorize(moves["channel"], sort=True)
    # The start state has no channel and maps to the last row.
    counts = np.zeros((len(channels) + 1, len(channels)))
    counts[channels.get_indexer(moves["came_from"]), target_indices] = moves["sessions"]
    sessions = counts.sum(axis=0)
    conversions = np.bincount(target_indices, moves["conversions"])

    fundamental_matrix = np.linalg.inv(
        np.eye(len(channels)) - counts[:-1] / sessions[:, None]
    )
    expected_reach = counts[-1] @ fundamental_matrix / fundamental_matrix.diagonal()
    can_convert = conversions > 0
    while (
        expanded := can_convert | (counts[:-1] @ can_convert > 0)
    ).sum() > can_convert.sum():
        can_convert = expanded
    lost_conversions = np.where(
        can_convert, expected_reach * (fundamental_matrix @ (conversions / sessions)), 0
    )
    total_conversions = conversions.sum() or np.nan
    return pd.DataFrame(
        {
            "channel": channels,
            "removal_effect": lost_conversions / total_conversions,
            "attributed_conversions": total_conversions
            * lost_conversions
            / (lost_conversions.sum() or np.nan),
        }
    )
