"""K-means clustering of sessions into engagement segments.

Sessions with the same duration and page count are aggregated into one weighted point, and each
iteration is a single aggregation over these points. MLlib's KMeans is not used because its random
initialization ignores the weights and depends on the partitioning, so results are not reproducible.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickledger.errors import ConvergenceError
from clickledger.functions.rates import cvr
from clickledger.operators.totals import session_counts, sum_columns
from clickledger.scratch import materialize

log = logging.getLogger(__name__)

SEGMENTS = 4

# Convergence threshold: stop when an iteration reassigns at most this share of sessions.
SETTLED_SHARE = 0.005
MOST_STEPS = 1000

_MEASURES = ("session_duration_s", "pages_viewed")
_AXES = tuple(f"ln({name})" for name in _MEASURES)


@dataclass(frozen=True)
class Segmentation:
    """Centroids in log duration and log pages, and the standard deviation that scales each axis."""

    centres: Sequence[Sequence[float]]
    spreads: Sequence[float]

    def nearest(self) -> Column:
        """Return a struct of the nearest centroid's squared ``distance`` and ``segment`` number."""
        candidates = ", ".join(
            f"struct({self._distance(centroid)} as distance, {segment_id} as segment)"
            for segment_id, centroid in enumerate(self.centres, start=1)
        )
        return F.expr(f"array_min(array({candidates}))")

    def segment(self) -> Column:
        """Return a session's segment, or null unless its duration and page count are positive."""
        return F.when(_has_valid_features(), self.nearest()["segment"]).alias("segment")

    def _distance(self, centroid: Sequence[float]) -> str:
        terms = zip(_AXES, centroid, self.spreads)
        return " + ".join(
            f"pow(({axis} - {coord}d) / {stddev}d, 2)" for axis, coord, stddev in terms
        )


def assign_engagement_segments(sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions and assign each to a segment, numbered by ascending duration."""
    features = _select_session_features(sessions)
    points = _build_weighted_points(features)
    segmentation = _fit_kmeans(points)
    for profile in sorted(_summarize_segments(points, segmentation).collect()):
        log.info("engagement %s", profile.asDict())
    return features.select("session_id", "converted", segmentation.segment())


def segment_profiles(sessions: DataFrame) -> DataFrame:
    """Return each segment's size, conversion rate, and geometric mean duration and page count."""
    points = _build_weighted_points(_select_session_features(sessions))
    return _summarize_segments(points, _fit_kmeans(points))


def _select_session_features(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", "converted", *_MEASURES).distinct()


def _has_valid_features() -> Column:
    return (F.col("session_duration_s") > 0) & (F.col("pages_viewed") > 0)


def _build_weighted_points(visits: DataFrame) -> DataFrame:
    return materialize(session_counts(visits.filter(_has_valid_features()), *_MEASURES))


def _weighted_mean_sql(value: str) -> str:
    """Build SQL for the session-weighted mean, rounded so summation order doesn't affect reruns."""
    return f"round(sum(sessions * {value}) / sum(sessions), 10)"


def _summarize_segments(points: DataFrame, segmentation: Segmentation) -> DataFrame:
    duration, pages = (F.exp(F.expr(_weighted_mean_sql(axis))) for axis in _AXES)
    return (
        points.groupBy(segmentation.segment())
        .agg(
            *sum_columns("sessions", "conversions"),
            duration.alias("typical_duration_s"),
            pages.alias("typical_pages"),
        )
        .withColumn("cvr", cvr())
    )


def _fit_kmeans(points: DataFrame) -> Segmentation:
    """Run Lloyd's algorithm, reseeding an empty cluster at the point farthest from its centroid."""
    previous = current = _init_centroids(points)
    for iteration in range(MOST_STEPS):
        cluster_stats = _compute_cluster_stats(points, current, previous)
        centroids = [row.centre for row in cluster_stats]
        reseed_candidates = [row.farthest for row in cluster_stats if row.points > 1]
        if len(centroids) < SEGMENTS and reseed_candidates:
            centroids.append(max(reseed_candidates).point)
        elif not cluster_stats or (iteration > 0 and _has_converged(cluster_stats)):
            return current
        previous = current
        current = Segmentation(sorted(centroids), current.spreads)
    raise ConvergenceError(
        f"the engagement segments still moved after {MOST_STEPS} steps"
    )


def _init_centroids(points: DataFrame) -> Segmentation:
    means = points.selectExpr(
        *[f"zeroifnull({_weighted_mean_sql(axis)})" for axis in _AXES]
    ).first()
    variances = points.selectExpr(
        *[_weighted_mean_sql(f"pow({x} - {m}d, 2)") for x, m in zip(_AXES, means)]
    )
    stddevs = [(variance or 1.0) ** 0.5 for variance in variances.first()]
    axis_bounds = [
        (mean - stddev, mean + stddev) for mean, stddev in zip(means, stddevs)
    ]
    return Segmentation(list(product(*axis_bounds)), stddevs)


def _compute_cluster_stats(
    points: DataFrame, current: Segmentation, previous: Segmentation
) -> list[Row]:
    """Collect one row of statistics per non-empty cluster, sorted by segment number."""
    assignments = points.withColumns(
        {"now": current.nearest(), "before": previous.nearest()}
    )
    cluster_stats = assignments.groupBy("now.segment").agg(
        F.expr(f"array({', '.join(map(_weighted_mean_sql, _AXES))})").alias("centre"),
        F.expr(f"max(struct(now.distance, array({', '.join(_AXES)}) as point))").alias(
            "farthest"
        ),
        F.count("*").alias("points"),
        F.sum("sessions").alias("sessions"),
        F.expr("sum(if(now.segment = before.segment, 0, sessions))").alias("newcomers"),
    )
    return sorted(cluster_stats.collect())


def _has_converged(cluster_stats: Sequence[Row]) -> bool:
    """Check that reassignments are within the threshold and segments are in centroid order."""
    segment_order = [
        row.segment for row in sorted(cluster_stats, key=lambda row: row.centre)
    ]
    reassigned_share = sum(row.newcomers for row in cluster_stats) / sum(
        row.sessions for row in cluster_stats
    )
    return reassigned_share <= SETTLED_SHARE and segment_order == list(
        range(1, len(cluster_stats) + 1)
    )
