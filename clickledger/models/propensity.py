"""Conversion propensity scoring for sessions."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher, VectorSlicer
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.totals import session_counts, sum_columns
from clickledger.scratch import materialize

HELD_OUT_DAYS = 28

_CATEGORICAL_FEATURES = ("channel", "device", "country")
FEATURES = (
    *_CATEGORICAL_FEATURES,
    "discount_pct",
    "session_duration_s",
    "pages_viewed",
)

# Values above these bounds indicate a stuck timer or a crawler rather than real engagement.
_FEATURE_UPPER_BOUNDS = {"session_duration_s": 7200, "pages_viewed": 100}

# Each numeric feature has a log-scale trend term and a bucket term. Buckets are hashed as strings,
# so each gets a coefficient without a fixed bucket list. Out-of-range values keep their bucket but
# use an indicator instead of the trend term.
_TERMS = {
    "offer_trend": "signum(discount_pct) * log1p(10 * abs(discount_pct))",
    "offer_band": "string(discount_pct)",
} | {
    f"{name}_{term}": expression
    for name, upper_bound in _FEATURE_UPPER_BOUNDS.items()
    for term, expression in (
        (
            "trend",
            f"if({name} between 1 and {upper_bound}, rint(3 * log1p({name})) / 3, 0)",
        ),
        ("band", f"string(rint(3 * log1p(greatest({name}, 0))))"),
        (
            "range",
            f"case when {name} > {upper_bound} then 'extreme' when {name} > 0 then 'plausible' end",
        ),
    )
}

_NUM_HASHED_FEATURES = 1 << 18
# Precision of the normal prior on each weight (L2 regularization), which stabilizes rare values.
_PRIOR_PRECISION = 2.0


@dataclass(frozen=True)
class PropensityModel:
    """A logistic model: the log-odds are ``intercept`` plus ``weights`` times the hashed terms."""

    intercept: float
    weights: np.ndarray

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add a non-null conversion ``probability`` column. Requires the ``FEATURES`` columns."""
        weighted = ElementwiseProduct(
            scalingVec=DenseVector(self.weights),
            inputCol="features",
            outputCol="effects",
        ).transform(_hash_features(_with_terms(sessions)))
        contributions = F.unwrap_udt("effects")["values"]
        log_odds = F.aggregate(
            contributions, F.lit(self.intercept), lambda acc, x: acc + x
        )
        return weighted.select(
            *sessions.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
        )


def _with_terms(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {name: F.expr(expression) for name, expression in _TERMS.items()}
    )


def _hash_features(df: DataFrame) -> DataFrame:
    columns = [*_CATEGORICAL_FEATURES, *_TERMS]
    hasher = FeatureHasher(
        inputCols=columns, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(df)


def fit_propensity(sessions: DataFrame) -> PropensityModel:
    """Fit a logistic regression of ``converted`` on ``FEATURES`` without dropping rare values.

    Sessions with identical terms and labels are pre-aggregated into weighted examples, so training
    iterates over those rather than over individual sessions.
    """
    counts = materialize(
        session_counts(
            _with_terms(sessions), *_CATEGORICAL_FEATURES, *_TERMS, "converted"
        )
    )
    session_count, conversions = counts.agg(
        *sum_columns("sessions", "conversions")
    ).first()
    weights = np.zeros(_NUM_HASHED_FEATURES)
    if conversions in (0, session_count):
        return PropensityModel(
            math.log((conversions + 1) / (session_count - conversions + 1)), weights
        )

    examples = _hash_features(counts).withColumn(
        "label", F.col("converted").cast("double")
    )
    # Dropping unused hash buckets speeds up each iteration without changing the result.
    used_mask = (
        examples.select(Summarizer.numNonZeros(F.col("features"))).first()[0].toArray()
        > 0
    )
    slicer = VectorSlicer(
        inputCol="features", outputCol="used", indices=np.flatnonzero(used_mask)
    )
    regression = LogisticRegression(
        featuresCol="used",
        weightCol="sessions",
        regParam=_PRIOR_PRECISION / session_count,
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(slicer.transform(examples))
    # Round away floating-point noise from Spark's summation order to keep reruns reproducible.
    weights[used_mask] = model.coefficients.toArray().round(4)
    return PropensityModel(round(model.intercept, 4), weights)


def conversion_propensity(sessions: DataFrame) -> DataFrame:
    """Score sessions in the last ``HELD_OUT_DAYS`` with a model trained on all earlier sessions."""
    output_cols = ["session_id", "session_date", "converted"]
    max_date = sessions.agg(F.max("session_date")).first()[0]
    is_train = F.col("session_date") <= F.date_sub(F.lit(max_date), HELD_OUT_DAYS)
    examples = sessions.select(*output_cols, *FEATURES)
    model = fit_propensity(examples.filter(is_train).distinct())
    return model.score(examples.filter(~is_train).distinct()).select(
        *output_cols, "probability"
    )
