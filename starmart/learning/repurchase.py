"""Repurchase probability: logistic regression on each customer's purchase recency and frequency.

The model is trained on snapshots at earlier cutoff dates whose outcomes are already known, so no data leaks from the
prediction period.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import invoice_day
from starmart.functions.lines import all_not_null, is_purchase
from starmart.sources.scratch import materialize

HORIZON_DAYS = 60

# Training cutoffs, in days before the latest date whose outcome is known.
_TRAINING_OFFSETS = (0, 30, 60)
_HALF_LIFE_DAYS = 90
_FEATURES = ("recency", "rate", "recent_visits")


@dataclass(frozen=True)
class RepurchaseModel:
    """Fitted coefficients. The log odds of a repurchase are the intercept plus the weighted sum of the features."""

    intercept: float
    weights: dict[str, float]


def get_purchase_days(lines: DataFrame) -> DataFrame:
    """Return each ``customer_id`` and ``day`` with a purchase, materialized for reuse by fitting and scoring."""
    purchases = lines.filter(
        is_purchase() & all_not_null("customer_id", "invoice_date")
    )
    return materialize(
        purchases.select("customer_id", invoice_day().alias("day")).distinct()
    )


def fit_repurchase(days: DataFrame, as_of: date) -> RepurchaseModel:
    """Fit the model on the purchase days before ``as_of``."""
    cutoffs = [as_of - timedelta(HORIZON_DAYS + offset) for offset in _TRAINING_OFFSETS]
    examples = _build_customer_snapshots(
        days.filter(F.col("day") < as_of), cutoffs
    ).select(*_FEATURES, "bought_again")
    # Add one neutral example per class so that a short or single-class history still gives a conservative model.
    neutral = days.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in _FEATURES), F.col("id") == 1
    )
    training = materialize(examples.union(neutral)).select(
        array_to_vector(F.array(*_FEATURES)).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    fitted = LogisticRegression(regParam=0.005, tol=1e-4).fit(training)
    return RepurchaseModel(
        fitted.intercept, dict(zip(_FEATURES, fitted.coefficients.toArray().tolist()))
    )


def score_repurchase(model: RepurchaseModel, days: DataFrame, as_of: date) -> DataFrame:
    """Return the repurchase ``probability`` and ``bought_again`` label for each customer seen before ``as_of``."""
    log_odds = model.intercept + sum(
        weight * F.col(feature) for feature, weight in model.weights.items()
    )
    probability = F.round(1 / (1 + F.exp(-log_odds)), 6)
    return _build_customer_snapshots(days, [as_of]).select(
        "customer_id", "bought_again", probability.alias("probability")
    )


def _build_customer_snapshots(days: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute the features and label at each cutoff date for every customer with a purchase before it."""
    age = F.datediff("stand", "day")
    past_age = F.when(age > 0, age)
    snapshots = (
        days.withColumn("stand", F.explode(F.lit(list(cutoffs))))
        .groupBy("customer_id", "stand")
        .agg(
            F.log1p(F.min(past_age)).alias("recency"),
            F.log(F.count(past_age) / (F.max(past_age) + HORIZON_DAYS)).alias("rate"),
            F.log1p(F.sum(F.pow(0.5, past_age / _HALF_LIFE_DAYS))).alias(
                "recent_visits"
            ),
            F.bool_or(age.between(1 - HORIZON_DAYS, 0)).alias("bought_again"),
        )
    )
    return snapshots.filter(all_not_null("recency"))
