"""Customer segmentation: k-means over recency, order count and revenue (RFM)."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.lines import all_not_null, is_purchase
from starmart.operators.customers import (
    compute_customer_measures,
    filter_identified_sales,
)

# These are log-transformed; otherwise the few largest accounts would occupy all but one of the segments.
MEASURES = ("recency_days", "n_invoices", "revenue")


@dataclass(frozen=True)
class SegmentModel:
    """The mean and standard deviation of each log-transformed measure, and the centroids in standardized space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return a customer's standardized features. A measure with zero variance is set to 0."""
        return [
            (F.log1p(measure) - mean) / stddev if stddev else F.lit(0.0)
            for measure, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]


def compute_rfm_measures(lines: DataFrame) -> DataFrame:
    """Compute each customer's RFM measures from invoiced purchases with a positive price."""
    paid_lines = filter_identified_sales(lines).filter(
        is_purchase() & all_not_null("invoice_no") & (F.col("unit_price") > 0)
    )
    return compute_customer_measures(paid_lines)


def fit_segments(
    customers: DataFrame, n_segments: int = 4, seed: int = 1
) -> SegmentModel:
    """Fit the feature scaling and centroids. If no measure varies, the model has a single segment."""
    log_cols = [F.log1p(measure) for measure in MEASURES]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    ).first()
    base_model = SegmentModel(means, stddevs, [[0.0] * len(MEASURES)])
    if not any(stddevs):
        return base_model
    features = customers.select(
        array_to_vector(F.array(*base_model.point())).alias("features")
    )
    centres = (
        KMeans(k=n_segments, tol=0.02, maxIter=50, seed=seed)
        .fit(features)
        .clusterCenters()
    )
    # Number the segments by revenue so that their meaning is stable across fits.
    return replace(
        base_model,
        centres=sorted(
            (centre.tolist() for centre in centres), key=lambda centre: centre[-1]
        ),
    )


def assign_segments(model: SegmentModel, customers: DataFrame) -> DataFrame:
    """Assign each existing or new customer the ``segment`` with the nearest centroid."""
    features = model.point()
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centre))
            for centre in model.centres
        )
    )
    return customers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
