"""Exact quantiles for groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import Groups, Span, running_sum


def compute_exact_quantiles(
    df: DataFrame,
    group_stats: Groups,
    value_col: str,
    probabilities: Sequence[Fraction],
) -> DataFrame:
    """Return a ``quantiles`` array per group, holding the value at rank ceil(p * n) for each probability p.

    Only a histogram of the values is sorted, so ``group_stats`` should be measured by distinct values.
    """
    histogram = df.groupBy(*group_stats.keys, value_col).agg(F.count("*").alias("n"))
    cumulative_counts = group_stats.scan(
        histogram,
        [value_col],
        reached=running_sum(F.col("n")),
        size=running_sum(F.col("n"), Span.ALL),
    )
    quantile_exprs = (
        F.min(
            F.when(
                F.col("reached") * probability.denominator
                >= F.col("size") * probability.numerator,
                F.col(value_col),
            )
        )
        for probability in probabilities
    )
    return cumulative_counts.groupBy(*group_stats.keys).agg(
        F.array(*quantile_exprs).alias("quantiles")
    )
