"""Weekly demand forecasts per product, using exponential smoothing with parameters tuned by backtesting.

Wholesale demand is lumpy, and one bulk order would dominate a simple average, so smoothing is applied to the square
roots of the weekly units. The half-life and scale factor are shared by all products and chosen to minimize the
absolute error over recent backtests.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import total
from starmart.functions.dates import invoice_day
from starmart.functions.lines import all_not_null, is_purchase
from starmart.sources.scratch import materialize

_HALF_LIVES = (3, 6, 12)
_SCALES = (0.6, 0.8, 0.9, 1.0, 1.1, 1.2, 1.4)
_N_BACKTESTS = 3


@dataclass(frozen=True)
class SmoothingParams:
    """Forecast parameters. The defaults apply when there is too little history to tune them."""

    half_life_weeks: int = 6
    scale: float = 1.0


def aggregate_weekly_units(lines: DataFrame, start_date: date) -> DataFrame:
    """Sum purchased ``units`` per product and ``week``. Week 0 starts on ``start_date``; earlier weeks are negative."""
    week = F.floor(F.datediff(invoice_day(), F.lit(start_date)) / 7).alias("week")
    purchases = lines.filter(is_purchase() & all_not_null("stock_code", "invoice_date"))
    return materialize(
        purchases.groupBy("stock_code", week).agg(total("quantity").alias("units"))
    )


def fit_smoothing(weekly: DataFrame, n_weeks: int) -> SmoothingParams:
    """Grid search for the parameters that best forecast the last few windows of ``n_weeks`` before week 0."""
    origins = [-n_weeks * (fold + 1) for fold in range(_N_BACKTESTS)]
    trials = _compute_smoothed_levels(
        weekly.filter("week < 0"), origins, _HALF_LIVES, n_weeks
    )
    trials = trials.select("*", F.inline("levels")).withColumn(
        "scale", F.explode(F.lit(list(_SCALES)))
    )
    error = sum(
        F.abs(F.col("actuals")[step] - F.col("scale") * F.col("level"))
        for step in range(n_weeks)
    )
    errors = trials.groupBy("half_life", "scale").agg(
        F.sum(error.cast("decimal(28,3)")).alias("error")
    )
    best = errors.orderBy("error", "half_life", "scale").first()
    return SmoothingParams(best.half_life, best.scale) if best else SmoothingParams()


def forecast_demand(lines: DataFrame, start_date: date, n_weeks: int = 4) -> DataFrame:
    """Return weekly forecast and actual units from ``start_date`` for each product purchased before that date."""
    weekly = aggregate_weekly_units(lines, start_date)
    params = fit_smoothing(weekly, n_weeks)
    products = _compute_smoothed_levels(weekly, [0], [params.half_life_weeks], n_weeks)
    return products.select(
        "*", F.posexplode("actuals").alias("ahead", "actual_units")
    ).select(
        "stock_code",
        F.date_add(F.lit(start_date), 7 * F.col("ahead")).alias("week_start"),
        "actual_units",
        F.round(params.scale * F.col("levels")[0]["level"], 4).alias("forecast_units"),
    )


def _compute_smoothed_levels(
    weekly: DataFrame, origins: Sequence[int], half_lives: Sequence[int], n_weeks: int
) -> DataFrame:
    """Compute smoothed ``levels`` by half-life and subsequent ``actuals`` for each origin and product sold before it.

    After a product's first sale, weeks without sales count as zeros. Those weeks have no rows, so the total weight is
    computed as the sum of a geometric series.
    """
    age = F.col("origin") - F.col("week")

    def smoothed_level(half_life: int) -> Column:
        decay = 0.5 ** (1 / half_life)
        weighted = F.sum(F.when(age > 0, F.sqrt("units") * F.pow(decay, age - 1)))
        weight_sum = (1 - F.pow(decay, F.max(age))) / (1 - decay)
        return F.struct(
            F.lit(half_life).alias("half_life"),
            (F.try_divide(weighted, weight_sum) ** 2).alias("level"),
        )

    return (
        weekly.withColumn("origin", F.explode(F.lit(list(origins))))
        .groupBy("stock_code", "origin")
        .agg(
            F.max(age).alias("weeks_known"),
            F.array(*map(smoothed_level, half_lives)).alias("levels"),
            F.array(
                *(
                    total(F.when(age == -step, F.col("units")))
                    for step in range(n_weeks)
                )
            ).alias("actuals"),
        )
        .filter("weeks_known > 0")
    )
