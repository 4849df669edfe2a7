"""RFM (recency, frequency, monetary) scores and cohort retention for identified customers."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_amounts, safe_divide
from starmart.functions.dates import invoice_day, month_start
from starmart.functions.lines import line_amount, all_not_null, is_sale
from starmart.operators.ranks import compute_exact_quantiles
from starmart.operators.skew import Groups
from starmart.schemas import MONEY_TYPE
from starmart.sources.scratch import materialize


def filter_identified_sales(lines: DataFrame) -> DataFrame:
    """Return the sales that have a customer ID and an invoice date."""
    return lines.filter(is_sale() & all_not_null("customer_id", "invoice_date"))


def compute_customer_measures(sales: DataFrame) -> DataFrame:
    """Compute ``recency_days`` (as of the latest sale overall), ``n_invoices`` and ``revenue`` per customer."""
    customers = materialize(
        sales.groupBy("customer_id").agg(
            F.max(invoice_day()).alias("last_day"),
            F.count_distinct("invoice_no").alias("n_invoices"),
            sum_amounts(line_amount()).alias("revenue"),
        )
    )
    as_of = F.lit(customers.agg(F.max("last_day")).first()[0]).cast("date")
    return customers.select(
        "customer_id",
        F.datediff(as_of, "last_day").alias("recency_days"),
        "n_invoices",
        "revenue",
    )


def compute_rfm_scores(lines: DataFrame, n_bins: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and monetary value by quantile, from 1 (worst) to ``n_bins``.

    A score increases by one for each quantile cutoff the value exceeds. Only those cutoffs are computed, which avoids
    a global sort of customers. Equal values get equal scores.
    """
    customers = compute_customer_measures(filter_identified_sales(lines))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("n_invoices"),
        "m_score": F.col("revenue"),
    }
    values = customers.select(
        *(metric.cast(MONEY_TYPE).alias(score) for score, metric in metrics.items())
    )
    values = values.unpivot([], list(metrics), "score", "value")
    probabilities = [Fraction(i, n_bins) for i in range(1, n_bins)]
    group_stats = Groups.measure(values, ["score"], distinct_by=["value"])
    cutoffs = dict(
        compute_exact_quantiles(values, group_stats, "value", probabilities).collect()
    )
    return customers.withColumns(
        {
            score: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(score, [])),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by first purchase month."""
    customer_months = (
        filter_identified_sales(lines)
        .groupBy("customer_id", month_start(invoice_day()).alias("month"))
        .agg(sum_amounts(line_amount()).alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    # The data is small after this aggregation: at most one row per (cohort_month, month) pair.
    cohorts = (
        customer_months.groupBy("cohort_month", "month")
        .agg(
            F.struct(
                F.count("*").alias("n_active"), sum_amounts("revenue").alias("revenue")
            ).alias("figures")
        )
        .groupBy("cohort_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "figures"))).alias(
                "months"
            ),
            F.max("month"),
        )
        .withColumn("last_month", F.max("max(month)").over(Window.partitionBy()))
    )
    month_spine = F.posexplode(
        F.sequence("cohort_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    )
    grid = cohorts.select(
        "cohort_month", "months", month_spine.alias("months_since", "month")
    )
    cohort_size = F.try_element_at("months", "cohort_month")["n_active"]
    metrics = F.try_element_at("months", "month")
    n_active = F.coalesce(metrics["n_active"], F.lit(0))
    return grid.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        n_active.alias("n_active"),
        safe_divide(n_active, cohort_size).alias("retention"),
        F.coalesce(metrics["revenue"], F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    )
