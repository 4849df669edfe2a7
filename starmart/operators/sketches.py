"""Approximate aggregates based on mergeable sketches, and deterministic sampling for development."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_amounts
from starmart.functions.dates import invoice_day, month_start
from starmart.functions.lines import line_amount, customer_key, all_not_null, is_sale
from starmart.operators.frames import union_by_name

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of about 0.8%.
HLL_BITS = 14

_MERGE_BUCKETS = 1024
_SKETCH_COLUMNS = {"invoices": "invoice_no", "customers": "customer_id"}


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of distinct ``invoices`` and ``customers``. Only sketches are shuffled."""
    # Hash the values first so that empty strings are counted; the sketch would otherwise skip them.
    hashes = (
        F.when(all_not_null(column), F.xxhash64(column)).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    by_day = (
        raw.filter(all_not_null("invoice_date"))
        .select(invoice_day().alias("date_day"), *hashes)
        .groupBy("date_day")
    )
    return by_day.agg(
        *(F.hll_sketch_agg(name, HLL_BITS).alias(name) for name in _SKETCH_COLUMNS)
    )


def estimate_distinct_counts(sketches: DataFrame, period_start: Column) -> DataFrame:
    """Estimate distinct invoices and customers per period. ``period_start`` is an expression over ``date_day``."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"est_{name}")
        for name in _SKETCH_COLUMNS
    )
    return sketches.groupBy(period_start.alias("period_start")).agg(*estimates)


def estimate_distinct_counts_by_grain(sketches: DataFrame) -> DataFrame:
    """Estimate distinct invoices and customers at the day, month and total grains."""
    grains = {
        "day": F.col("date_day"),
        "month": month_start("date_day"),
        "total": F.lit(None).cast("date"),
    }
    return union_by_name(
        estimate_distinct_counts(sketches, start).select(
            F.lit(grain).alias("grain"), "*"
        )
        for grain, start in grains.items()
    )


def estimate_amount_quantiles(
    lines: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale line amounts and invoice totals per country."""
    sales = lines.filter(is_sale() & all_not_null("country", "quantity", "unit_price"))
    sales = sales.select("country", "invoice_no", line_amount().alias("value"))
    invoices = sales.groupBy("country", "invoice_no").agg(
        sum_amounts("value").alias("value")
    )
    # Exclude null invoice numbers only after aggregating, so that both measures share one shuffle.
    invoices = invoices.withColumn(
        "value", F.when(all_not_null("invoice_no"), F.col("value"))
    )
    amounts = union_by_name(
        [
            sales.withColumn("measure", F.lit("line")),
            invoices.withColumn("measure", F.lit("invoice")),
        ]
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "value", list(percentiles.values()), math.ceil(1 / rank_error)
    )
    summary = amounts.groupBy("country", "measure").agg(
        F.count("value").alias("n_values"),
        *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
    )
    return summary.filter("n_values > 0")


def find_heavy_hitters(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all customers, products and countries in at least ``min_share`` of the rows, and none below half of that.

    A single pass builds a frequent-items sketch per column. Partial sketches are merged in buckets, so that no task
    receives them all, and the buckets' top-k counts are summed. The combined error is under a fifth of ``min_share``.
    """
    keys = {
        "customer_id": customer_key(),
        "stock_code": F.col("stock_code"),
        "country": F.col("country"),
    }
    k = math.ceil(10 / min_share)
    max_tracked = math.ceil(40 / min_share)
    by_bucket = raw.withColumns(
        {**keys, "lane": F.spark_partition_id() % _MERGE_BUCKETS}
    ).groupBy("lane")
    top_items = by_bucket.agg(
        *(
            F.expr(f"approx_top_k({name}, {k}, {max_tracked})").alias(name)
            for name in keys
        )
    )
    return (
        top_items.unpivot([], list(keys), "column_name", "top")
        .select("column_name", F.inline("top").alias("key_value", "n_rows"))
        .groupBy("column_name", "key_value")
        .agg(F.sum("n_rows").alias("est_rows"))
        .filter(
            all_not_null("key_value")
            & (F.col("est_rows") >= 0.75 * min_share * raw.count())
        )
    )


def sample_invoices(raw: DataFrame, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Return all rows for a fraction of the invoices, sampled deterministically by a hash of the invoice number."""
    n_buckets = 1_000_000
    bucket = F.pmod(F.xxhash64("invoice_no", F.lit(seed)), F.lit(n_buckets))
    return raw.filter(all_not_null("invoice_no") & (bucket < fraction * n_buckets))
