"""Customer and product dimensions.

Each is built from *summaries*: partial aggregates that can be merged in any order. A full build merges the summaries
of all lines, and an incremental build merges a batch's summaries into the stored ones, so both use the same logic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import timestamped_value, total
from starmart.functions.lines import customer_key, all_not_null, is_sale
from starmart.functions.text import strip


def get_customer_orders(lines: DataFrame) -> DataFrame:
    """Return the distinct (``customer_id``, ``invoice_no``) pairs."""
    return (
        lines.filter(all_not_null("invoice_no"))
        .select("customer_id", "invoice_no")
        .distinct()
    )


def summarize_customers(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute partial aggregates of each customer's country, first and last seen times, and distinct ``orders``."""
    activity = (
        lines.groupBy("customer_id", "country")
        .agg(
            F.min("invoice_date").alias("first_seen_at"),
            F.max("invoice_date").alias("last_seen_at"),
        )
        .withColumn(
            "country", timestamped_value(F.col("country"), F.col("last_seen_at"))
        )
    )
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("n_orders"))
    return activity.unionByName(order_counts, allowMissingColumns=True).withColumn(
        "customer_id", customer_key()
    )


def merge_customer_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per customer."""
    return summaries.groupBy("customer_id").agg(
        F.max("country").alias("country"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        total("n_orders").alias("n_orders"),
    )


def customers_from_summaries(merged: DataFrame) -> DataFrame:
    """Convert merged summaries to customer dimension rows."""
    return merged.withColumn("country", F.col("country.value"))


def dim_customers(lines: DataFrame) -> DataFrame:
    """Build the customer dimension, with latest country, first and last seen times, and order count.

    There is one row per customer and a single row for all guests. Cancellations count as orders. Duplicates do not
    affect the result, so the input can be either raw rows or lines.
    """
    return customers_from_summaries(
        merge_customer_summaries(summarize_customers(lines, get_customer_orders(lines)))
    )


def summarize_products(lines: DataFrame) -> DataFrame:
    """Compute partial product aggregates from the sale lines.

    Grouping by description first keeps the full pass a numeric hash aggregate, and strips each description only once.
    """
    return (
        lines.filter(is_sale())
        .groupBy("stock_code", "description")
        .agg(
            F.max("invoice_date").alias("last_sold_at"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
            F.count("*").alias("n_times_sold"),
        )
        .withColumn(
            "description",
            timestamped_value(strip("description"), F.col("last_sold_at")),
        )
        .drop("last_sold_at")
    )


def merge_product_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per product."""
    return summaries.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.min("min_unit_price").alias("min_unit_price"),
        F.max("max_unit_price").alias("max_unit_price"),
        total("n_times_sold").alias("n_times_sold"),
    )


def products_from_summaries(merged: DataFrame) -> DataFrame:
    """Convert merged summaries to product dimension rows."""
    return merged.withColumn("description", F.col("description.value"))


def dim_products(lines: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product ever sold, with its price range and sale line count.

    Descriptions are re-entered and corrected over time, so the latest one is used.
    """
    return products_from_summaries(merge_product_summaries(summarize_products(lines)))
