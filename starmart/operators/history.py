"""Attribute history that the dimensions do not retain: previous values and their validity periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import timestamped_value, total
from starmart.functions.lines import all_not_null, is_sale
from starmart.functions.text import strip
from starmart.operators.cleaning import get_distinct_lines, drop_duplicate_lines
from starmart.operators.frames import prefilter_by_keys
from starmart.operators.skew import (
    Groups,
    Span,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from starmart.sources.scratch import materialize


def build_scd2_history(
    lines: DataFrame, group_stats: Groups, attribute: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and consecutive run of the same attribute value.

    Ties on a timestamp resolve to the greatest value, and a timestamp with only nulls extends the current version. A
    version is valid from its first timestamp until the next version starts; ``n_lines`` counts the lines in that
    period. The counts are differences of a running sum, which avoids a range join.
    """
    timestamp = F.col("invoice_date")
    value = F.col(attribute)
    line_count = F.col("n")
    observations = lines.groupBy(*group_stats.keys, "invoice_date").agg(
        F.max(value).alias(attribute), F.count("*").alias("n")
    )
    observations = group_stats.scan(
        observations,
        [timestamp],
        previous=running_max(timestamped_value(value, timestamp), Span.BEFORE),
        n_so_far=running_sum(line_count),
        n_in_all=running_sum(line_count, Span.ALL),
    )
    changes = observations.filter(
        value.isNotNull() & ~value.eqNullSafe(F.col("previous.value"))
    )
    changes = changes.select(
        *group_stats.keys,
        timestamp,
        value,
        (F.col("n_so_far") - line_count).alias("n_before"),
        "n_in_all",
    )
    changes = group_stats.scan(
        changes,
        [timestamp],
        version_no=running_count(),
        following=running_min(
            timestamped_value(F.col("n_before"), timestamp), Span.AFTER
        ),
    )
    return changes.select(
        *group_stats.keys,
        F.col("version_no").cast("int"),
        value,
        timestamp.alias("valid_from"),
        F.col("following.at").alias("valid_to"),
        (F.coalesce("following.value", "n_in_all") - F.col("n_before")).alias(
            "n_lines"
        ),
    )


def build_customer_country_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 country history of each identified customer."""
    columns = ["customer_id", "invoice_date", "country"]
    observations = raw.filter(all_not_null(*columns)).select(*columns)
    customer_stats = Groups.measure(
        observations, ["customer_id"], distinct_by=["invoice_date"]
    )
    history = build_scd2_history(observations, customer_stats, "country")
    return history.drop("n_lines").withColumn("is_current", F.isnull("valid_to"))


def build_product_description_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 description history of each product, with the number of sales lines per version."""
    sales = raw.filter(is_sale() & all_not_null("stock_code", "invoice_date"))

    def build_history(df: DataFrame, product_stats: Groups) -> DataFrame:
        return build_scd2_history(
            drop_duplicate_lines(df).withColumn("description", strip("description")),
            product_stats,
            "description",
        )

    return Groups.measure(sales, ["stock_code"]).apply(sales, build_history)


def find_description_variants(raw: DataFrame) -> DataFrame:
    """Return each product's other descriptions with their edit distance to the current one.

    A small distance suggests a typo and a large one a rename. Duplicates affect only the counts, so only rows with a
    variant description need to be deduplicated.
    """
    sales = raw.filter(
        is_sale() & all_not_null("stock_code", "description", "invoice_date")
    )
    variant_keys = ["stock_code", "description"]
    descriptions = materialize(
        sales.groupBy(*variant_keys).agg(F.max("invoice_date").alias("last_used_at"))
    )
    latest = running_max(
        timestamped_value(strip("description"), F.col("last_used_at")), Span.ALL
    )
    descriptions = Groups.measure(descriptions, ["stock_code"]).scan(
        descriptions, ["description"], latest=latest
    )
    descriptions = descriptions.select(
        *variant_keys,
        "last_used_at",
        F.col("latest.value").alias("current_description"),
    )
    variants = materialize(
        descriptions.filter(strip("description") != F.col("current_description"))
    )

    counts = (
        get_distinct_lines(prefilter_by_keys(sales, variants, variant_keys))
        .groupBy(*variant_keys)
        .agg(F.count("*").alias("n_lines"))
    )
    return (
        variants.join(counts, variant_keys)
        .withColumn("description", strip("description"))
        # Edit distance is CPU-heavy relative to the data size, so prevent AQE from coalescing these partitions.
        .repartition(raw.sparkSession.sparkContext.defaultParallelism, *variant_keys)
        .groupBy(*variant_keys, "current_description")
        .agg(
            total("n_lines").alias("n_lines"),
            F.max("last_used_at").alias("last_used_at"),
        )
        .withColumn(
            "edit_distance", F.levenshtein("description", "current_description")
        )
    )
