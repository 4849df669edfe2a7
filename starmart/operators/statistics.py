"""Load metrics: row counts, duplicate counts, column profiles and cumulative totals by source file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_amounts, revenue, total
from starmart.functions.dates import invoice_day
from starmart.functions.lines import is_cancellation, is_sale
from starmart.functions.text import strip
from starmart.operators.cleaning import (
    group_by_checkout,
    get_distinct_lines,
    deduplicate_with_lineage,
)
from starmart.operators.frames import combine_single_rows, union_by_name
from starmart.operators.repeats import count_keys
from starmart.operators.star import MODEL_KEYS, Models
from starmart.schemas import LINE_COLUMNS, MONEY_TYPE


def compute_sales_metrics(lines: DataFrame) -> DataFrame:
    """Return one row with the line, country and cancellation counts and the sales revenue, computed in one pass."""
    country_metrics = lines.groupBy("country").agg(
        F.count("*").alias("n"),
        F.count_if(is_cancellation()).alias("n_cancellations"),
        revenue().alias("revenue"),
    )
    return country_metrics.agg(
        total("n").alias("n_rows_loaded"),
        total("n_cancellations").alias("n_cancellations"),
        sum_amounts("revenue").alias("net_revenue"),
        F.count("country").alias("n_countries"),
    )


def run_statistics(raw: DataFrame) -> DataFrame:
    """Return one row with the metrics of a full run over the raw rows, using two scans and building no tables."""

    def count_distinct_with_null(column: str, condition: Column) -> Column:
        """Count distinct values in the rows matching ``condition``, treating null as a value."""
        return F.count_distinct(F.when(condition, F.col(column))) + (
            F.count_if(condition & F.isnull(column)) > 0
        ).cast("int")

    n_days = F.datediff(F.max(invoice_day()), F.min(invoice_day())) + 1
    raw_metrics = raw.agg(
        F.count("*").alias("n_rows_raw"),
        F.count_distinct("source_file").alias("n_source_files"),
        count_distinct_with_null("customer_id", F.lit(True)).alias("n_customers"),
        count_distinct_with_null("stock_code", is_sale()).alias("n_products"),
        F.coalesce(n_days, F.lit(0)).cast("bigint").alias("n_days"),
    )
    metrics = combine_single_rows(
        raw_metrics, compute_sales_metrics(get_distinct_lines(raw))
    )
    return metrics.select(
        "n_rows_raw",
        "n_rows_loaded",
        (F.col("n_rows_raw") - F.col("n_rows_loaded")).alias("n_duplicates_removed"),
        "n_source_files",
        "n_customers",
        "n_products",
        "n_days",
        "n_countries",
        "n_cancellations",
        "net_revenue",
    )


def compute_model_sizes(models: Models) -> DataFrame:
    """Count the rows and distinct keys of each model in the star schema."""
    return union_by_name(
        count_keys(models[name], key).select(F.lit(name).alias("model_name"), "*")
        for name, key in MODEL_KEYS.items()
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute null counts and exact distinct counts for each column of the cleaned lines.

    Duplicates do not affect distinct counts, so those come from a single scan of the raw rows.
    """
    null_counts = get_distinct_lines(raw).agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in LINE_COLUMNS),
    )
    normalized = raw.withColumn("description", strip("description"))
    distinct_counts = normalized.agg(
        *(F.count_distinct(name).alias(name) for name in LINE_COLUMNS)
    )
    distinct_counts = distinct_counts.unpivot(
        [], list(LINE_COLUMNS), "column_name", "n_distinct"
    )
    # Round half up to tenths of a percent with integer arithmetic, to avoid floating-point error on ties.
    null_pct_tenths = F.expr("(2000 * n_null + n_rows) div nullif(2 * n_rows, 0)")
    return (
        null_counts.unpivot("n_rows", list(LINE_COLUMNS), "column_name", "n_null")
        .withColumn(
            "pct_null", (null_pct_tenths.cast("decimal(5,1)") / 10).cast("decimal(4,1)")
        )
        .join(distinct_counts, "column_name")
    )


def count_duplicates_by_file(raw: DataFrame) -> DataFrame:
    """Count each file's rows by outcome: duplicated within the file, duplicate of an earlier file's row, or loaded."""
    clustered = group_by_checkout(raw).cluster(raw)
    line_counts = clustered.groupBy(*LINE_COLUMNS, "source_file").agg(
        F.count("*").alias("n_copies")
    )
    raw_counts = line_counts.groupBy("source_file").agg(
        total("n_copies").alias("n_rows_raw"), F.count("*").alias("n_distinct")
    )
    loaded_counts = (
        deduplicate_with_lineage(clustered)
        .groupBy("source_file")
        .agg(F.count("*").alias("n_rows_loaded"))
    )
    counts = raw_counts.join(loaded_counts, "source_file", "left").fillna(
        0, ["n_rows_loaded"]
    )
    return counts.select(
        "source_file",
        "n_rows_raw",
        (F.col("n_rows_raw") - F.col("n_distinct")).alias("n_repeated_within"),
        (F.col("n_distinct") - F.col("n_rows_loaded")).alias("n_seen_earlier"),
        "n_rows_loaded",
    )


def compute_run_history(raw: DataFrame) -> DataFrame:
    """For each file, compute the metrics that a full reload of it and all earlier files would have reported.

    Every line, customer and product is attributed to the first file that contains it, so a single running sum over
    the files replaces the reloads.
    """

    def count_first_seen(df: DataFrame, column: str, output_column: str) -> DataFrame:
        occurrences = df.select(column, "source_file").distinct()
        first_occurrences = occurrences.groupBy(column).agg(
            F.min("source_file").alias("source_file")
        )
        return first_occurrences.groupBy("source_file").agg(
            F.count("*").alias(output_column)
        )

    lines = deduplicate_with_lineage(group_by_checkout(raw).cluster(raw))
    increments = union_by_name(
        [
            raw.groupBy("source_file").agg(
                F.lit(1).alias("n_source_files"), F.count("*").alias("n_rows_raw")
            ),
            lines.groupBy("source_file").agg(
                F.count("*").alias("n_rows_loaded"), revenue().alias("net_revenue")
            ),
            count_first_seen(raw, "customer_id", "n_customers"),
            count_first_seen(raw.filter(is_sale()), "stock_code", "n_products"),
        ]
    )
    count_columns = [
        "n_source_files",
        "n_rows_raw",
        "n_rows_loaded",
        "n_customers",
        "n_products",
    ]
    file_metrics = increments.groupBy("source_file").agg(
        *(total(name).alias(name) for name in count_columns),
        sum_amounts("net_revenue").alias("net_revenue"),
    )
    # An unpartitioned window is safe here because only one row per daily file remains.
    cumulative_window = Window.orderBy("source_file")
    return file_metrics.select(
        "source_file",
        *(F.sum(name).over(cumulative_window).alias(name) for name in count_columns),
        F.sum("net_revenue")
        .over(cumulative_window)
        .cast(MONEY_TYPE)
        .alias("net_revenue"),
    )
