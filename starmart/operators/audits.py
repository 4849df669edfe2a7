"""Data quality audits that report the rows behind failed tests and issues the standard tests miss."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_amounts, total
from starmart.functions.dates import invoice_day, month_start
from starmart.functions.lines import (
    line_amount,
    customer_key,
    all_not_null,
    is_cancellation,
    is_sale,
    any_null,
)
from starmart.operators.calendar import generate_trading_days
from starmart.operators.cleaning import (
    group_by_checkout,
    get_distinct_lines,
    drop_duplicate_lines,
    deduplicate_with_lineage,
)
from starmart.operators.frames import prefilter_by_keys, union_by_name
from starmart.operators.ranks import compute_exact_quantiles
from starmart.operators.repeats import find_duplicate_values
from starmart.operators.skew import Groups, Span, running_count
from starmart.schemas import LINE_COLUMNS, NATURAL_KEY, REQUIRED_COLUMNS
from starmart.sources.scratch import materialize


def find_incomplete_lines(raw: DataFrame) -> DataFrame:
    """Return one row per line and failed staging not-null test, with the line's source file."""
    null_checks = {name: F.isnull(name) for name in REQUIRED_COLUMNS} | {
        "order_line_id": any_null(*NATURAL_KEY)
    }
    failed_columns = F.array_compact(
        F.array(*(F.when(is_null, name) for name, is_null in null_checks.items()))
    )
    lines = deduplicate_with_lineage(raw.filter(any_null(*REQUIRED_COLUMNS)))
    return lines.select(
        F.explode(failed_columns).alias("column_name"), *REQUIRED_COLUMNS, "source_file"
    )


def find_duplicate_natural_keys(raw: DataFrame) -> DataFrame:
    """Return natural keys shared by multiple distinct lines. These are why the surrogate key has a sequence number."""

    def find_duplicates(df: DataFrame, checkout_stats: Groups) -> DataFrame:
        # Distinct counts are expensive, so compute them only for the few keys with multiple rows.
        df = drop_duplicate_lines(df) if checkout_stats.oversized else df
        with_counts = checkout_stats.scan(
            df, LINE_COLUMNS, ["stock_code"], n_rows=running_count(Span.ALL)
        )
        return (
            drop_duplicate_lines(with_counts.filter("n_rows > 1"))
            .groupBy(*NATURAL_KEY)
            .agg(
                F.count("*").alias("n_lines"),
                F.count_distinct("quantity").alias("n_quantities"),
                F.count_distinct("unit_price").alias("n_prices"),
            )
            .filter("n_lines > 1")
        )

    keyed_rows = raw.filter(all_not_null(*NATURAL_KEY))
    return group_by_checkout(keyed_rows).apply(keyed_rows, find_duplicates)


def find_orphan_products(raw: DataFrame) -> DataFrame:
    """Return line counts and amounts for products missing from the dimension because they only have cancellations."""
    cancellations = get_distinct_lines(
        raw.filter(is_cancellation() & all_not_null("stock_code"))
    )
    cancelled_products = cancellations.groupBy("stock_code").agg(
        F.count("*").alias("n_lines"),
        sum_amounts(line_amount()).alias("amount"),
        F.min("invoice_date").alias("first_seen_at"),
    )
    return cancelled_products.join(
        raw.filter(is_sale()).select("stock_code").distinct(), "stock_code", "left_anti"
    )


def find_incoming_orphans(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming customer, product and date keys missing from the dimensions built on the existing rows."""

    def key_columns(column_name: str, value: Column) -> list[Column]:
        return [
            F.lit(column_name).alias("column_name"),
            value.cast("string").alias("key_value"),
        ]

    customer = key_columns("customer_id", customer_key())
    product = key_columns("stock_code", F.when(is_sale(), F.col("stock_code")))
    day = key_columns("date_day", invoice_day())
    foreign_keys = (
        get_distinct_lines(incoming)
        .select(
            F.inline(F.array(F.struct(*customer), F.struct(*product), F.struct(*day)))
        )
        .filter(all_not_null("key_value"))
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("n_lines"))
    )
    dimension_keys = union_by_name(
        [
            existing.select("customer_id").distinct().select(*customer),
            existing.select(*product).distinct(),
            generate_trading_days(existing).select(
                *key_columns("date_day", F.col("date_day"))
            ),
        ]
    )
    return foreign_keys.join(dimension_keys, ["column_name", "key_value"], "left_anti")


def find_inconsistent_invoices(raw: DataFrame) -> DataFrame:
    """Return invoices whose lines disagree on customer, country or time, or whose quantities have the wrong sign.

    Duplicates cannot make an invoice inconsistent, so a pass over a few raw columns finds the affected invoices, and
    only their rows need to be deduplicated.
    """
    header_columns = {
        "n_customers": "customer_id",
        "n_countries": "country",
        "n_times": "invoice_date",
    }
    has_wrong_sign = F.when(is_cancellation(), F.col("quantity") > 0).otherwise(
        F.col("quantity") < 0
    )

    def group_variants(df: DataFrame) -> GroupedData:
        counts = F.count("*").alias("n_lines"), F.count_if(has_wrong_sign).alias(
            "n_wrong_sign"
        )
        return (
            df.groupBy("invoice_no", *header_columns.values())
            .agg(*counts)
            .groupBy("invoice_no")
        )

    invoiced = raw.filter(all_not_null("invoice_no"))
    candidates = group_variants(invoiced).agg(
        (F.count("*") + total("n_wrong_sign") > 1).alias("is_suspect")
    )
    candidates = materialize(candidates.filter("is_suspect"))
    invoices = group_variants(
        get_distinct_lines(prefilter_by_keys(invoiced, candidates, ["invoice_no"]))
    ).agg(
        total("n_lines").alias("n_lines"),
        # Wrap each column in a struct so that null counts as a distinct value.
        *(
            F.count_distinct(F.struct(column)).alias(name)
            for name, column in header_columns.items()
        ),
        total("n_wrong_sign").alias("n_wrong_sign"),
    )
    return invoices.filter(
        (F.greatest(*header_columns) > 1) | (F.col("n_wrong_sign") > 0)
    )


def find_price_outliers(raw: DataFrame, factor: int = 5) -> DataFrame:
    """Return sales priced at least ``factor`` times, or at most ``1 / factor`` times, the product's median price."""
    sales = raw.filter(
        is_sale() & all_not_null("stock_code") & (F.col("unit_price") > 0)
    )
    product_stats = Groups.measure(sales, ["stock_code"], distinct_by=["unit_price"])
    medians = compute_exact_quantiles(
        get_distinct_lines(sales), product_stats, "unit_price", [Fraction(1, 2)]
    )
    medians = materialize(
        medians.select("stock_code", F.col("quantiles")[0].alias("median_price"))
    )

    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price >= factor * median, "high").when(
        factor * price <= median, "low"
    )
    with_medians = Groups.measure(sales, ["stock_code"]).lookup(
        sales.select(*LINE_COLUMNS), medians, "inner"
    )
    outliers = (
        with_medians.withColumn("direction", direction)
        .filter(all_not_null("direction"))
        .distinct()
    )
    return outliers.select(
        *NATURAL_KEY, "quantity", "unit_price", "median_price", "direction"
    )


def reconcile(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Report per month whether raw row counts and amounts equal the removed duplicates plus the fact table."""
    duplicates = find_duplicate_values(raw, LINE_COLUMNS).withColumn(
        "n_surplus", F.col("n_rows") - 1
    )
    sources = {
        ("n_raw", "raw_amount"): (raw, F.lit(1), line_amount()),
        ("n_duplicates", "duplicate_amount"): (
            duplicates,
            F.col("n_surplus"),
            F.col("n_surplus") * line_amount(),
        ),
        ("n_facts", "fact_amount"): (facts, F.lit(1), F.col("line_amount")),
    }
    month = month_start(invoice_day()).alias("month_start")
    per_source = union_by_name(
        df.groupBy(month).agg(
            total(weight).alias(count), sum_amounts(value).alias(amount)
        )
        for (count, amount), (df, weight, value) in sources.items()
    )
    monthly_totals = per_source.groupBy("month_start").agg(
        *(
            agg
            for count, amount in sources
            for agg in (total(count).alias(count), sum_amounts(amount).alias(amount))
        )
    )
    return monthly_totals.withColumn(
        "balanced",
        F.expr(
            "n_raw = n_duplicates + n_facts AND raw_amount = duplicate_amount + fact_amount"
        ),
    )
