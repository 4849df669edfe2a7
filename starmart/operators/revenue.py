"""Revenue by time, country, product and invoice.

These aggregations read order lines rather than the fact table because each line has its own country. The customer
dimension keeps only the latest country per customer, and a single one for all guests.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import (
    cancelled_amount,
    sum_amounts,
    safe_divide,
    revenue,
    total,
)
from starmart.functions.dates import (
    fiscal_period,
    hour_start,
    invoice_day,
    is_weekend,
    month_start,
    week_start,
)
from starmart.functions.lines import (
    line_amount,
    customer_key,
    all_not_null,
    is_cancellation,
    is_sale,
)
from starmart.operators.calendar import APRIL, generate_trading_days, with_holidays
from starmart.operators.dimensions import dim_products
from starmart.operators.skew import Groups, Span, running_count, running_sum
from starmart.schemas import MONEY_TYPE
from starmart.sources.scratch import materialize


def compute_hourly_totals(lines: DataFrame) -> DataFrame:
    """Compute line count, revenue and cancelled amount for each hour and country with at least one line."""
    return (
        lines.filter(all_not_null("invoice_date"))
        .groupBy(hour_start("invoice_date").alias("hour_start"), "country")
        .agg(
            F.count("*").alias("n_lines"),
            revenue().alias("revenue"),
            cancelled_amount().alias("cancelled_amount"),
        )
    )


def compute_daily_revenue(lines: DataFrame) -> DataFrame:
    """Compute sales invoice counts and amounts for every day of the trading period, with 7-day and running revenue."""
    daily_totals = lines.groupBy(invoice_day().alias("date_day")).agg(
        F.count_distinct(F.when(is_sale(), F.col("invoice_no"))).alias("n_invoices"),
        revenue().alias("revenue"),
        cancelled_amount().alias("cancelled_amount"),
    )
    daily_totals = materialize(daily_totals)
    all_days = (
        generate_trading_days(daily_totals.selectExpr("date_day AS invoice_date"))
        .join(daily_totals, "date_day", "left")
        .fillna(0)
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("date_day")
    return all_days.withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(date_window.rowsBetween(-6, 0))
            .cast(MONEY_TYPE),
            "revenue_to_date": F.sum("revenue").over(date_window).cast(MONEY_TYPE),
        }
    )


def compute_weekly_product_revenue(lines: DataFrame) -> DataFrame:
    """Compute units and revenue per product and ISO week, with the revenue one week and 52 weeks earlier."""
    weekly_totals = (
        lines.filter(is_sale() & all_not_null("stock_code", "invoice_date"))
        .groupBy("stock_code", week_start(invoice_day()).alias("week_start"))
        .agg(
            total("quantity").alias("units"),
            sum_amounts(line_amount()).alias("revenue"),
        )
    )
    product_window = Window.partitionBy("stock_code").orderBy(F.unix_date("week_start"))
    return weekly_totals.select(
        "stock_code",
        "week_start",
        F.extract(F.lit("YEAROFWEEK"), "week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "units",
        "revenue",
        F.max("revenue")
        .over(product_window.rangeBetween(-7, -7))
        .alias("previous_revenue"),
        F.max("revenue")
        .over(product_window.rangeBetween(-364, -364))
        .alias("year_ago_revenue"),
    )


def compute_country_month_rollup(lines: DataFrame) -> DataFrame:
    """Cube invoice counts, customer counts and amounts by country and month; ``grain`` names the aggregation level."""
    # Pre-aggregate per invoice, because the cube and its two distinct counts expand each row twelve times.
    invoices = lines.groupBy(
        "country",
        month_start(invoice_day()).alias("month_start"),
        "invoice_no",
        "customer_id",
    )
    invoices = invoices.agg(sum_amounts(line_amount()).alias("amount"))
    grain = F.lit(["country_month", "country", "month", "total"])[
        F.grouping_id().cast("int")
    ]
    cube = invoices.cube("country", "month_start").agg(
        grain.alias("grain"),
        F.count_distinct(F.when(is_sale(), F.col("invoice_no"))).alias("n_invoices"),
        F.count_distinct(F.when(is_sale(), F.col("customer_id"))).alias("n_customers"),
        sum_amounts(F.when(is_sale(), F.col("amount"))).alias("revenue"),
        sum_amounts(F.when(is_cancellation(), F.col("amount"))).alias(
            "cancelled_amount"
        ),
    )
    return cube.select(
        "grain",
        "country",
        "month_start",
        "n_invoices",
        "n_customers",
        "revenue",
        "cancelled_amount",
    )


def fiscal_holiday_revenue(
    lines: DataFrame, holidays: DataFrame, fiscal_start_month: int = APRIL
) -> DataFrame:
    """Aggregate sales by country and fiscal quarter, split into the country's holidays, weekends and business days."""
    # Aggregate per country and day before joining holidays, so the home country does not become a hot key.
    daily_totals = (
        lines.filter(is_sale() & all_not_null("invoice_date"))
        .groupBy("country", invoice_day().alias("date_day"))
        .agg(F.count("*").alias("n_lines"), sum_amounts(line_amount()).alias("revenue"))
    )
    day_kind = (
        F.when(F.col("is_holiday"), "holiday")
        .when(is_weekend("date_day"), "weekend")
        .otherwise("business")
    )
    return (
        with_holidays(daily_totals, holidays)
        .withColumns(fiscal_period("date_day", fiscal_start_month))
        .groupBy("country", "fiscal_year", "fiscal_quarter", day_kind.alias("day_kind"))
        .agg(total("n_lines").alias("n_lines"), sum_amounts("revenue").alias("revenue"))
    )


def compute_guest_revenue_share(lines: DataFrame) -> DataFrame:
    """Compute the sales lines and revenue that dropping unidentified customers would lose, by month and country."""
    is_guest = F.isnull("customer_id")
    monthly_totals = (
        lines.filter(is_sale())
        .groupBy(month_start(invoice_day()).alias("month_start"), "country")
        .agg(
            F.count("*").alias("n_lines"),
            sum_amounts(line_amount()).alias("revenue"),
            F.count_if(is_guest).alias("n_guest_lines"),
            sum_amounts(F.when(is_guest, line_amount())).alias("guest_revenue"),
        )
    )
    return monthly_totals.withColumn(
        "guest_share", safe_divide("guest_revenue", "revenue")
    )


def compute_invoice_totals(lines: DataFrame) -> DataFrame:
    """Return one row per invoice with its customer, timestamp, line and product counts, units and amount."""
    invoices = lines.filter(all_not_null("invoice_no")).groupBy("invoice_no")
    return invoices.agg(
        is_cancellation().alias("is_cancellation"),
        customer_key(F.min("customer_id")).alias("customer_id"),
        F.min("invoice_date").alias("invoiced_at"),
        F.count("*").alias("n_lines"),
        F.count_distinct("stock_code").alias("n_products"),
        total("quantity").alias("units"),
        sum_amounts(line_amount()).alias("amount"),
    )


def get_top_products_by_country(lines: DataFrame, n_products: int = 10) -> DataFrame:
    """Return the top products by revenue in each country, with their current descriptions."""
    product_sales = (
        lines.filter(is_sale() & all_not_null("country", "stock_code"))
        .groupBy("country", "stock_code")
        .agg(
            total("quantity").alias("units"),
            sum_amounts(line_amount()).alias("revenue"),
        )
    )
    # Spark applies the limit within each task before the shuffle, so no task ranks a whole country.
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc("revenue"), "stock_code")
    )
    top_products = product_sales.withColumn("revenue_rank", rank).filter(
        F.col("revenue_rank") <= n_products
    )
    enriched = top_products.join(
        dim_products(lines).select("stock_code", "description"), "stock_code", "left"
    )
    return enriched.select(
        "country", "revenue_rank", "stock_code", "description", "units", "revenue"
    )


def product_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes by revenue rank. Class A covers the first ``a_percent`` of revenue, A and B ``b_percent``."""
    sales_by_product = lines.filter(is_sale() & all_not_null("stock_code")).groupBy(
        "stock_code"
    )
    products = materialize(
        sales_by_product.agg(sum_amounts(line_amount()).alias("revenue")).filter(
            "revenue > 0"
        )
    )
    product_revenue = F.col("revenue")
    ranked = Groups.measure(products, []).scan(
        products,
        [-product_revenue, "stock_code"],
        revenue_rank=running_count(),
        so_far=running_sum(product_revenue),
        in_all=running_sum(product_revenue, Span.ALL),
    )
    preceding_revenue = (F.col("so_far") - product_revenue).cast(MONEY_TYPE)
    total_revenue = F.col("in_all").cast(MONEY_TYPE)
    abc_class = (
        F.when(100 * preceding_revenue < a_percent * total_revenue, "A")
        .when(100 * preceding_revenue < b_percent * total_revenue, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        "revenue",
        "revenue_rank",
        safe_divide("so_far", "in_all").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
