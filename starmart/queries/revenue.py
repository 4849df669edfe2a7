"""Revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import revenue
from starmart.operators.cleaning import (
    get_distinct_lines,
    get_distinct_lines_by_invoice,
)
from starmart.queries.definitions import STAR_CTES, sum_money_sql, sum_bigint_sql
from starmart.sources.inputs import invoice_lines, read_input

_REVENUE_AND_CANCELLED_AGGS = f"{sum_money_sql('amount', 'NOT is_cancellation')} AS revenue, {sum_money_sql('amount', 'is_cancellation')} AS cancelled_amount"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_lines(invoice_lines(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for every calendar day, with rolling seven-day and cumulative totals."""
    return revenue.compute_daily_revenue(
        get_distinct_lines_by_invoice(invoice_lines(spark, data_dir))
    )


DAILY_REVENUE_SQL = f"""
WITH {STAR_CTES}
SELECT *, (sum(revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING))::DECIMAL(28, 2) AS revenue_7d,
       (sum(revenue) OVER (ORDER BY date_day))::DECIMAL(28, 2) AS revenue_to_date
FROM (SELECT date_day, count(DISTINCT invoice_no) FILTER (NOT is_cancellation) AS n_invoices, {_REVENUE_AND_CANCELLED_AGGS}
      FROM dim_date LEFT JOIN lines USING (date_day) GROUP BY date_day)"""


def weekly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly units and revenue per product, with prior-week and prior-year revenue.

    Uses ISO 8601 weeks and a 52-week year. A week with no sales has no row and appears as null in the comparisons.
    """
    return revenue.compute_weekly_product_revenue(_lines(spark, data_dir))


WEEKLY_PRODUCT_REVENUE_SQL = f"""
WITH {STAR_CTES},
weeks AS (
    SELECT stock_code, date_trunc('week', date_day)::DATE AS week_start, isoyear(date_day)::INT AS iso_year,
           week(date_day)::INT AS iso_week, {sum_bigint_sql("quantity")} AS units, {sum_money_sql()} AS revenue
    FROM sales WHERE stock_code || date_day IS NOT NULL GROUP BY ALL)
SELECT w.*, p.revenue AS previous_revenue, y.revenue AS year_ago_revenue
FROM weeks w
LEFT JOIN weeks p ON p.stock_code = w.stock_code AND p.week_start = w.week_start - 7
LEFT JOIN weeks y ON y.stock_code = w.stock_code AND y.week_start = w.week_start - 364"""


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by country and month, with subtotals and a grand total.

    Orders and customers are exact distinct counts at each ``grain``, so unlike the amounts they are not additive.
    """
    return revenue.compute_country_month_rollup(
        get_distinct_lines_by_invoice(invoice_lines(spark, data_dir))
    )


COUNTRY_MONTH_ROLLUP_SQL = f"""
WITH {STAR_CTES}
SELECT ['country_month', 'country', 'month', 'total'][1 + grouping(country, month_start)] AS grain,
       country, month_start, count(DISTINCT invoice_no) FILTER (NOT is_cancellation) AS n_invoices,
       count(DISTINCT customer_id) FILTER (NOT is_cancellation) AS n_customers, {_REVENUE_AND_CANCELLED_AGGS}
FROM (SELECT *, date_trunc('month', date_day)::DATE AS month_start FROM lines)
GROUP BY CUBE (country, month_start) HAVING count(*) > 0"""


def fiscal_holiday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by fiscal quarter and country, split into holidays, weekends and business days."""
    return revenue.fiscal_holiday_revenue(
        _lines(spark, data_dir), read_input(spark, data_dir, "holidays")
    )


FISCAL_HOLIDAY_REVENUE_SQL = f"""
WITH {STAR_CTES}
SELECT country, (year(date_day) - (month(date_day) < 4)::INT)::INT AS fiscal_year,
       ((month(date_day) + 8) % 12 // 3 + 1)::INT AS fiscal_quarter,
       CASE WHEN is_holiday THEN 'holiday' WHEN isodow(date_day) > 5 THEN 'weekend' ELSE 'business' END AS day_kind,
       count(*) AS n_lines, {sum_money_sql()} AS revenue
FROM sales
LEFT JOIN (SELECT DISTINCT country, holiday_date AS date_day, true AS is_holiday FROM holidays)
    USING (country, date_day)
WHERE date_day IS NOT NULL GROUP BY ALL"""


def top_products_by_country(
    spark: SparkSession, data_dir: str, n_products: int = 10
) -> DataFrame:
    """Return the top ``n_products`` products by revenue in each country."""
    return revenue.get_top_products_by_country(_lines(spark, data_dir), n_products)


TOP_PRODUCTS_SQL = f"""
WITH {STAR_CTES}
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code))::INT AS revenue_rank,
       stock_code, description, units, revenue
FROM (SELECT country, stock_code, {sum_bigint_sql("quantity")} AS units, {sum_money_sql()} AS revenue
      FROM sales WHERE country IS NOT NULL GROUP BY ALL)
JOIN dim_products USING (stock_code) QUALIFY revenue_rank <= 10"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines to one row per invoice for basket size and order value analysis."""
    return revenue.compute_invoice_totals(
        get_distinct_lines_by_invoice(invoice_lines(spark, data_dir))
    )


INVOICE_TOTALS_SQL = f"""
WITH {STAR_CTES}
SELECT invoice_no, is_cancellation, coalesce(min(customer_id)::TEXT, 'UNKNOWN') AS customer_id,
       min(invoice_date) AS invoiced_at, count(*) AS n_lines, count(DISTINCT stock_code) AS n_products,
       {sum_bigint_sql("quantity")} AS units, {sum_money_sql()} AS amount
FROM lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no, is_cancellation"""


def guest_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of revenue from guests (no customer ID) by month and country."""
    return revenue.compute_guest_revenue_share(_lines(spark, data_dir))


GUEST_REVENUE_SHARE_SQL = f"""
WITH {STAR_CTES}
SELECT date_trunc('month', date_day)::DATE AS month_start, country, count(*) AS n_lines, {sum_money_sql()} AS revenue,
       count(*) - count(customer_id) AS n_guest_lines, {sum_money_sql("amount", "customer_id IS NULL")} AS guest_revenue,
       guest_revenue::TEXT::DOUBLE / nullif(revenue, 0)::TEXT::DOUBLE AS guest_share
FROM sales GROUP BY month_start, country"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share.

    Class A covers the first 80% of revenue, B the next 15%, and C the rest.
    """
    return revenue.product_abc_classes(_lines(spark, data_dir))


ABC_CLASSES_SQL = f"""
WITH {STAR_CTES}
SELECT stock_code, revenue, revenue_rank, so_far::TEXT::DOUBLE / in_all::TEXT::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < in_all * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < in_all * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER ranking AS revenue_rank, sum(revenue) OVER ranking AS so_far,
             sum(revenue) OVER () AS in_all
      FROM (SELECT stock_code, {sum_money_sql()} AS revenue FROM sales WHERE stock_code IS NOT NULL GROUP BY ALL)
      WHERE revenue > 0 WINDOW ranking AS (ORDER BY revenue DESC, stock_code))"""
