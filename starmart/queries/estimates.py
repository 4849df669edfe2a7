"""Approximate queries with known error bounds, and sampling for development."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import sketches
from starmart.operators.cleaning import get_distinct_lines_by_invoice
from starmart.queries.definitions import STAR_CTES
from starmart.sources.inputs import invoice_lines
from starmart.sources.scratch import new_target_path
from starmart.sources.tables import Table


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store daily sketches and use only those to estimate distinct orders and customers by day, month and overall."""
    sketch_table = Table(spark, target or new_target_path(spark, "daily-sketches"))
    sketch_table.replace(sketches.build_daily_sketches(invoice_lines(spark, data_dir)))
    return sketches.estimate_distinct_counts_by_grain(sketch_table.read())


EXACT_DISTINCT_COUNTS_SQL = """
SELECT grain, period_start, count(DISTINCT invoice_no) AS n_invoices, count(DISTINCT customer_id) AS n_customers
FROM (SELECT *, unnest(['day', 'month', 'total']) AS grain,
             unnest([invoice_date, date_trunc('month', invoice_date), NULL])::DATE AS period_start
      FROM invoice_lines WHERE invoice_date IS NOT NULL)
GROUP BY ALL"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts and invoice totals per country."""
    return sketches.estimate_amount_quantiles(
        get_distinct_lines_by_invoice(invoice_lines(spark, data_dir))
    )


SORTED_AMOUNTS_SQL = f"""
WITH {STAR_CTES}, counted AS (FROM sales WHERE amount IS NOT NULL AND country IS NOT NULL)
SELECT country, measure, list(amount ORDER BY amount) AS amounts
FROM (SELECT country, 'line' AS measure, amount FROM counted
      UNION ALL
      SELECT country, 'invoice', sum(amount) FROM counted WHERE invoice_no IS NOT NULL GROUP BY country, invoice_no)
GROUP BY ALL"""


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: customers, products and countries that account for a large share of the raw rows.

    These keys would cause data skew in a plain join or window.
    """
    return sketches.find_heavy_hitters(invoice_lines(spark, data_dir), min_share)


ROWS_PER_KEY_SQL = """
SELECT column_name, key_value, count(*) AS n_rows
FROM (SELECT unnest(['customer_id', 'stock_code', 'country']) AS column_name,
             unnest([coalesce(customer_id::TEXT, 'UNKNOWN'), stock_code, country]) AS key_value
      FROM invoice_lines)
WHERE key_value IS NOT NULL GROUP BY ALL"""


def sample_whole_invoices(
    spark: SparkSession, data_dir: str, fraction: float = 0.05
) -> DataFrame:
    """Return a deterministic sample of complete invoices for building and testing the warehouse."""
    return sketches.sample_invoices(invoice_lines(spark, data_dir), fraction)
