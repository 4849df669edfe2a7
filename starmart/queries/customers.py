"""Reports on identified (non-guest) customers."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import customers, history
from starmart.operators.cleaning import (
    get_distinct_lines,
    get_distinct_lines_by_invoice,
)
from starmart.queries.definitions import STAR_CTES, sum_money_sql
from starmart.sources.inputs import invoice_lines

_IDENTIFIED_SALES_CTES = f"{STAR_CTES}, identified AS (FROM sales WHERE customer_id IS NOT NULL AND date_day IS NOT NULL)"


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's SCD Type 2 country history. The customer dimension keeps only the latest country."""
    return history.build_customer_country_history(invoice_lines(spark, data_dir))


COUNTRY_HISTORY_SQL = """
WITH moves AS (
    SELECT * FROM (SELECT customer_id, invoice_date, max(country) AS country FROM invoice_lines
                   WHERE country || customer_id || invoice_date IS NOT NULL GROUP BY ALL)
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_date))
SELECT customer_id, (row_number() OVER customer)::INT AS version_no, country, invoice_date AS valid_from,
       lead(invoice_date) OVER customer AS valid_to, valid_to IS NULL AS is_current
FROM moves WINDOW customer AS (PARTITION BY customer_id ORDER BY invoice_date)"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles across all customers, with 5 being the best. Guests and cancellations are excluded.
    """
    return customers.compute_rfm_scores(
        get_distinct_lines_by_invoice(invoice_lines(spark, data_dir))
    )


RFM_SCORES_SQL = f"""
WITH {_IDENTIFIED_SALES_CTES}
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_invoices) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_id, (max(max(date_day)) OVER () - max(date_day))::INT AS recency_days,
             count(DISTINCT invoice_no) AS n_invoices, {sum_money_sql()} AS revenue
      FROM identified GROUP BY customer_id)"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    return customers.compute_cohort_retention(
        get_distinct_lines(invoice_lines(spark, data_dir))
    )


COHORT_RETENTION_SQL = f"""
WITH {_IDENTIFIED_SALES_CTES},
members AS (
    SELECT *, date_trunc('month', min(date_day) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           datediff('month', cohort_month, date_day) AS months_since
    FROM identified),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(datediff('month', cohort_month, (SELECT max(date_day) FROM members)))) AS months_since
    FROM members GROUP BY cohort_month)
SELECT cohort_month, months_since::INT AS months_since, cohort_size, count(DISTINCT customer_id) AS n_active,
       n_active / cohort_size AS retention, {sum_money_sql()} AS revenue
FROM grid LEFT JOIN members USING (cohort_month, months_since) GROUP BY cohort_month, months_since, cohort_size"""
