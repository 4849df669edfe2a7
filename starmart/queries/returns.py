"""Queries for cancellations and product returns."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import returns
from starmart.queries.definitions import STAR_CTES, sum_money_sql, sum_bigint_sql
from starmart.sources.inputs import invoice_lines


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the customer's latest purchase of the same product in the preceding 90 days.

    The match is a heuristic, since the export does not reference the original sale. Guest cancellations stay unmatched.
    """
    return returns.match_cancellations(invoice_lines(spark, data_dir))


CANCELLATION_LINKS_SQL = f"""
WITH {STAR_CTES}
SELECT c.invoice_no, c.stock_code, c.customer_id, c.invoice_date, c.quantity,
       s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_date, s.quantity AS sale_quantity
FROM (SELECT *, row_number() OVER () AS line_no FROM lines WHERE is_cancellation) c
LEFT JOIN sales s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.quantity > 0
                 AND s.invoice_date BETWEEN c.invoice_date - INTERVAL 90 DAY AND c.invoice_date
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY s.invoice_date DESC, s.invoice_no DESC, s.quantity DESC) = 1"""


def revenue_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue, both as booked and with cancellations attributed to the original sale's month."""
    return returns.compute_revenue_net_of_returns(invoice_lines(spark, data_dir))


NET_REVENUE_SQL = f"""
WITH {STAR_CTES},
links AS (
    SELECT amount, invoice_date,
           (SELECT max(s.invoice_date) FROM sales s
            WHERE s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.quantity > 0
              AND s.invoice_date BETWEEN c.invoice_date - INTERVAL 90 DAY AND c.invoice_date) AS sale_date
    FROM lines c WHERE is_cancellation),
entries AS (
    SELECT invoice_date AS moment, if(is_cancellation, 'booked', 'sold') AS kind, amount FROM lines
    UNION ALL
    SELECT coalesce(sale_date, invoice_date), if(sale_date IS NULL, 'unmatched', 'returned'), amount FROM links)
SELECT date_trunc('month', moment)::DATE AS month_start, {sum_money_sql("amount", "kind = 'sold'")} AS revenue,
       {sum_money_sql("amount", "kind = 'booked'")} AS cancelled_in_month,
       {sum_money_sql("amount", "kind = 'returned'")} AS returned_from_month,
       {sum_money_sql("amount", "kind = 'unmatched'")} AS unmatched_in_month,
       {sum_money_sql("amount", "kind IN ('sold', 'booked')")} AS net_as_booked,
       {sum_money_sql("amount", "kind <> 'booked'")} AS net_by_sale
FROM entries GROUP BY month_start"""


def allocate_returned_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to earlier purchases in FIFO order and report any unmatched excess.

    Unlike ``match_cancellations``, each purchased unit is returned at most once and the lookback is unbounded.
    """
    return returns.allocate_returns(invoice_lines(spark, data_dir))


RETURN_ALLOCATIONS_SQL = f"""
WITH {STAR_CTES},
moments AS (
    SELECT customer_id, stock_code, invoice_date,
           {sum_bigint_sql("quantity", "NOT is_cancellation AND quantity > 0")} AS bought,
           {sum_bigint_sql("-quantity", "is_cancellation AND quantity < 0")} AS returned
    FROM lines WHERE stock_code || customer_id || invoice_date IS NOT NULL GROUP BY ALL),
running AS (
    SELECT *, sum(bought) OVER timeline AS bought_to, sum(returned) OVER timeline AS returned_to FROM moments
    WINDOW timeline AS (PARTITION BY customer_id, stock_code ORDER BY invoice_date)),
settled AS (
    SELECT *, lag(taken_to, 1, 0) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_date) AS taken_from
    FROM (SELECT *, returned_to + least(0, min(bought_to - returned_to)
                        OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_date)) AS taken_to
          FROM running))
SELECT * FROM (
    SELECT customer_id, stock_code, c.invoice_date AS cancelled_at, s.invoice_date AS sold_at,
           (least(c.taken_to, s.bought_to) - greatest(c.taken_from, s.bought_to - s.bought))::BIGINT AS units
    FROM settled c JOIN settled s USING (customer_id, stock_code) WHERE c.returned > 0
    UNION ALL
    SELECT customer_id, stock_code, invoice_date, NULL, (returned - taken_to + taken_from)::BIGINT FROM settled)
WHERE units > 0"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, cancellations, return rate and net amount per product."""
    return returns.product_return_rates(invoice_lines(spark, data_dir))


RETURN_RATES_SQL = f"""
WITH {STAR_CTES}
SELECT stock_code, {sum_bigint_sql("quantity", "NOT is_cancellation AND quantity > 0")} AS units_sold,
       {sum_bigint_sql("-quantity", "is_cancellation AND quantity < 0")} AS units_returned,
       units_returned / nullif(units_sold, 0) AS return_rate, {sum_money_sql("amount", "NOT is_cancellation")} AS revenue,
       {sum_money_sql("amount", "is_cancellation")} AS cancelled_amount, {sum_money_sql()} AS total_amount
FROM lines WHERE stock_code IS NOT NULL GROUP BY stock_code"""
