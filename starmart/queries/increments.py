"""Incremental load queries that run an initial load and then apply incoming batches in order."""

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental.base import INITIAL_LOAD, IncrementalTable, apply_batches
from starmart.incremental.dimensions import CustomerDimension, ProductDimension
from starmart.incremental.facts import UpsertedFacts
from starmart.incremental.lines import RawFiles
from starmart.incremental.totals import DailyTotals
from starmart.operators.changes import with_change_type
from starmart.plans.warehouse import Warehouse
from starmart.queries.definitions import (
    ALL_ROWS,
    AMOUNT_EXPR,
    IS_CANCELLATION_EXPR,
    LINE_COLUMN_LIST,
    STAR_CTES,
    sum_money_sql,
    build_star_ctes,
    trim_sql,
)
from starmart.sources.inputs import invoice_lines, read_input
from starmart.sources.scratch import new_target_path


def _get_initial_and_final_state(
    spark: SparkSession, data_dir: str, table: IncrementalTable
) -> tuple[DataFrame, DataFrame]:
    table.apply(INITIAL_LOAD, invoice_lines(spark, data_dir))
    initial_df = table.read()
    apply_batches(table, read_input(spark, data_dir, "incoming_lines"))
    return initial_df, table.read()


def _get_final_state(
    spark: SparkSession, data_dir: str, table: IncrementalTable
) -> DataFrame:
    return _get_initial_and_final_state(spark, data_dir, table)[1]


def merge_staging_increment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the batches into the staging table, inserting only new lines.

    The result matches a full reload. Each batch logs its inserted and skipped row counts. The target is
    a warehouse, whose marts can then be built or refreshed.
    """
    return _get_final_state(
        spark,
        data_dir,
        Warehouse(spark, target or new_target_path(spark, "warehouse")).staging,
    )


MERGED_LINES_SQL = f"WITH {build_star_ctes(ALL_ROWS)} SELECT {LINE_COLUMN_LIST}, source_file, is_cancellation FROM lines"


def replace_resent_days(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep the raw rows from the latest version of each file.

    A batch overwrites only the files it contains, so rows missing from a resent file are deleted.
    ``batch_no`` is 0 for rows from the initial load.
    """
    return _get_final_state(
        spark, data_dir, RawFiles(spark, target or new_target_path(spark, "raw-files"))
    )


LAST_FILE_VERSIONS_SQL = f"SELECT * FROM {ALL_ROWS} QUALIFY batch_no = max(batch_no) OVER (PARTITION BY source_file)"


def upsert_fact_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the batches into the fact table by surrogate key, so that corrected lines replace their originals.

    Each row records the latest batch that contained its key. Rows with a null key are stored separately.
    """
    return _get_final_state(
        spark, data_dir, UpsertedFacts(spark, target or new_target_path(spark, "facts"))
    )


UPSERTED_FACTS_SQL = f"""
SELECT * FROM (
    SELECT md5(invoice_no || stock_code || strftime(invoice_date, '%Y-%m-%d %H:%M:%S') || row_number() OVER same_key)
               AS order_line_id,
           invoice_no, stock_code, coalesce(l.customer_id::TEXT, 'UNKNOWN') AS customer_id,
           invoice_date::DATE AS date_day, invoice_date, quantity, unit_price, {AMOUNT_EXPR}::DECIMAL(18, 2) AS line_amount,
           {IS_CANCELLATION_EXPR} AS is_cancellation, batch_no
    FROM (SELECT DISTINCT {LINE_COLUMN_LIST}, batch_no FROM {ALL_ROWS}) l
    WINDOW same_key AS (PARTITION BY batch_no, invoice_no, stock_code, invoice_date
                        ORDER BY unit_price, quantity, {trim_sql("description")}, l.customer_id))
WHERE order_line_id IS NOT NULL QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_line_id)"""


def _merged_dimension_sql(model: str, key: str) -> str:
    return f"""
SELECT after.*, CASE WHEN before.was_there IS NULL THEN 'inserted'
                     WHEN after IS NOT DISTINCT FROM before.old THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM (WITH {build_star_ctes(ALL_ROWS)} FROM {model}) after
LEFT JOIN (WITH {STAR_CTES} SELECT {key}, old, true AS was_there FROM {model} old) before
  ON after.{key} IS NOT DISTINCT FROM before.{key}"""


def merge_dim_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the batches into the customer dimension and label each row with its change type.

    The result matches a full rebuild. ``change_kind`` is ``inserted``, ``updated`` or ``unchanged`` relative to the
    initial load.
    """
    dimension = CustomerDimension(spark, target or new_target_path(spark, "customers"))
    initial_df, final_df = _get_initial_and_final_state(spark, data_dir, dimension)
    return with_change_type(final_df, initial_df, "customer_id")


MERGED_CUSTOMERS_SQL = _merged_dimension_sql("dim_customers", "customer_id")


def merge_dim_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the batches into the product dimension and label each row with its change type.

    Resent lines do not increment ``n_times_sold``, so the result matches a full rebuild.
    """
    dimension = ProductDimension(spark, target or new_target_path(spark, "products"))
    initial_df, final_df = _get_initial_and_final_state(spark, data_dir, dimension)
    return with_change_type(final_df, initial_df, "stock_code")


MERGED_PRODUCTS_SQL = _merged_dimension_sql("dim_products", "stock_code")


def refresh_daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh daily totals for new days and late-arriving lines.

    Only days with new lines are recomputed. ``last_batch_no`` lets consumers find the days changed since a report.
    """
    return _get_final_state(
        spark,
        data_dir,
        DailyTotals(spark, target or new_target_path(spark, "daily-totals")),
    )


REFRESHED_TOTALS_SQL = f"""
SELECT invoice_date::DATE AS date_day, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       {sum_money_sql(AMOUNT_EXPR, f"NOT {IS_CANCELLATION_EXPR}")} AS revenue, {sum_money_sql(AMOUNT_EXPR, IS_CANCELLATION_EXPR)} AS cancelled_amount,
       nullif(max(batch_no), 0) AS last_batch_no
FROM (SELECT {LINE_COLUMN_LIST}, min(batch_no) AS batch_no FROM {ALL_ROWS} GROUP BY ALL)
WHERE invoice_date IS NOT NULL GROUP BY date_day"""
