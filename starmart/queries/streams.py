"""Streaming queries that update tables incrementally. Rerunning with the same target resumes from the checkpoint."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_amounts
from starmart.functions.lines import line_amount, is_cancellation
from starmart.incremental.dimensions import CustomerDimension
from starmart.incremental.facts import AccumulatedFacts
from starmart.incremental.lines import CleanLines
from starmart.incremental.links import CancellationLinks
from starmart.incremental.totals import HourlyTotals
from starmart.plans.extract import land_days
from starmart.plans.runs import LANDING_FOLDER
from starmart.queries.definitions import (
    AMOUNT_EXPR,
    IS_CANCELLATION_EXPR,
    FILE_CTES,
    STAR_CTES,
    sum_money_sql,
)
from starmart.sources.deliveries import Deliveries
from starmart.sources.inputs import stream_input
from starmart.sources.scratch import new_target_path
from starmart.streaming.ingest import ingest_new_files
from starmart.streaming.monitor import FileCounts, null_counts_by_file
from starmart.streaming.runner import run_available_now


def _stream_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "invoice_lines")


def stream_ingest_day_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stopped_at: datetime = datetime(2021, 3, 15),
) -> DataFrame:
    """Ingest daily files across three runs of the stream and return per-file totals.

    The first run ingests files delivered before ``stopped_at``, the second the rest, and the third finds no new files.
    """
    source = Deliveries.from_tables(spark, data_dir)
    target = target or new_target_path(spark, "ingest")
    landing_dir = f"{target}/{LANDING_FOLDER}"
    for deliveries in (source.before(stopped_at), source):
        land_days(deliveries, None, landing_dir)
        ingest_new_files(spark, landing_dir, target)
    ingested_df = ingest_new_files(spark, landing_dir, target)
    return ingested_df.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("customer_id")).alias("n_guest_rows"),
        F.count_if(is_cancellation()).alias("n_cancellations"),
        sum_amounts(line_amount()).alias("amount"),
    )


INGESTED_FILES_SQL = f"""
WITH {FILE_CTES}
SELECT source_file, count(*) AS n_rows, count(*) - count(customer_id) AS n_guest_rows,
       count(*) FILTER ({IS_CANCELLATION_EXPR}) AS n_cancellations, {sum_money_sql(AMOUNT_EXPR)} AS amount
FROM held_rows GROUP BY source_file"""


def stream_clean_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean, deduplicate and append invoice lines. Duplicates are dropped no matter how late they arrive."""
    target = target or new_target_path(spark, "clean-lines")
    return run_available_now(
        _stream_invoice_lines(spark, data_dir), CleanLines(spark, target), target
    )


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally aggregate revenue by hour and country, updating past hours with late-arriving lines."""
    target = target or new_target_path(spark, "hourly-totals")
    return run_available_now(
        _stream_invoice_lines(spark, data_dir), HourlyTotals(spark, target), target
    )


HOURLY_REVENUE_SQL = f"""
WITH {STAR_CTES}
SELECT date_trunc('hour', invoice_date) AS hour_start, country, count(*) AS n_lines,
       {sum_money_sql("amount", "NOT is_cancellation")} AS revenue, {sum_money_sql("amount", "is_cancellation")} AS cancelled_amount
FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL"""


def stream_dim_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the customer dimension from lines that may arrive out of order."""
    target = target or new_target_path(spark, "customers")
    return run_available_now(
        _stream_invoice_lines(spark, data_dir), CustomerDimension(spark, target), target
    )


def stream_fact_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the fact table, reassigning surrogate keys when a late line has an existing natural key."""
    target = target or new_target_path(spark, "facts")
    return run_available_now(
        _stream_invoice_lines(spark, data_dir), AccumulatedFacts(spark, target), target
    )


def stream_match_cancellations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally match cancellations to sales, updating a link when a late-arriving sale is a better match."""
    target = target or new_target_path(spark, "links")
    return run_available_now(
        _stream_invoice_lines(spark, data_dir), CancellationLinks(spark, target), target
    )


def stream_quality_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally count nulls per source file.

    A file fails as soon as a row has a null invoice number, stock code, invoice date or quantity. Null customer IDs
    are counted but do not fail the file.
    """
    target = target or new_target_path(spark, "file-counts")
    return run_available_now(
        null_counts_by_file(_stream_invoice_lines(spark, data_dir)),
        FileCounts(spark, target),
        target,
    )


NULL_COUNTS_SQL = """
SELECT source_file, count(*) AS n_rows, n_rows - count(invoice_no) AS n_null_invoice_no,
       n_rows - count(stock_code) AS n_null_stock_code, n_rows - count(invoice_date) AS n_null_invoice_date,
       n_rows - count(quantity) AS n_null_quantity, n_rows - count(customer_id) AS n_null_customer_id,
       if(n_null_invoice_no + n_null_stock_code + n_null_invoice_date + n_null_quantity > 0, 'fail', 'pass') AS status
FROM invoice_lines GROUP BY source_file"""
