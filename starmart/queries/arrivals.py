"""Reports on daily file arrivals."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import arrivals, changes, statistics
from starmart.queries.definitions import (
    ALL_ROWS,
    LINE_COLUMN_LIST,
    STAR_CTES,
    file_day_sql,
    date_range_sql,
    sum_money_sql,
    trim_sql,
)
from starmart.sources.day_files import resolve_requested_days
from starmart.sources.inputs import invoice_lines, read_input

logger = logging.getLogger(__name__)


def select_file_days(
    spark: SparkSession,
    data_dir: str,
    first: date | None = date(2020, 10, 1),
    last: date | None = date(2020, 12, 31),
    days: Sequence[date] = (date(2020, 2, 29), date(2020, 6, 23), date(2020, 11, 27)),
) -> DataFrame:
    """Return rows from the files for a date range, a list of dates, or both. Dates without a file are logged."""
    raw_df = invoice_lines(spark, data_dir)
    requested_days = resolve_requested_days(first, last, days)
    if missing_days := arrivals.find_missing_file_days(raw_df, requested_days):
        logger.warning("no file for %s", ", ".join(map(str, missing_days)))
    return arrivals.filter_by_file_days(raw_df, requested_days)


ROWS_OF_DAYS_SQL = f"""
SELECT *, {file_day_sql("source_file")} AS file_day FROM invoice_lines
WHERE file_day BETWEEN '2020-10-01' AND '2020-12-31' OR file_day IN ('2020-02-29', '2020-06-23', '2020-11-27')"""


def day_coverage(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 12, 1),
    last: date = date(2021, 1, 15),
) -> DataFrame:
    """Report whether each day in a date range has a file, with the gap length for missing days.

    ``n_rows_dated`` shows whether a missing day's transactions arrived in other files.
    """
    return arrivals.compute_day_coverage(invoice_lines(spark, data_dir), first, last)


DAY_COVERAGE_SQL = f"""
WITH days AS (
    SELECT file_day, (SELECT count(*) FROM invoice_lines WHERE source_file = file_day || '.csv') AS n_rows,
           (SELECT count(*) FROM invoice_lines WHERE invoice_date::DATE = file_day) AS n_rows_dated
    FROM (SELECT {date_range_sql("DATE '2019-12-01'", "DATE '2021-01-15'")} AS file_day))
SELECT file_day, if(n_rows > 0, 'present', 'missing') AS status, n_rows, n_rows_dated,
       greatest(0, coalesce(min(file_day) FILTER (n_rows > 0) OVER (ORDER BY file_day DESC), DATE '2021-01-16')
                   - coalesce(max(file_day) FILTER (n_rows > 0) OVER (ORDER BY file_day), DATE '2019-11-30') - 1)::INT
           AS gap_days
FROM days"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines by the number of days between their invoice date and first arrival.

    Use ``share_arrived`` to size the lookback window an incremental load needs to capture a given share of lines.
    """
    return arrivals.summarize_late_arrivals(invoice_lines(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH {STAR_CTES},
delays AS (
    SELECT ({file_day_sql("source_file")} - date_day)::INT AS days_late, count(*) AS n_lines, {sum_money_sql()} AS amount
    FROM lines GROUP BY days_late)
SELECT *, (SELECT sum(n_lines) FROM delays e WHERE e.days_late <= d.days_late)
          / (SELECT sum(n_lines) FROM delays WHERE days_late IS NOT NULL) AS share_arrived
FROM delays d"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily line counts, flagging days that deviate from their weekday baseline.

    The baseline is the median for that weekday over the previous five weeks. A count below half the baseline suggests
    a partial export, and a count above twice the baseline suggests a duplicated export.
    """
    return arrivals.detect_volume_anomalies(invoice_lines(spark, data_dir))


VOLUME_ANOMALIES_SQL = f"""
WITH {STAR_CTES},
days AS (SELECT date_day, count(source_file) AS n_lines FROM dim_date LEFT JOIN lines USING (date_day) GROUP BY ALL)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN n_lines > 2 * baseline THEN 'high'
               WHEN n_lines < baseline / 2 THEN 'low' ELSE 'normal' END AS status
FROM (SELECT *, (SELECT median(n_lines)::BIGINT FROM days e WHERE d.date_day - e.date_day IN (7, 14, 21, 28, 35)
                 HAVING count(*) = 5) AS baseline
      FROM days d)"""


def backfill_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics for all past daily runs in one pass.

    Returns one row per file, with the metrics that a full reload of it and all earlier files would have reported.
    """
    return statistics.compute_run_history(invoice_lines(spark, data_dir))


RUN_HISTORY_SQL = f"""
WITH {STAR_CTES},
runs AS (
    SELECT source_file, row_number() OVER (ORDER BY source_file) AS n_source_files,
           (sum(count(*)) OVER (ORDER BY source_file))::BIGINT AS n_rows_raw
    FROM invoice_lines GROUP BY source_file)
SELECT runs.*, count(*) AS n_rows_loaded, count(DISTINCT customer_id) + max(customer_id IS NULL)::INT AS n_customers,
       count(DISTINCT stock_code) FILTER (NOT is_cancellation)
           + max(stock_code IS NULL AND NOT is_cancellation)::INT AS n_products,
       {sum_money_sql("amount", "NOT is_cancellation")} AS net_revenue
FROM runs JOIN lines ON lines.source_file <= runs.source_file GROUP BY ALL"""


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added and removed each time a daily file was resent.

    Each version is compared with the previous one. A corrected line appears as one removal and one addition.
    """
    return changes.diff_resent_files(
        invoice_lines(spark, data_dir), read_input(spark, data_dir, "incoming_lines")
    )


RESENT_FILE_CHANGES_SQL = f"""
WITH sent AS {ALL_ROWS},
versions AS (
    SELECT source_file, batch_no, lag(batch_no) OVER (PARTITION BY source_file ORDER BY batch_no) AS previous
    FROM (SELECT DISTINCT source_file, batch_no FROM sent) QUALIFY previous IS NOT NULL),
newer AS (SELECT source_file, batch_no, {LINE_COLUMN_LIST} FROM sent JOIN versions USING (source_file, batch_no)),
older AS (
    SELECT v.source_file, v.batch_no, {LINE_COLUMN_LIST}
    FROM sent s JOIN versions v ON s.source_file = v.source_file AND s.batch_no = previous)
SELECT source_file, batch_no, 'added' AS change_kind, {LINE_COLUMN_LIST} FROM (FROM newer EXCEPT FROM older)
UNION ALL SELECT source_file, batch_no, 'removed', {LINE_COLUMN_LIST} FROM (FROM older EXCEPT FROM newer)"""


def shifted_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded lines whose surrogate key would change on a reload with the incoming rows, with both keys."""
    return changes.shifted_line_keys(
        invoice_lines(spark, data_dir), read_input(spark, data_dir, "incoming_lines")
    )


SHIFTED_KEYS_SQL = f"""
SELECT invoice_no, stock_code, invoice_date, quantity, unit_price,
       md5(stem || count(*) FILTER (NOT is_new) OVER same_key) AS old_order_line_id,
       md5(stem || count(*) OVER same_key) AS new_order_line_id
FROM (SELECT {LINE_COLUMN_LIST}, invoice_no || stock_code || strftime(invoice_date, '%Y-%m-%d %H:%M:%S') AS stem,
             min(batch_no) > 0 AS is_new
      FROM {ALL_ROWS} GROUP BY ALL)
WINDOW same_key AS (PARTITION BY invoice_no, stock_code, invoice_date
                    ORDER BY unit_price, quantity, {trim_sql("description")}, customer_id, country, is_new
                    ROWS UNBOUNDED PRECEDING)
QUALIFY NOT is_new AND old_order_line_id <> new_order_line_id"""
