"""Checks on the daily files: missing days, late-arriving data and volume anomalies."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_amounts, safe_divide, total
from starmart.functions.dates import day_of_week, file_day, invoice_day
from starmart.functions.lines import line_amount, all_not_null
from starmart.operators.calendar import generate_calendar_days, generate_trading_days
from starmart.operators.cleaning import (
    group_by_checkout,
    get_distinct_lines,
    deduplicate_with_lineage,
)
from starmart.sources.day_files import day_file_name


def filter_by_file_days(raw: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the rows from the given days' files, with a ``file_day`` column added.

    Filtering directly on the file name allows predicate pushdown, so the scan skips other days.
    """
    is_requested = F.col("source_file").isin([day_file_name(day) for day in days])
    return raw.filter(is_requested).withColumn(
        "file_day", F.substring("source_file", 1, 10).try_cast("date")
    )


def find_missing_file_days(raw: DataFrame, days: Collection[date]) -> list[date]:
    """Return the given days whose file is missing or empty, in date order."""
    present_days = {
        row.file_day
        for row in filter_by_file_days(raw, days)
        .select("file_day")
        .distinct()
        .collect()
    }
    return sorted(set(days) - present_days)


def compute_day_coverage(raw: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return each day's file status, its row counts by file and by invoice date, and the length of any gap it is in."""
    by_file = raw.groupBy("source_file").agg(F.count("*").alias("n_rows"))
    by_date = raw.groupBy(invoice_day().alias("date_day")).agg(
        F.count("*").alias("n_rows_dated")
    )
    days = (
        generate_calendar_days(raw.sparkSession, start_date, end_date)
        .join(
            by_file.select(file_day("source_file").alias("date_day"), "n_rows"),
            "date_day",
            "left",
        )
        .join(by_date, "date_day", "left")
        .fillna(0)
    )
    is_present = F.col("n_rows") > 0
    # Gaps and islands: consecutive missing days share the same running count of files.
    days = days.withColumn(
        "gap_no", F.count_if(is_present).over(Window.orderBy("date_day"))
    )
    gap_days = F.count_if(~is_present).over(Window.partitionBy("gap_no"))
    return days.select(
        F.col("date_day").alias("file_day"),
        F.when(is_present, "present").otherwise("missing").alias("status"),
        "n_rows",
        "n_rows_dated",
        F.when(is_present, 0).otherwise(gap_days).cast("int").alias("gap_days"),
    )


def summarize_late_arrivals(raw: DataFrame) -> DataFrame:
    """Return the line count, amount and cumulative share of lines by days from invoice date to first file.

    Use this to size the lookback window of an incremental load.
    """
    lines = deduplicate_with_lineage(group_by_checkout(raw).cluster(raw))
    per_file_and_day = lines.groupBy(
        "source_file", invoice_day().alias("date_day")
    ).agg(F.count("*").alias("n_lines"), sum_amounts(line_amount()).alias("amount"))
    per_delay = per_file_and_day.groupBy(
        F.datediff(file_day("source_file"), "date_day").alias("days_late")
    ).agg(total("n_lines").alias("n_lines"), sum_amounts("amount").alias("amount"))
    # Unpartitioned windows are safe here: only one row per days_late value remains.
    n_with_delay = F.sum(F.when(all_not_null("days_late"), F.col("n_lines")))
    share = safe_divide(
        n_with_delay.over(Window.orderBy("days_late")),
        n_with_delay.over(Window.partitionBy()),
    )
    return per_delay.withColumn("share_arrived", share)


def detect_volume_anomalies(
    raw: DataFrame, weeks: int = 5, factor: int = 2
) -> DataFrame:
    """Compare each day's line count with the median for the same weekday over the preceding ``weeks``.

    A day is ``high`` or ``low`` if it is off by more than ``factor`` times, e.g. after a duplicated or partial export.
    """
    counts = (
        get_distinct_lines(raw)
        .groupBy(invoice_day().alias("date_day"))
        .agg(F.count("*").alias("n_lines"))
    )
    days = generate_trading_days(raw).join(counts, "date_day", "left").fillna(0)
    weekday_window = (
        Window.partitionBy(day_of_week("date_day"))
        .orderBy("date_day")
        .rowsBetween(-weeks, -1)
    )
    days = days.withColumn(
        "earlier", F.sort_array(F.collect_list("n_lines").over(weekday_window))
    )
    days = days.withColumn(
        "baseline",
        F.when(F.size("earlier") == weeks, F.get("earlier", (weeks - 1) // 2)),
    )
    n_lines = F.col("n_lines")
    baseline = F.col("baseline")
    status = (
        F.when(baseline.isNull(), "unknown")
        .when(n_lines > factor * baseline, "high")
        .when(factor * n_lines < baseline, "low")
        .otherwise("normal")
    )
    return days.select("date_day", "n_lines", "baseline", status.alias("status"))
