"""Date spines and calendar dimensions, so that daily reports include days without transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import (
    day_of_week,
    explode_date_range,
    fiscal_period,
    invoice_day,
    is_weekend,
)
from starmart.functions.lines import all_not_null

APRIL = 4


def generate_calendar_days(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Generate one ``date_day`` row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(max(0, (end_date - start_date).days + 1), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_day")
    )


def get_trading_period(lines: DataFrame) -> DataFrame:
    """Return one row with the invoice date range as ``first_day`` and ``last_day``, both null if no line has a date."""
    return lines.agg(
        F.min(invoice_day()).alias("first_day"), F.max(invoice_day()).alias("last_day")
    )


def generate_trading_days(lines: DataFrame) -> DataFrame:
    """Generate one ``date_day`` row per calendar day in the trading period."""
    return get_trading_period(lines).select(
        explode_date_range("first_day", "last_day").alias("date_day")
    )


def dim_date(lines: DataFrame) -> DataFrame:
    """Build the date dimension for the trading period."""
    return generate_trading_days(lines).select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        day_of_week("date_day").alias("day_of_week"),
        F.weekofyear("date_day").alias("iso_week"),
        is_weekend("date_day").alias("is_weekend"),
    )


def with_holidays(country_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and ``holiday_name`` by ``country`` and ``date_day``. Duplicate holidays add no rows."""
    unique_holidays = holidays.groupBy(
        "country", F.col("holiday_date").alias("date_day")
    ).agg(F.lit(True).alias("is_holiday"), F.min("holiday_name").alias("holiday_name"))
    return country_days.join(unique_holidays, ["country", "date_day"], "left").fillna(
        False, ["is_holiday"]
    )


def build_fiscal_holiday_calendar(
    lines: DataFrame, holidays: DataFrame, fiscal_start_month: int = APRIL
) -> DataFrame:
    """Build a per-country calendar for the trading period, with fiscal periods, holidays and business days."""
    first_day, last_day = (
        F.lit(day).cast("date") for day in get_trading_period(lines).first()
    )
    countries = lines.filter(all_not_null("country")).select("country").distinct()
    days = countries.select(
        "country", explode_date_range(first_day, last_day).alias("date_day")
    )
    calendar = with_holidays(
        days.withColumns(fiscal_period("date_day", fiscal_start_month)), holidays
    )
    return calendar.withColumn(
        "is_business_day", ~(F.col("is_holiday") | is_weekend("date_day"))
    )
