"""Date and time expressions. Timestamps are timezone-naive, and nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
SUNDAY, SATURDAY = 0, 6


def file_day(file_name_col: str) -> Column:
    """Parse the date from a file named exactly ``YYYY-MM-DD.csv``. Return null for other names or invalid dates."""
    file_name = F.col(file_name_col)
    return F.when(
        file_name.rlike(rf"^{DATE_PATTERN}\.csv\z"),
        F.substring(file_name, 1, 10).try_cast("date"),
    )


def invoice_day() -> Column:
    """Return the date part of ``invoice_date``."""
    return F.col("invoice_date").cast("date")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week."""
    return F.trunc(day, "week")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would attach the session time zone."""
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp_col))


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Check whether the day is a Saturday or a Sunday."""
    return day_of_week(day).isin(SUNDAY, SATURDAY)


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date`` inclusive, or no rows if either is null."""
    return F.explode(F.sequence(start_date, end_date))


def fiscal_period(day: Column | str, start_month: int) -> dict[str, Column]:
    """Return the fiscal year, quarter and month. A year begins in ``start_month`` and is labelled by its start year."""
    shifted = F.add_months(day, 1 - start_month)
    return {
        "fiscal_year": F.year(shifted),
        "fiscal_quarter": F.quarter(shifted),
        "fiscal_month": F.month(shifted),
    }
