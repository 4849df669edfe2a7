"""Aggregates that follow the warehouse's conventions: empty sums are 0 and ties are broken deterministically."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.lines import line_amount, is_cancellation, is_sale
from starmart.schemas import MONEY_TYPE


def total(value: Column | str) -> Column:
    """Sum a count or quantity, returning 0 instead of null."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_amounts(value: Column | str) -> Column:
    """Sum monetary amounts and cast the result to ``MONEY_TYPE``."""
    return total(value).cast(MONEY_TYPE)


def revenue() -> Column:
    """Sum sale amounts. Cancellations are excluded, not subtracted."""
    return sum_amounts(F.when(is_sale(), line_amount()))


def cancelled_amount() -> Column:
    """Sum cancellation amounts, preserving their sign."""
    return sum_amounts(F.when(is_cancellation(), line_amount()))


def timestamped_value(value: Column, timestamp: Column) -> Column:
    """Pair a timestamp and a value in an (``at``, ``value``) struct, or return null if either is null.

    The maximum of these structs gives the latest non-null value, with ties going to the greatest value. Unlike
    ``max_by``, this skips nulls, is deterministic, and can be merged with maxima computed later.
    """
    return F.when(
        value.isNotNull() & timestamp.isNotNull(),
        F.struct(timestamp.alias("at"), value.alias("value")),
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    dividend, divisor = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
