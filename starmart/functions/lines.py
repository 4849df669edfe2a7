"""Business rules for individual invoice lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MONEY_TYPE, NATURAL_KEY

CANCELLATION_PREFIX = "C"
UNKNOWN_CUSTOMER = "UNKNOWN"


def is_cancellation() -> Column:
    """Check whether the invoice number has the cancellation prefix. Never returns null."""
    invoice_no = F.col("invoice_no")
    return invoice_no.isNotNull() & invoice_no.startswith(CANCELLATION_PREFIX)


def is_sale() -> Column:
    """Check whether the line is not a cancellation. Lines without an invoice number count as sales."""
    return ~is_cancellation()


def is_purchase() -> Column:
    """Check whether the line is a sale with a positive quantity, as opposed to a stock correction."""
    return is_sale() & (F.col("quantity") > 0)


def is_return() -> Column:
    """Check whether the line is a cancellation with a negative quantity."""
    return is_cancellation() & (F.col("quantity") < 0)


def any_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return ~any_null(*columns)


def line_amount() -> Column:
    """Return quantity times unit price, rounded to cents (half away from zero).

    The result is a decimal, so sums do not depend on row order.
    """
    return F.round(F.col("quantity") * F.col("unit_price"), 2).cast(MONEY_TYPE)


def customer_key(customer_id: Column | None = None) -> Column:
    """Return the customer dimension key. Guests map to the unknown member, so their revenue is still reported."""
    customer_id = F.col("customer_id") if customer_id is None else customer_id
    return F.coalesce(customer_id.cast("string"), F.lit(UNKNOWN_CUSTOMER))


def order_line_id(line_seq_col: str = "line_seq") -> Column:
    """Return the surrogate key: the MD5 of the natural key and ``line_seq_col``, or null if a natural key part is null."""
    # Casting preserves the wall-clock time, whereas date_format would convert it through the session time zone.
    timestamp_str = F.substring_index(F.col("invoice_date").cast("string"), ".", 1)
    hash_input = F.concat_ws(
        "",
        "invoice_no",
        "stock_code",
        timestamp_str,
        F.col(line_seq_col).cast("string"),
    )
    # The explicit null condition lets Spark evaluate a not-null test on the key without computing the hash.
    return F.when(all_not_null(*NATURAL_KEY), F.md5(hash_input))
