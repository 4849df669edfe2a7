"""Column expressions for parsing and validating the lines of a daily CSV file.

Spark's CSV reader is too permissive to detect malformed records: it accepts unclosed quotes, reads ``1,50`` as 150,
skips blank lines, and does not validate columns that are pruned from the query.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.dates import DATE_PATTERN
from starmart.functions.text import strip
from starmart.schemas import CSV_HEADER, PRICE_TYPE

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_RECORD = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

# One field of a valid record plus its trailing comma. The capture group excludes the enclosing quotes.
_FIELD_CONTENT = r'"?((?<=")(?:[^"]++|"")*+|[^,"]*+)"?,'


def split_header(header_line: Column | str) -> Column:
    """Split a header on every comma into trimmed column names. A null header yields an empty array."""
    column_names = F.transform(F.split(header_line, ","), lambda name: strip(name))
    return F.coalesce(column_names, F.array().cast("array<string>"))


def is_valid_header(header_line: Column | str) -> Column:
    """Check whether the column names match ``CSV_HEADER`` in count, order and case."""
    return split_header(header_line) == F.lit(list(CSV_HEADER))


def first_header_mismatch(column_names: Column) -> Column:
    """Return the 1-based position of the first mismatch with ``CSV_HEADER``, or null if there is none."""
    matches = F.zip_with(
        column_names,
        F.lit(list(CSV_HEADER)),
        lambda actual, expected: actual.eqNullSafe(expected),
    )
    return F.nullif(F.array_position(matches, False), F.lit(0)).cast("int")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields without enclosing quotes. Return null if quotes are unbalanced or misplaced."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), regex_fields
    )


def as_text(field: Column) -> Column:
    """Unescape doubled quotes, returning null for an empty field."""
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))


def as_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if invalid."""
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))


def as_customer_id(text: Column) -> Column:
    """Parse a 64-bit id, returning null if invalid. Ids are exported as floats, so a trailing ``.0`` is allowed."""
    return F.when(
        text.rlike(r"^[+-]?\d+(\.0)?\z"),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def as_time(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp, returning null if invalid."""
    return F.when(
        text.rlike(rf"^{DATE_PATTERN} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def as_price(text: Column) -> Column:
    """Parse a plain decimal number, returning null if it is invalid or does not fit ``PRICE_TYPE`` exactly."""
    return F.when(
        text.rlike(r"^[+-]?(?=\.?\d)\d*+(\.\d{0,4}+0*+)?\z"), text.try_cast(PRICE_TYPE)
    )
