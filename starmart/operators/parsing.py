"""Parse CSV lines into typed columns and report why a line is malformed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import csv
from starmart.schemas import LINE_COLUMNS

# Converters for the non-string columns, in the order in which parse errors are reported.
_CONVERSIONS = {
    "quantity": csv.as_integer,
    "invoice_date": csv.as_time,
    "unit_price": csv.as_price,
    "customer_id": csv.as_customer_id,
}


def parse_lines(
    lines: DataFrame,
    field_indexes: Column | None = None,
    n_fields: Column | None = None,
) -> DataFrame:
    """Parse ``line_text``, adding the eight typed columns, ``is_well_formed`` and a ``reason`` for malformed lines.

    The reason is ``fields`` or the first column that fails to parse. An empty line is neither well-formed nor
    malformed. For files with a different layout, ``n_fields`` is the expected field count and ``field_indexes`` is an
    array with the field index of each of the eight columns, or -1 if the column is absent.
    """
    text, fields = F.col("_text"), F.col("_fields")
    n_fields = F.lit(len(LINE_COLUMNS)) if n_fields is None else n_fields
    raw_columns = {name: F.col(f"_{name}") for name in LINE_COLUMNS}
    extracted_fields = {
        f"_{name}": F.get(
            fields, index if field_indexes is None else F.get(field_indexes, index)
        )
        for index, name in enumerate(LINE_COLUMNS)
    }
    typed_columns = {
        name: _CONVERSIONS.get(name, csv.as_text)(field)
        for name, field in raw_columns.items()
    }

    reason = F.when(text == "", None).when(
        ~F.size(fields).eqNullSafe(n_fields), "fields"
    )
    for name in _CONVERSIONS:
        must_have_value = F.lit(True) if name == "quantity" else raw_columns[name] != ""
        reason = reason.when(must_have_value & F.isnull(name), name)

    stripped = lines.withColumn("_text", csv.strip_carriage_return(F.col("line_text")))
    parsed = (
        stripped.withColumn("_fields", csv.split_fields(text))
        .withColumns(extracted_fields)
        .withColumns(typed_columns)
    )
    # Emit the columns from a generator to block predicate pushdown. Otherwise a filter on them would be pushed
    # below the projection and split the line again for every check.
    result = parsed.select(
        *lines.columns,
        F.inline(F.array(F.struct(*LINE_COLUMNS, reason.alias("reason")))),
    )
    return result.withColumn(
        "is_well_formed", F.isnull("reason") & F.isnotnull("quantity")
    )
