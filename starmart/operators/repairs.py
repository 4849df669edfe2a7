"""Suggest imputations for values missing from an export, for manual review. The warehouse is not modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.lines import all_not_null, is_sale, any_null
from starmart.functions.text import strip
from starmart.operators.cleaning import deduplicate_with_lineage
from starmart.operators.frames import prefilter_by_keys
from starmart.operators.skew import Groups
from starmart.schemas import LINE_COLUMNS
from starmart.sources.scratch import materialize

_INVOICE_FILL_COLUMNS = ("invoice_date", "country")
_PRODUCT_FILL_COLUMNS = ("description", "unit_price")


def fill_missing_values(raw: DataFrame) -> DataFrame:
    """Return the lines missing a timestamp, country, description or price, imputed from other rows where possible.

    Timestamp and country are filled if the invoice has exactly one distinct non-null value. Description and price use
    the mode of the product's sales with a positive price, with ties resolved to the greatest value.
    ``filled_columns`` lists the imputed columns.
    """
    fill_columns = (*_INVOICE_FILL_COLUMNS, *_PRODUCT_FILL_COLUMNS)
    incomplete_lines = materialize(
        deduplicate_with_lineage(raw.filter(any_null(*fill_columns)))
    )

    invoice_headers = (
        prefilter_by_keys(raw, incomplete_lines, ["invoice_no"])
        .select("invoice_no", *_INVOICE_FILL_COLUMNS)
        .distinct()
    )
    invoice_fill_exprs = (
        F.when(F.min(name) == F.max(name), F.min(name)).alias(f"likely_{name}")
        for name in _INVOICE_FILL_COLUMNS
    )
    invoice_stats, product_stats = Groups.measure_each(
        incomplete_lines, ["invoice_no"], ["stock_code"]
    )
    filled = invoice_stats.lookup(
        incomplete_lines, invoice_headers.groupBy("invoice_no").agg(*invoice_fill_exprs)
    )

    listing_counts = (
        raw.filter(is_sale() & (F.col("unit_price") > 0))
        .groupBy("stock_code", *_PRODUCT_FILL_COLUMNS)
        .count()
    )
    listing_counts = materialize(
        listing_counts.withColumn(
            "description", F.nullif(strip("description"), F.lit(""))
        )
    )
    for name in _PRODUCT_FILL_COLUMNS:
        filled = product_stats.lookup(
            filled, _get_mode_by_product(listing_counts, name)
        )

    filled_names = (
        F.when(F.isnull(name) & all_not_null(f"likely_{name}"), name)
        for name in fill_columns
    )
    filled = filled.withColumn(
        "filled_columns", F.array_compact(F.array(*filled_names))
    )
    filled = filled.withColumns(
        {name: F.coalesce(name, f"likely_{name}") for name in fill_columns}
    )
    return filled.select(*LINE_COLUMNS, "source_file", "filled_columns")


def _get_mode_by_product(listing_counts: DataFrame, column: str) -> DataFrame:
    counts = (
        listing_counts.filter(all_not_null(column))
        .groupBy("stock_code", column)
        .agg(F.sum("count").alias("n_rows"))
    )
    return counts.groupBy("stock_code").agg(
        F.max(F.struct("n_rows", column))[column].alias(f"likely_{column}")
    )
