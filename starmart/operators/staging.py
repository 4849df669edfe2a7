"""Add keys and amounts to cleaned lines, and build the fact table from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import invoice_day
from starmart.functions.lines import (
    line_amount,
    customer_key,
    is_cancellation,
    order_line_id,
)
from starmart.functions.text import strip
from starmart.operators.cleaning import (
    group_by_checkout,
    clean_lines,
    group_duplicates,
    normalize_lines,
)
from starmart.operators.frames import union_by_name
from starmart.operators.repeats import split_duplicate_candidates
from starmart.operators.skew import Groups, running_count
from starmart.schemas import (
    FACT_COLUMNS,
    LINE_AMOUNT_TYPE,
    LINE_COLUMNS,
    NATURAL_KEY,
    STAGED_COLUMNS,
)


def get_line_seq_order(
    stripped_description: Column | str = "description",
) -> list[Column | str]:
    """Return the sort order within a natural key. It covers all other columns, so surrogate keys are deterministic."""
    return ["unit_price", "quantity", stripped_description, "customer_id", "country"]


def with_line_seq(
    lines: DataFrame,
    checkout_stats: Groups,
    order_by: Sequence[Column | str],
    *extra_keys: str
) -> DataFrame:
    """Add ``line_seq``, the row number among lines with the same natural key. Nulls sort last."""
    return checkout_stats.scan(
        lines,
        order_by,
        ["stock_code", *extra_keys],
        nulls_last=True,
        line_seq=running_count(),
    )


def staging_lines(raw: DataFrame, by_time: bool = False) -> DataFrame:
    """Clean the raw rows and add ``line_seq``.

    Deduplication and row numbering share one shuffle. With ``by_time``, that shuffle also range-partitions the rows
    by time, ready for writing. Every downstream model is a projection or an aggregate of the result.
    """

    def clean_and_number(df: DataFrame, checkout_stats: Groups) -> DataFrame:
        return with_line_seq(clean_lines(df), checkout_stats, get_line_seq_order())

    return group_by_checkout(raw).apply(raw, clean_and_number, by_time)


def prepare_staging_for_storage(
    raw: DataFrame, by_time: bool = False, carrying: Sequence[str] = ()
) -> DataFrame:
    """Build staging lines in their storage format, which ``normalize_lines`` converts to cleaned lines.

    Descriptions are kept as received, for comparison with later rows. ``later_files`` lists any other files that
    contain a line, so that it can be retained if its first file is removed. Each ``carrying`` column takes the
    maximum value across the line's duplicates.
    """

    def deduplicate_and_number(df: DataFrame, checkout_stats: Groups) -> DataFrame:
        source_files = F.sort_array(F.collect_set("source_file"))
        lines = group_duplicates(df).agg(
            F.get(source_files, 0).alias("source_file"),
            F.when(
                F.size(source_files) > 1, F.slice(source_files, 2, F.size(source_files))
            ).alias("later_files"),
            F.count("*").alias("n_copies"),
            *(F.max(name).alias(name) for name in carrying),
        )
        return with_line_seq(
            lines,
            checkout_stats,
            [*get_line_seq_order(strip("description")), "description"],
        )

    return (
        group_by_checkout(raw)
        .apply(raw, deduplicate_and_number, by_time)
        .withColumn("invoice_date_day", invoice_day())
    )


def prepare_staging_with_prefilter(raw: DataFrame) -> DataFrame:
    """Return the same rows as ``prepare_staging_for_storage`` without shuffling most of them.

    A row with a unique natural key has no duplicates and gets ``line_seq`` 1, so only the other rows are shuffled.
    """
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        raw.select(*LINE_COLUMNS, "source_file"), NATURAL_KEY
    )
    deduplicated = prepare_staging_for_storage(duplicate_candidates, by_time=True)
    unique_rows = unique_rows.withColumns(
        {"n_copies": F.lit(1), "line_seq": F.lit(1), "invoice_date_day": invoice_day()}
    )
    return union_by_name([unique_rows, deduplicated]).select(*deduplicated.columns)


def restore_raw_rows(stored_lines: DataFrame, *extra_columns: Column) -> DataFrame:
    """Explode stored staging lines back into raw rows, one per line and source file."""
    source_files = F.array_prepend(
        F.coalesce("later_files", F.array()), F.col("source_file")
    )
    return stored_lines.select(
        *LINE_COLUMNS, F.explode(source_files).alias("source_file"), *extra_columns
    )


def with_staged_columns(lines: DataFrame) -> DataFrame:
    """Add the invoice day, cancellation flag, amount and surrogate key to lines that already have ``line_seq``."""
    return lines.withColumns(
        {
            # Reuse the stored day column if present, so that filters on it still prune partitions.
            "invoice_date_day": (
                F.col("invoice_date_day")
                if "invoice_date_day" in lines.columns
                else invoice_day()
            ),
            "is_cancellation": is_cancellation(),
            "line_amount": line_amount().cast(LINE_AMOUNT_TYPE),
            "order_line_id": order_line_id(),
        }
    )


def stage_lines(staging: DataFrame) -> DataFrame:
    """Build the staged lines that feed the marts. Lineage columns are dropped."""
    return with_staged_columns(staging).select(*STAGED_COLUMNS)


def fact_order_lines(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the fact table: one row per staged line, with foreign keys to the three dimensions.

    Cancellations remain separate rows: they do not reference the original sale, so they cannot be netted reliably.
    """
    keyed_lines = staged.withColumns(
        {"customer_id": customer_key(), "date_day": F.col("invoice_date_day")}
    )
    return keyed_lines.select(*FACT_COLUMNS, *extra_columns)


def facts_from_raw(raw: DataFrame, by_time: bool = False) -> DataFrame:
    """Build fact rows from raw rows."""
    return fact_order_lines(stage_lines(staging_lines(raw, by_time)))
