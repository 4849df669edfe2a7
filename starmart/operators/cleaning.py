"""Deduplicate and normalize raw rows into clean lines.

Exact duplicates are export artifacts rather than additional sales, so they are dropped. Everything else is kept:
cancellations, guest purchases, nulls and unusual prices are real business data, and are handled downstream.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart.functions.lines import is_cancellation
from starmart.functions.text import strip
from starmart.operators.repeats import (
    should_prefilter_duplicates,
    split_duplicate_candidates,
)
from starmart.operators.skew import Groups
from starmart.schemas import LINE_COLUMNS
from starmart.settings import TASK_ROWS

CLEAN_COLUMNS = (*LINE_COLUMNS, "source_file", "is_cancellation")

# The timestamp comes first so that sorts mostly compare numbers and key ranges map to time ranges.
CHECKOUT_KEY = ("invoice_date", "invoice_no")


def group_by_checkout(raw: DataFrame) -> Groups:
    """Measure group sizes by checkout (invoice timestamp and number).

    A checkout contains all duplicates of a line and all lines that share its natural key. Clustering by checkout also
    greatly improves compression and lets later per-invoice aggregations do most of their work map-side.
    """
    return Groups.measure(raw, CHECKOUT_KEY)


def group_duplicates(raw: DataFrame) -> GroupedData:
    """Group rows by all line columns, so that exact duplicates share a group."""
    return raw.groupBy(
        *CHECKOUT_KEY, *(name for name in LINE_COLUMNS if name not in CHECKOUT_KEY)
    )


def drop_duplicate_lines(df: DataFrame) -> DataFrame:
    """Return distinct lines without lineage. Intended for small or already shuffled inputs."""
    return df.select(*LINE_COLUMNS).distinct()


def get_distinct_lines(raw: DataFrame) -> DataFrame:
    """Return distinct lines without lineage. Filters on the result are pushed down to the scan that produces it.

    Duplicates are rare, so map-side deduplication would buffer all of a task's rows, as would sorting for a wide
    shuffle. For large inputs, only rows with a duplicate hash are shuffled and compared.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        checkout_stats = group_by_checkout(df)
        if checkout_stats.n_rows <= TASK_ROWS.of(df.sparkSession):
            return drop_duplicate_lines(df)
        return checkout_stats.apply(df, lambda group, _: drop_duplicate_lines(group))

    lines = raw.select(*LINE_COLUMNS)
    if not should_prefilter_duplicates(lines):
        return deduplicate(lines)
    candidates, unique_lines = split_duplicate_candidates(lines, LINE_COLUMNS)
    return unique_lines.unionByName(deduplicate(candidates))


def get_distinct_lines_by_invoice(raw: DataFrame) -> DataFrame:
    """Return distinct lines, partitioned so that aggregating by invoice needs no second shuffle."""
    return drop_duplicate_lines(Groups.measure(raw, ["invoice_no"]).cluster(raw))


def deduplicate_with_lineage(raw: DataFrame) -> DataFrame:
    """Return distinct lines, each with its first ``source_file`` by name and its occurrence count ``n_copies``."""
    lines = group_duplicates(raw).agg(
        F.min("source_file").alias("source_file"), F.count("*").alias("n_copies")
    )
    return lines.select(*LINE_COLUMNS, "source_file", "n_copies")


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Strip descriptions and flag cancellations."""
    return lines.withColumns(
        {"description": strip("description"), "is_cancellation": is_cancellation()}
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows, then normalize them. Rows that differ only in surrounding whitespace are all kept."""
    return normalize_lines(deduplicate_with_lineage(raw))
