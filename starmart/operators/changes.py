"""Change detection between two versions of a table or file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import total
from starmart.functions.lines import all_not_null, order_line_id
from starmart.functions.text import strip
from starmart.operators.cleaning import group_by_checkout, group_duplicates
from starmart.operators.frames import (
    null_safe_join,
    prefilter_by_keys,
    combine_single_rows,
    union_by_name,
)
from starmart.operators.skew import Groups, running_count, running_sum
from starmart.operators.staging import get_line_seq_order
from starmart.schemas import LINE_COLUMNS, NATURAL_KEY
from starmart.sources.scratch import materialize


def with_change_type(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Label each dimension row as ``inserted``, ``updated`` or ``unchanged`` relative to an earlier version."""
    row = F.struct(*after.columns)
    joined = null_safe_join(
        after, before.select(key, row.alias("_before")), [key], "left"
    )
    kind = (
        F.when(F.isnull("_before"), "inserted")
        .when(row == F.col("_before"), "unchanged")
        .otherwise("updated")
    )
    return joined.select(*after.columns, kind.alias("change_kind"))


def count_changes(
    before: DataFrame, after: DataFrame, segment_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row with both versions' row counts and the number of rows removed and added, including duplicates.

    Set ``segment_by`` to columns in which changes cluster, such as a timestamp. Both versions are still fully scanned,
    but rows are shuffled and compared only for segments whose row count or 128-bit checksum differs.
    """
    columns, sign = before.columns, F.col("_sign")
    combined = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )
    row_counts = combined.agg(
        F.count_if(sign < 0).alias("n_rows_before"),
        F.count_if(sign > 0).alias("n_rows_after"),
    )
    if segment_by:
        # xxhash64 skips nulls, so hash the null flags too. Sum the hashes as 32-bit halves to avoid overflow.
        hashes = [
            F.xxhash64(F.lit(salt), *columns, *map(F.isnull, columns))
            for salt in range(2)
        ]
        halves = [
            F.shiftright(value, shift).bitwiseAND(0xFFFFFFFF)
            for value in hashes
            for shift in (0, 32)
        ]
        deltas = (F.abs(F.sum(sign * part)) for part in (F.lit(1), *halves))
        changed_segments = (
            combined.groupBy(*segment_by)
            .agg(F.greatest(*deltas).alias("_gap"))
            .filter("_gap > 0")
        )
        combined = prefilter_by_keys(
            combined, materialize(changed_segments.drop("_gap")), segment_by
        )
    net_counts = combined.groupBy(*columns).agg(F.sum(sign).alias("_sign"))
    removed = total(F.when(sign < 0, -sign))
    added = total(F.when(sign > 0, sign))
    return combine_single_rows(
        row_counts, net_counts.agg(removed.alias("n_removed"), added.alias("n_added"))
    )


def diff_resent_files(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the lines ``added`` and ``removed`` each time a file was resent in a batch.

    Each row takes part in at most two comparisons: as the newer side in its own batch, and as the older side in the
    file's next batch. A line has changed if it appears on only one side. Rows of files sent once are never shuffled.
    """
    # Existing rows get a null batch_no, which sorts before all batches.
    rows = union_by_name([existing, incoming]).withColumn(
        "version", F.struct("batch_no")
    )
    version_window = Window.partitionBy("source_file").orderBy("version")
    versions = rows.select("source_file", "version").distinct()
    versions = versions.withColumns(
        {
            "newer_in": F.when(
                F.row_number().over(version_window) > 1, F.col("version.batch_no")
            ),
            "older_in": F.lead("version.batch_no").over(version_window),
        }
    )
    versions = materialize(
        versions.filter("newer_in IS NOT NULL OR older_in IS NOT NULL")
    )

    comparison_sides = F.array(
        F.struct(F.col("newer_in").alias("batch_no"), F.lit(True).alias("is_newer")),
        F.struct(F.col("older_in").alias("batch_no"), F.lit(False).alias("is_newer")),
    )
    resent = Groups.measure(rows, ["source_file"]).lookup(
        rows, versions, "inner", also_on=["version"]
    )
    line_presence = (
        resent.select("source_file", *LINE_COLUMNS, F.inline(comparison_sides))
        .filter(all_not_null("batch_no"))
        .groupBy("source_file", "batch_no", *LINE_COLUMNS)
        .agg(
            F.bool_or("is_newer").alias("in_newer"),
            F.bool_or(~F.col("is_newer")).alias("in_older"),
        )
    )
    kind = F.when(F.col("in_newer"), "added").otherwise("removed").alias("change_kind")
    return line_presence.filter("in_newer <> in_older").select(
        "source_file", "batch_no", kind, *LINE_COLUMNS
    )


def shifted_line_keys(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the existing lines whose surrogate key changes when ``incoming`` is loaded, with the old and new keys.

    A new line is sorted among the lines that share its natural key, which increments the sequence numbers after it.
    External references to those surrogate keys then point to a different line.
    """

    def add_sequence_numbers(df: DataFrame, checkout_stats: Groups) -> DataFrame:
        lines = group_duplicates(df).agg(F.bool_and("is_new").alias("is_new"))
        order_by = [*get_line_seq_order(strip("description")), "is_new"]
        seq_columns = {
            "old_seq": running_sum(F.when(~F.col("is_new"), 1)),
            "new_seq": running_count(),
        }
        return checkout_stats.scan(
            lines, order_by, ["stock_code"], nulls_last=True, **seq_columns
        )

    candidates = prefilter_by_keys(existing, incoming, NATURAL_KEY)
    rows = union_by_name(
        [
            candidates.withColumn("is_new", F.lit(False)),
            incoming.withColumn("is_new", F.lit(True)),
        ]
    )
    rows = rows.filter(all_not_null(*NATURAL_KEY))
    renumbered = (
        group_by_checkout(rows)
        .apply(rows, add_sequence_numbers)
        .filter("NOT is_new AND new_seq > old_seq")
    )
    keys = order_line_id("old_seq").alias("old_order_line_id"), order_line_id(
        "new_seq"
    ).alias("new_order_line_id")
    return renumbered.select(*NATURAL_KEY, "quantity", "unit_price", *keys)
