"""Duplicate detection for mostly unique data. All counts are exact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import total
from starmart.functions.lines import all_not_null
from starmart.operators.frames import (
    prefilter_by_keys,
    combine_single_rows,
    split_by_candidate_keys,
)
from starmart.operators.skew import Groups
from starmart.settings import TASK_ROWS
from starmart.sources.scratch import materialize

# If the data fits in this many tasks, a full shuffle is faster than prefiltering.
_MAX_TASKS_WITHOUT_PREFILTER = 4


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated value combinations of ``columns`` with their ``n_rows``. Nulls compare equal.

    If most values are unique, map-side aggregation only wastes memory. In that case only hashes are shuffled, and
    values are counted only for duplicated hashes. An approximate distinct count selects between the two plans.
    """
    hashed_df = df.select(*columns, F.xxhash64(*columns).alias("_hash"))
    n_rows, n_distinct = hashed_df.agg(
        F.count("*"), F.approx_count_distinct("_hash")
    ).first()
    if n_distinct > max(TASK_ROWS.of(df.sparkSession), n_rows / 2):
        hashed_df = prefilter_by_keys(
            hashed_df, _find_duplicate_hashes(hashed_df), ["_hash"]
        )
    return _count_duplicates(hashed_df.drop("_hash"))


def should_prefilter_duplicates(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to benefit from ``split_duplicate_candidates``."""
    return df.count() > _MAX_TASKS_WITHOUT_PREFILTER * TASK_ROWS.of(df.sparkSession)


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``columns`` and rows known to be unique. Nulls compare equal.

    Only hashes are shuffled. The candidates are materialized for comparison by value; the unique rows stay in their
    input partitions.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*columns))
    candidates_df, unique_df = split_by_candidate_keys(
        hashed_df, _find_duplicate_hashes(hashed_df), ["_hash"]
    )
    return materialize(candidates_df.drop("_hash")), unique_df.drop("_hash")


def count_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the row count (``n_rows``) and the number of distinct non-null keys (``n_keys``)."""
    duplicates = find_duplicate_values(df.filter(all_not_null(key)), [key])
    counts = combine_single_rows(
        df.agg(F.count("*").alias("n_rows"), F.count_if(F.isnull(key)).alias("n_null")),
        duplicates.agg(total(F.col("n_rows") - 1).alias("n_surplus")),
    )
    return counts.selectExpr("n_rows", "n_rows - n_null - n_surplus AS n_keys")


def _find_duplicate_hashes(hashed_df: DataFrame) -> DataFrame:
    hashes = hashed_df.select("_hash")
    return materialize(
        Groups.measure(hashes, ["_hash"]).apply(
            hashes, lambda df, _: _count_duplicates(df)
        )
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*df.columns).agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
