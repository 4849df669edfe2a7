"""DataFrame union, join and prefilter helpers shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.settings import MAX_BROADCAST_KEYS

# Above this many keys per 64-bit word, the Bloom filter is saturated and most rows pass it.
_MAX_KEYS_PER_WORD = 32


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> DataFrame:
    """Return a superset of the rows whose keys occur in ``keys_df`` (null-safe), only to shrink a later shuffle."""
    return split_by_candidate_keys(df, keys_df, keys, n_keys)[0]


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` at scan time into rows whose keys may occur in ``keys_df`` and rows whose keys definitely do not.

    Pass the row count of ``keys_df`` as ``n_keys`` to avoid counting it. Up to the broadcast limit, the key hashes are
    broadcast; above it, a Bloom filter of that many words is. If the filter would saturate, all rows are candidates.
    """
    n_keys = keys_df.count() if n_keys is None else n_keys
    broadcast_limit = MAX_BROADCAST_KEYS.of(df.sparkSession)
    if n_keys > broadcast_limit * _MAX_KEYS_PER_WORD:
        return df, df.filter(F.lit(False))
    key_hash = F.xxhash64(*keys)
    if n_keys <= broadcast_limit:
        filter_df = keys_df.select(key_hash.alias("_wanted"))
        join_condition = key_hash == F.col("_wanted")
    else:
        word_index = F.pmod(key_hash, F.lit(broadcast_limit))
        one = F.lit(1).cast("bigint")
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        first_bit, second_bit, third_bit = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
        filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        join_condition = (word_index == F.col("_word")) & (
            bitmask.bitwiseAND(F.col("_bits")) == bitmask
        )
    filter_df = F.broadcast(filter_df)
    return df.join(filter_df, join_condition, "left_semi"), df.join(
        filter_df, join_condition, "left_anti"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the join keys from the left side."""
    aliases = {name: f"_right_{name}" for name in keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
