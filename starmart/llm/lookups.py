"""Lookup joins that broadcast only when the row count allows it and avoid shuffle skew from hot keys."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.bloom import BloomFilter, BloomFilterConfig
from starmart.llm.frames import unused_column_name
from starmart.settings import Setting
from starmart.sources.scratch import materialize_with_metrics

# Maximum row count for broadcasting a fixed-width table of known size.
MAX_BROADCAST_ROWS = Setting("spark.starmart.llm.maxBroadcastRows", 250_000)

# A key is hot if it accounts for more than 1 / MAX_HOT_KEYS of the rows, so the hot key count stays below this value.
MAX_HOT_KEYS = 10_000


def broadcast_if_small(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a fixed-width table if ``n_rows`` is within the broadcast threshold."""
    return (
        F.broadcast(table)
        if n_rows <= MAX_BROADCAST_ROWS.of(table.sparkSession)
        else table
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one fixed-width row per key, for joining to data whose keys may be skewed."""

    table: DataFrame
    key: str
    figures: dict[str, Any]

    @classmethod
    def store(cls, table: DataFrame, key: str, **figures: Column) -> Lookup:
        """Materialize the table. An optional ``n_rows`` column gives the probe-side row count per key (default 1)."""
        if "n_rows" not in table.columns:
            table = table.withColumn("n_rows", F.lit(1))
        size_metrics = {
            "n_keys": F.count("*"),
            "n_rows": F.sum("n_rows"),
            "most_rows": F.max("n_rows"),
        }
        materialized, metrics = materialize_with_metrics(
            table, **size_metrics, **figures
        )
        return cls(materialized, key, metrics)

    @classmethod
    def of(cls, table: DataFrame, key: str, max_keys: int) -> Lookup:
        """Like ``store``, for a single-use table. Skip materialization if ``max_keys`` is small enough to broadcast."""
        if max_keys <= MAX_BROADCAST_ROWS.of(table.sparkSession):
            return cls(table, key, {"n_keys": max_keys})
        return cls.store(table, key)

    @property
    def max_keys(self) -> int:
        return self.figures["n_keys"]

    def join(
        self, rows: DataFrame, on: str, how: str = "inner", /, **columns: str
    ) -> DataFrame:
        """Inner or left join ``rows`` on the column ``on``, adding ``columns`` given as ``alias=lookup_column``.

        A small table is broadcast. For a large table, only the hot keys are broadcast, to avoid a skewed shuffle.
        """
        projection = [
            F.col(self.key).alias(on),
            *(F.col(name).alias(alias) for alias, name in columns.items()),
        ]
        if self._is_short():
            return rows.join(F.broadcast(self.table.select(*projection)), on, how)
        hot_key_threshold = max(1, self.figures["n_rows"] // MAX_HOT_KEYS)
        if self.figures["most_rows"] <= hot_key_threshold:
            return rows.join(self.table.select(*projection), on, how)
        hot_keys = F.broadcast(
            self.table.filter(F.col("n_rows") > hot_key_threshold).select(*projection)
        )
        cold_rows = rows.join(hot_keys, on, "left_anti")
        return rows.join(hot_keys, on).unionByName(
            cold_rows.join(self.table.select(*projection), on, how)
        )

    def pick(self, rows: DataFrame, on: str, /, **columns: str) -> DataFrame:
        """Run a highly selective inner ``join``, filtering out nearly all unmatched rows before any shuffle."""
        return self.join(
            rows if self._is_short() else self._sifted(rows, on)[0], on, **columns
        )

    def without(self, rows: DataFrame, on: str) -> DataFrame:
        """Anti-join ``rows`` against the lookup keys on the column ``on``. Few unmatched rows are shuffled."""
        key = unused_column_name(rows, "key")
        keys = self.table.select(F.col(self.key).alias(key))
        join_condition = F.col(on) == F.col(key)
        if self._is_short():
            return rows.join(F.broadcast(keys), join_condition, "left_anti")
        candidate_rows, unmatched_rows = self._sifted(rows, on)
        return unmatched_rows.union(
            candidate_rows.join(keys, join_condition, "left_anti")
        )

    def _is_short(self) -> bool:
        return self.max_keys <= MAX_BROADCAST_ROWS.of(self.table.sparkSession)

    def _sifted(self, rows: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using a Bloom filter of the keys."""
        bloom = BloomFilter.of(
            self.table, F.col(self.key), BloomFilterConfig().n_blocks(self.max_keys)
        )
        hit_col = unused_column_name(rows, "passes")
        probed = bloom.probe(
            rows, F.col(on).cast(self.table.schema[self.key].dataType), hit_col
        )
        return probed.filter(F.col(hit_col)).drop(hit_col), probed.filter(
            ~F.col(hit_col)
        ).drop(hit_col)
