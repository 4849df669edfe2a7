"""A blocked Bloom filter stored as a DataFrame, built with one aggregation and probed with one broadcast join.

A key sets one bit in each of the eight 64-bit words of a single block, so a probe reads one row regardless of how many
bits it tests. At 16 bits per key, the false positive rate is about 0.1%.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import unused_column_name

_WORDS_PER_BLOCK = 8
_BITS_PER_BLOCK = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bits per key and a cap on the broadcast size. Exceeding the capacity only raises the false positive rate."""

    bits_per_key: float = 16
    max_bytes: int = 32 << 20

    def n_blocks(self, n_keys: int) -> int:
        return max(
            1,
            ceil(min(n_keys * self.bits_per_key, 8 * self.max_bytes) / _BITS_PER_BLOCK),
        )


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, n_blocks: int) -> BloomFilter:
        words = F.array(*(F.bit_or(mask) for mask in _bit_masks(key)))
        return cls(
            df.groupBy(_block_index(key, n_blocks).alias("number")).agg(
                words.alias("words")
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean column ``output_col`` that is false only if the key is definitely absent or null."""
        block_col = unused_column_name(df, f"{output_col}_block")
        block = F.col(block_col)
        blocks = F.broadcast(
            self.blocks.select(F.struct("number", "words").alias(block_col))
        )
        bit_checks = [
            block.words[index].bitwiseAND(mask) != 0
            for index, mask in enumerate(_bit_masks(key))
        ]
        might_contain = reduce(and_, bit_checks, key.isNotNull() & block.isNotNull())
        probed = df.join(
            blocks, _block_index(key, self.n_blocks) == block.number, "left"
        )
        return probed.withColumn(output_col, might_contain).drop(block_col)


def _block_index(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_masks(key: Column) -> list[Column]:
    """Return one single-bit mask per word, each chosen by six bits of a hash that is independent of the block index."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_WORDS_PER_BLOCK)
    ]
    return [F.call_function("shiftleft", one, position) for position in positions]
