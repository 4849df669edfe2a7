"""Exact token counts using a map-side, two-tier lookup.

A text's token count is the sum over its pre-tokens. Token lengths of frequent pre-tokens come from a small broadcast
hash table, and the rest from the tokenizer through a per-worker cache. Texts are never shuffled, and pre-tokens need no
shuffle join or aggregation: to find the frequent ones, each task emits a single summary of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.encoders import CachedEncoder, Encoder, TokenizerFile
from starmart.llm.frames import sanitize_utf8
from starmart.llm.key_index import KeyIndex, encode_keys
from starmart.llm.workers import WorkerSingleton, map_batches, slice_text_batches

_MAX_FREQUENT_BYTES = 64
_SUMMARY_SCHEMA = "summary array<struct<pre_token: binary, n: long>>"
_FAN_IN = 8


@dataclass(frozen=True)
class FrequentTokenLengths:
    """First-tier lookup table, about 34 bytes per entry. Its contents affect which tier is used, never the counts."""

    tokenizer: TokenizerFile
    index: KeyIndex
    lengths: np.ndarray

    @classmethod
    def of(
        cls, docs: DataFrame, tokenizer: TokenizerFile, max_entries: int = 1 << 16
    ) -> FrequentTokenLengths:
        """Build a table of the most frequent pre-tokens in the ``text`` column. It is reusable for similar corpora."""
        encoder = WorkerSingleton(docs.sparkSession, partial(Encoder, tokenizer))

        def summarize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            splits = (
                encoder.get().split(batch["text"])
                for batch in slice_text_batches(batches)
            )
            return _summarize_counts(
                ((split.distinct, np.bincount(split.occurrences)) for split in splits),
                max_entries,
            )

        def merge_summaries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _summarize_counts(
                (row.values.flatten() for batch in batches for row in batch["summary"]),
                max_entries,
            )

        texts = docs.select(sanitize_utf8())
        summaries = map_batches(texts, summarize_partition, _SUMMARY_SCHEMA)
        n_summaries = texts.rdd.getNumPartitions()
        while n_summaries > 1:
            n_summaries = ceil(n_summaries / _FAN_IN)
            summaries = map_batches(
                summaries.repartition(n_summaries), merge_summaries, _SUMMARY_SCHEMA
            )
        pre_tokens = pc.list_flatten(
            summaries.select("summary.pre_token").toArrow()["pre_token"]
        ).combine_chunks()

        index = KeyIndex(len(pre_tokens))
        index.add(encode_keys(pre_tokens))
        return cls(
            tokenizer,
            index,
            np.fromiter(map(len, Encoder(tokenizer).encode(pre_tokens)), np.uint16),
        )


def count_tokens(docs: DataFrame, frequent_lengths: FrequentTokenLengths) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs`` (``doc_id``, ``text``).

    Counts match running the lookup table's tokenizer on the full text without adding special tokens. Null texts are
    treated as empty, and duplicate rows are counted separately. Memory usage scales with the longest text.
    """
    spark = docs.sparkSession
    lookup_tiers = WorkerSingleton(
        spark, lambda: (frequent_lengths, CachedEncoder(frequent_lengths.tokenizer))
    )

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            table, cache = lookup_tiers.get()
            split = cache.encoder.split(batch["text"])
            keys = encode_keys(split.distinct)
            indices = table.index.find(keys)
            is_miss = indices < 0
            lengths = np.empty(len(keys), np.int64)
            lengths[~is_miss] = table.lengths[indices[~is_miss]]
            lengths[is_miss] = cache.lengths(
                split.distinct.filter(is_miss), keys[is_miss]
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = split.sum_per_text(lengths)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8())
    return map_batches(
        texts, count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _summarize_counts(
    partial_counts: Iterable[tuple], max_entries: int
) -> Iterator[pa.RecordBatch]:
    """Sum (pre-tokens, counts) pairs, pruning incrementally. Yield the top entries as one row if there is any input."""
    buffered: list[pa.Table] = []
    for pre_tokens, counts in partial_counts:
        table = pa.table({"pre_token": pre_tokens.cast(pa.binary()), "n": counts})
        buffered.append(
            table.filter(
                pc.less_equal(pc.binary_length(pre_tokens), _MAX_FREQUENT_BYTES)
            )
        )
        if sum(map(len, buffered)) > _FAN_IN * max_entries:
            buffered = [_get_most_frequent(buffered, max_entries)]
    if buffered:
        entries = (
            _get_most_frequent(buffered, max_entries).to_struct_array().combine_chunks()
        )
        yield pa.record_batch(
            {"summary": pa.ListArray.from_arrays([0, len(entries)], entries)}
        )


def _get_most_frequent(tables: list[pa.Table], max_entries: int) -> pa.Table:
    totals = (
        pa.concat_tables(tables)
        .group_by("pre_token", use_threads=False)
        .aggregate([("n", "sum")])
    )
    totals = totals.select(["pre_token", "n_sum"]).rename_columns(["pre_token", "n"])
    if len(totals) <= max_entries:
        return totals
    return totals.take(
        np.argpartition(-totals["n"].to_numpy(), max_entries)[:max_entries]
    )
