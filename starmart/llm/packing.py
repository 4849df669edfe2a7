"""Pack documents into training sequences with best-fit vector bin packing, splitting only those too long to fit.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its squared piece lengths).
Pieces are processed in decreasing order of length, and each is assigned to the open sequence with the best fit across
all three dimensions.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed independently. Every pool therefore has
the corpus's length distribution, regardless of input order or skew, and wastes about half a sequence at its end.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.encoders import CachedEncoder, TokenizerFile
from starmart.llm.frames import unused_column_name, sanitize_utf8
from starmart.llm.lookups import Lookup
from starmart.llm.workers import (
    WorkerSingleton,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    run_indices,
    slice_text_batches,
)
from starmart.sources.scratch import materialize_with_metrics

NORM, DOT = "norm", "dot"


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence and the heuristic used to choose the best fit for a piece.

    ``attention`` defaults to the cost of a single piece that fills the sequence. With each dimension normalized by its
    capacity, ``NORM`` picks the sequence whose residual after placement has the smallest weighted norm, and ``DOT``
    the one whose residual has the smallest weighted dot product with the piece. ``weights`` are ordered as (tokens,
    documents, attention); by default tokens dominate and the other two break near-ties.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    rule: str = NORM
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if min(self.limits) < 1 or self.rule not in (NORM, DOT):
            raise ValueError(
                f"capacities must be positive, and the rule {NORM} or {DOT}"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, isqrt(self.limits[2]))


def split_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, eos_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``eos_id`` to each row, and split every ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``, encoded
    as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only ``eos_id``.
    """
    encoder = WorkerSingleton(docs.sparkSession, partial(CachedEncoder, tokenizer))

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.get().encode_texts(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // max_length)
            rows = np.repeat(np.arange(len(batch)), n_pieces)
            pieces = run_indices(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(n_tokens[rows] - pieces * max_length, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": pieces.astype(np.int32),
                    "start": pieces * max_length,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8())
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = 8192,
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row of ``pieces`` (``doc_id``, ``piece``, ``length``).

    Pieces in a sequence are contiguous from offset 0. Pieces of equal length are placed in ``doc_id``, ``piece`` order,
    and ties between sequences go to the one opened first. Duplicate rows and rows with a null id are all packed and
    distributed across the pools. Each task packs about ``pool_size`` pieces by length alone; payload columns never
    pass through Python. Raises ValueError if a length is null, negative or too long for a sequence.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unused_column_name(pieces, "row")
    is_valid_length = F.col("length").between(0, capacity.longest_piece)
    # Materialize the row ids so they stay stable across task retries.
    with_row_id = pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    materialized, metrics = materialize_with_metrics(
        with_row_id, n=F.count("*"), n_fitting=F.count_if(is_valid_length)
    )
    if metrics["n_fitting"] < metrics["n"]:
        raise ValueError(
            f"every piece needs a length from 0 to {capacity.longest_piece}"
        )
    n_pools = max(1, ceil(metrics["n"] / pool_size))

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "piece", "row")),
            ]
        )
        sequences, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
        return pa.table(
            {
                "row": pool["row"],
                "sequence_id": sequences * n_pools + key[0].as_py(),
                "offset": offsets,
            }
        )

    sizes = materialized.select(
        "doc_id", "piece", "length", F.col(row_id_col).alias("row")
    )
    pools = sizes.withColumn("pool", F.pmod(F.xxhash64("row"), F.lit(n_pools))).groupBy(
        "pool"
    )
    assignments = Lookup.store(
        pools.applyInArrow(pack_pool, "row long, sequence_id long, offset long"), "row"
    )
    return assignments.join(
        materialized, row_id_col, sequence_id="sequence_id", offset="offset"
    ).drop(row_id_col)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    eos_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize, split and pack ``docs``; see ``split_into_pieces`` and ``pack_pieces``. Empty input yields no rows."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer, eos_id, capacity.longest_piece), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces by best fit in input order. Return each piece's 0-based sequence index and its offset within it."""
    limits = np.array(capacity.limits, np.float64)
    weights = np.array(capacity.weights) / limits**2
    demands = np.stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=np.float64)], axis=1
    )
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for piece_idx, demand in enumerate(demands):
        sequence_idx = n_open
        if len(candidates := (residuals[0, :n_open] >= demand[0]).nonzero()[0]):
            remaining = residuals.take(candidates, axis=1) - demand[:, None]
            costs = (
                weights @ (remaining * remaining)
                if capacity.rule == NORM
                else (weights * demand) @ remaining
            )
            costs[(remaining[1] < 0) | (remaining[2] < 0)] = np.inf
            if costs[best_idx := costs.argmin()] < np.inf:
                sequence_idx = candidates[best_idx]
        sequences[piece_idx], offsets[piece_idx] = (
            sequence_idx,
            limits[0] - residuals[0, sequence_idx],
        )
        residuals[:, sequence_idx] -= demand
        n_open += sequence_idx == n_open
    return sequences, offsets
