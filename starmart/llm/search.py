"""Exact top-k search by inner product.

Queries are hash-partitioned by id into blocks, and candidates into shards, so duplicate vectors cause no skew. Each
(block, shard) pair is a tile, computed as a matrix product that emits only the top k per query. Each query's partial
results are then combined in a tree merge. Neither side is broadcast or collected.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.llm.workers import lengths_to_offsets

_SCORE_BATCH_SIZE = 1 << 21
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class TilingConfig:
    """Average number of queries and candidates per tile, and the fan-in of the tree merge.

    Each candidate is shuffled once per query block, and each query once per shard. Larger tiles reduce shuffle volume
    but use more memory: 8 bytes per vector element.
    """

    block_rows: int = 16_384
    shard_rows: int = 4_096
    fan_in: int = 64

    def __post_init__(self):
        if min(self.block_rows, self.shard_rows) < 1 or self.fan_in < 2:
            raise ValueError(
                "tiles need at least one row, and merges at least two lists"
            )


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Quantize each element to ``floor(scale * x)``, clamped to the long range. Non-finite elements become null."""
    limit = float(_LONG.max)

    def quantize(x: Column) -> Column:
        scaled = F.greatest(
            F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit)
        )
        return F.when(_is_finite(x), F.floor(scaled))

    return F.transform(vector, quantize)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs have an integer ``vec_id`` and an array ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``. ``skip_own`` excludes candidates with the query's id.
    Integer vectors get exact long scores, clamped to the long range; other vectors get double scores.

    Rows with a null id or vector, or with a null or non-finite element, are ignored. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    is_integer = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    dtype = "long" if is_integer else "double"
    n_blocks = max(1, ceil(queries.count() / tiling.block_rows))
    n_shards = max(1, ceil(candidates.count() / tiling.shard_rows))

    def search_tile(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids, tile_top_k = _compute_tile_top_k(block, shard, k, skip_own)
        return pa.table(
            {
                "query_id": query_ids,
                "node": np.full(len(query_ids), key[1].as_py()),
                "best": tile_top_k,
            }
        )

    blocks = _replicate_to_tiles(
        queries, dtype, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = _replicate_to_tiles(
        candidates, dtype, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    schema = (
        f"query_id long, node long, best array<struct<cost: {dtype}, vec_id: long>>"
    )
    top_k = _tree_merge_top_k(
        blocks.cogroup(shards).applyInArrow(search_tile, schema),
        n_shards,
        k,
        tiling.fan_in,
    )

    cost = F.col("hit.cost")
    return top_k.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (F.bitwise_not(cost) if is_integer else -cost).alias("score"),
    )


def _is_finite(x: Column) -> Column:
    return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))


def _replicate_to_tiles(
    vectors: DataFrame,
    dtype: str,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash each valid row by id into ``partition_col`` and replicate it for every value of ``replica_col``."""
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", _is_finite)
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(f"array<{dtype}>").alias("vector"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).alias(partition_col),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))).alias(
            replica_col
        ),
    )


def _tree_merge_top_k(
    partials: DataFrame, n_nodes: int, k: int, fan_in: int
) -> DataFrame:
    """Merge partial top-k lists into one per query, combining at most ``fan_in`` lists at each tree node."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
    while n_nodes > 1:
        n_nodes = ceil(n_nodes / fan_in)
        partials = partials.groupBy(
            "query_id", (F.col("node") % n_nodes).alias("node")
        ).agg(top_k.alias("best"))
    return partials.withColumn("best", F.sort_array("best"))


def _compute_tile_top_k(
    block: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> tuple[np.ndarray, pa.Array]:
    """Return the block's query ids and each one's top-k candidates in the shard. Lower cost means higher score."""
    (query_ids, queries), (ids, candidates) = _to_matrix(block), _to_matrix(shard)
    n_dims = min(queries.shape[1], candidates.shape[1])
    batch_size = max(1, _SCORE_BATCH_SIZE // max(1, len(ids)))
    results = [
        (np.empty(0, np.int64), np.empty(0, queries.dtype), np.empty(0, np.int64))
    ]
    for start in range(0, len(query_ids) if len(ids) else 0, batch_size):
        costs = _compute_costs(
            queries[start : start + batch_size, :n_dims], candidates[:, :n_dims]
        )
        # Take k + 1 candidates, since one of them may be the query itself.
        columns = _smallest_k_indices(costs, min(k + 1, len(ids)))
        is_eligible = (ids[columns] != query_ids[start : start + batch_size, None]) | (
            not skip_own
        )
        rows, ranks = np.nonzero(is_eligible & (is_eligible.cumsum(axis=1) <= k))
        results.append(
            (start + rows, costs[rows, columns[rows, ranks]], ids[columns[rows, ranks]])
        )
    rows, *fields = map(np.concatenate, zip(*results))
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(query_ids))).astype(
        np.int32
    )
    return query_ids, pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["cost", "vec_id"])
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors as a zero-padded matrix."""
    ids = table["id"].to_numpy()
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    values = pc.list_flatten(table["vector"]).to_numpy()
    matrix = np.zeros((len(ids), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    unique_ids, row_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort([*matrix.T[::-1], ids])
        row_indices = order[np.searchsorted(ids[order], unique_ids)]
    return unique_ids, matrix[row_indices]


def _compute_costs(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the negated inner products. Integers use the bitwise complement instead, which cannot overflow."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    if queries.dtype.kind == "f":
        return np.nan_to_num(-(left @ right.T), copy=False)
    # Doubles represent partial sums exactly below 2**53. Beyond that, fall back to arbitrary-precision Python ints.
    needs_bigint = (
        np.abs(right).max(axis=1, initial=0) * np.abs(left).sum(axis=1).max() >= 2.0**52
    )
    right[needs_bigint] = 0
    scores = (left @ right.T).astype(np.int64)
    if needs_bigint.any():
        exact_scores = (
            queries.astype(object) @ candidates[needs_bigint].astype(object).T
        )
        scores[:, needs_bigint] = np.clip(exact_scores, _LONG.min, _LONG.max)
    return ~scores


def _smallest_k_indices(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` lowest costs, ordered by cost then index, without a full sort."""
    kth_cost = np.partition(costs, k - 1, axis=1)[:, k - 1, None]
    below, tied = costs < kth_cost, costs == kth_cost
    mask = below | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - below.sum(axis=1, keepdims=True))
    )
    columns = np.nonzero(mask)[1].reshape(len(costs), k)
    order = np.argsort(
        np.take_along_axis(costs, columns, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(columns, order, axis=1)
