"""Near-duplicate detection using MinHash LSH with exact Jaccard verification.

1. Compute a MinHash sketch for each text. Documents with identical shingle sets collapse into one *node*, identified
   by their smallest id.
2. Nodes that match on a band of the sketch share an LSH bucket. Each is compared only with the bucket's smallest node,
   forming a star, so a bucket of n nodes costs n - 1 comparisons. Every comparison uses the full shingle sets.
3. A star misses two leaves that are similar to each other but not to the centre. So where a bucket's leaves still
   span multiple components, an exact prefix filter generates additional candidate pairs.
4. The connected components of the verified edges are the near-duplicate groups.

A similar pair is therefore missed only if its two sets share no bucket; see ``SimilarityConfig.miss_rate``. Shingles
are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.frames import sanitize_utf8
from starmart.llm.lookups import Lookup
from starmart.llm.minhash import ShingleSets
from starmart.llm.workers import map_batches, slice_text_batches
from starmart.sources.scratch import (
    get_current_workspace,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Approximate number of pairs whose shingle sets a task holds in memory, and target rows per salt for skewed join keys.
_PAIRS_PER_CELL = 128
_ROWS_PER_SALT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match if their shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 40
    band_rows: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.n_bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingles and bands need a positive size, and percent runs from 1 to 100"
            )

    @property
    def miss_rate(self) -> float:
        """Probability that a pair exactly at the threshold shares no bucket. Drops sharply as similarity increases."""
        return (1 - (self.percent / 100) ** self.band_rows) ** self.n_bands

    def is_met(self, n_shared, size, other_size):
        """Check whether the given overlap and set sizes meet the Jaccard threshold. Accepts numbers or columns."""
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true only for that document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text's set contains its distinct shingles; a text with
    too few words becomes a single shingle. Null or blank texts have an empty set and never match. Rows with a null id
    never match either. Rows with the same id are treated as one document and get the same component; if their texts
    differ, the lexicographically greatest is compared. ``docs`` is scanned up to four times.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), sanitize_utf8())
    result_workspace = get_current_workspace(spark)
    with scratch_scope(spark):
        sketches = materialize(_compute_sketches(texts, config))
        set_aggs = [
            F.min("doc_id").alias("node"),
            F.count("*").alias("n_rows"),
            F.first("buckets").alias("buckets"),
        ]
        nodes = Lookup.store(
            sketches.groupBy("set_id", "n_shingles").agg(*set_aggs), "set_id"
        )
        components = _find_components(
            nodes.table.filter("n_shingles > 0 AND node IS NOT NULL"), texts, config
        )

        labelled = components.join(
            nodes.table.drop("buckets"), "node", "left", component="component"
        )
        members = replace(nodes, table=labelled).join(
            sketches, "set_id", node="node", component="component"
        )
        doc_id = F.col("doc_id")
        is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        component = F.when(is_matchable, F.coalesce("component", "node")).otherwise(
            doc_id
        )
        columns = [
            doc_id,
            "n_shingles",
            component.alias("component_id"),
            doc_id.eqNullSafe(component).alias("kept"),
        ]
        return materialize(members.select(*columns), result_workspace)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` whose id ``find_near_duplicates`` marks as kept, preserving all columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    by_id = (
        find_near_duplicates(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    keep_flags = by_id.agg(F.min("kept").alias("kept"), F.count("*").alias("n_rows"))
    affected = Lookup.store(
        keep_flags.filter("NOT kept OR n_rows > 1"),
        "doc_id",
        n_repeated=F.count_if("kept"),
    )
    unaffected = affected.without(docs, "doc_id")
    if not affected.figures["n_repeated"]:
        return unaffected
    duplicate_ids = Lookup.of(
        affected.table.filter("kept"), "doc_id", affected.figures["n_repeated"]
    )
    return unaffected.unionByName(
        duplicate_ids.pick(docs, "doc_id").dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = ShingleSets.of(batch["text"], config.shingle_words)
            buckets = sets.buckets(config.n_bands, config.band_rows)
            bucket_lists = _to_int64_list_array(
                buckets.ravel(), np.arange(len(batch) + 1) * config.n_bands
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["node"],
                    "n_shingles": sets.sizes,
                    "set_id": sets.digests(),
                    "buckets": bucket_lists,
                }
            )

    return map_batches(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, set_id binary, buckets array<long>",
    )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge (``bucket``, ``node``, ``centre``) from each bucket's smallest node to every other member."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.count("*").alias("n_rows")
    )
    shared_buckets = Lookup.store(buckets.filter("n_rows > 1"), "bucket")
    return shared_buckets.pick(members, "bucket", centre="centre").filter(
        "node <> centre"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> Lookup:
    """Build connected components from verified star edges, then recover missed edges with a prefix filter.

    Each node has at most one centre per band.
    """
    leaves, n_leaves = _materialize_and_count(_build_star_edges(nodes))
    stars = leaves.groupBy("node").agg(
        F.sort_array(F.collect_set("centre")).alias("partners")
    )
    stars = stars.withColumn("anchor", F.array_min("partners"))
    components = connected_components(*_verify_candidates(stars, texts, config))

    labelled = components.join(leaves, "node", "left", component="component")
    unresolved = _find_unresolved_nodes(
        labelled.withColumn("component", F.coalesce("component", "node")), n_leaves
    )
    if not unresolved.max_keys:
        return components
    pairs = _find_candidate_pairs(
        _build_prefixes(unresolved.pick(texts, "node", component="component"), config),
        config,
    )
    extra_edges, n_extra_edges = _verify_candidates(pairs, texts, config)
    if not n_extra_edges:
        return components
    all_edges = extra_edges.union(components.table.select(*extra_edges.columns))
    return connected_components(all_edges, n_extra_edges + components.max_keys)


def _find_unresolved_nodes(leaves: DataFrame, n_leaves: int) -> Lookup:
    """Return the ``component`` of each leaf that shares a bucket with a leaf from another component."""
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    bucket_stats = Lookup.of(
        leaves.groupBy("bucket").agg(is_mixed, F.count("*").alias("n_rows")),
        "bucket",
        n_leaves,
    )
    nodes = (
        bucket_stats.join(leaves, "bucket", is_mixed="is_mixed")
        .filter("is_mixed")
        .select("node", "component")
    )
    return Lookup.store(nodes.distinct(), "node")


def _build_prefixes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match in another component.

    Shingles found in only one component are dropped. Among the rest, ``n_left`` counts the node's shingles from the
    current one through its most frequent, an upper bound on the overlap of any pair whose rarest shared shingle is
    this one. Common boilerplate therefore generates no candidates unless it makes up nearly all of the documents.
    """

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = ShingleSets.of(batch["text"], config.shingle_words)
            with_size = batch.select(["node", "component"]).append_column(
                "size", pa.array(sets.sizes)
            )
            yield with_size.append_column(
                "shingles", _to_int64_list_array(sets.hashes, sets.offsets)
            )

    sets = materialize(
        map_batches(
            texts,
            shingle_batches,
            "node long, component long, size long, shingles array<long>",
        )
    )
    exploded = sets.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    counts = (
        exploded.groupBy("shingle")
        .agg(is_shared, F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    with_counts = Lookup.store(counts, "shingle").join(
        exploded, "shingle", frequency="n_rows", is_shared="is_shared"
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    ranked = with_counts.filter("is_shared").withColumn(
        "n_left", F.row_number().over(frequency_window).cast("long")
    )
    in_prefix = config.is_met(F.col("n_left"), F.col("size"), F.col("n_left"))
    return ranked.filter(in_prefix).drop("frequency", "is_shared")


def _find_candidate_pairs(prefixes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and have enough remaining shingles to match.

    Each shingle's largest component appears on only one side of the join, so its members are never paired with each
    other. A shingle is joined only if one of its nodes could be the smaller set of a pair, which requires a much
    shorter prefix.
    """
    prefixes, n_prefixes = _materialize_and_count(prefixes)
    can_be_smaller = config.is_met(F.col("n_left"), F.col("size"), F.col("size"))
    counts = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.max(can_be_smaller).alias("can")
    )
    shingle_stats = counts.groupBy("shingle").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        F.sum("n").alias("n_rows"),
        (F.max("can") & (F.count("*") > 1)).alias("can_link"),
    )
    lookup = Lookup.of(shingle_stats, "shingle", n_prefixes)
    rows = lookup.join(
        prefixes, "shingle", largest="largest", n_rows="n_rows", can_link="can_link"
    ).filter("can_link")
    replicated = (
        rows.filter("component <> largest")
        .withColumn("salt", _explode_salts())
        .alias("a")
    )
    salted = rows.withColumn("salt", _hash_salt("node")).alias("b")
    is_canonical_pair = F.expr("b.component = b.largest OR a.component < b.component")
    can_match = config.is_met(
        F.least("a.n_left", "b.n_left"), F.col("a.size"), F.col("b.size")
    )
    pairs = (
        replicated.join(salted, ["shingle", "salt"])
        .filter(is_canonical_pair & can_match)
        .select(
            F.greatest("a.node", "b.node").alias("node"),
            F.least("a.node", "b.node").alias("partner"),
            F.least("a.component", "b.component").alias("anchor"),
        )
    )
    return pairs.distinct().select(
        "node", F.array("partner").alias("partners"), "anchor"
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Verify candidates by exact Jaccard similarity and return the materialized edges and their count.

    Each ``node`` is compared with ``partners``, a short list of smaller node ids. Candidates with the same ``anchor``
    mostly involve the same texts, so they are grouped into cells of bounded size. A text is shuffled once per cell
    that needs it rather than once per pair.
    """
    candidates, n_candidates = _materialize_and_count(candidates)
    if not n_candidates:
        return candidates.selectExpr("node", "anchor AS component"), 0
    sizes = candidates.groupBy("anchor").agg(
        F.count("*").alias("n_rows"), F.sum(F.size("partners")).alias("n_pairs")
    )
    salt = F.pmod(
        F.xxhash64("node", "partners"), F.ceil(F.col("n_pairs") / _PAIRS_PER_CELL)
    )
    with_sizes = Lookup.of(sizes, "anchor", n_candidates).join(
        candidates, "anchor", n_pairs="n_pairs"
    )
    pairs = with_sizes.select(
        F.xxhash64("anchor", salt).alias("cell"),
        "node",
        F.explode("partners").alias("partner"),
    )
    endpoints = pairs.select(
        "cell", F.explode(F.array("node", "partner")).alias("node"), "partner"
    )
    partners = F.collect_list(F.nullif(F.col("partner"), F.col("node"))).alias(
        "partners"
    )
    cell_nodes, n_cell_nodes = _materialize_and_count(
        endpoints.groupBy("cell", "node").agg(partners)
    )

    node_counts = Lookup.of(
        cell_nodes.groupBy("node").agg(F.count("*").alias("n_rows")),
        "node",
        n_cell_nodes,
    )
    salted_nodes = node_counts.join(cell_nodes, "node", n_rows="n_rows").withColumn(
        "salt", _hash_salt("cell")
    )
    salted_texts = node_counts.pick(texts, "node", n_rows="n_rows").withColumn(
        "salt", _explode_salts()
    )
    deduped_texts = salted_texts.groupBy("node", "salt").agg(
        F.max("text").alias("text")
    )
    cells = salted_nodes.join(deduped_texts, ["node", "salt"]).select(
        "cell", "node", "partners", "text"
    )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = _CellState(None, config)
        for batch in slice_text_batches(batches):
            sets = ShingleSets.of(batch["text"], config.shingle_words)
            rows = zip(
                *(batch[name].to_pylist() for name in ("cell", "node", "partners"))
            )
            edges = []
            for (key, node, node_partners), shingles in zip(
                rows, np.split(sets.hashes, sets.offsets[1:-1])
            ):
                cell = cell if key == cell.key else _CellState(key, config)
                edges += cell.add(node, shingles, node_partners)
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "component"]
            )

    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "node")
    return _materialize_and_count(
        map_batches(sorted_cells, verify_batches, "node long, component long")
    )


class _CellState:
    """Shingle sets and union-find state for the nodes processed so far in one cell."""

    def __init__(self, key: int | None, config: SimilarityConfig):
        self.key = key
        self._similarity = config
        self._sets: dict[int, np.ndarray] = {}
        self._parents: dict[int, int] = {}

    def add(
        self, node: int, shingles: np.ndarray, partners: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Add a node, compare it with the partners it is not yet connected to, and yield the new edges."""
        self._sets[node] = shingles
        for partner in partners:
            min_root, max_root = sorted([self._root(node), self._root(partner)])
            partner_shingles = self._sets[partner]
            if min_root != max_root:
                n_shared = len(
                    np.intersect1d(shingles, partner_shingles, assume_unique=True)
                )
                if self._similarity.is_met(
                    n_shared, len(shingles), len(partner_shingles)
                ):
                    self._parents[max_root] = min_root
                    yield max_root, min_root

    def _root(self, node: int) -> int:
        while node in self._parents:
            node = self._parents[node]
        return node


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(df, n=F.count("*"))
    return materialized, metrics["n"]


def _n_salts() -> Column:
    return F.ceil(F.col("n_rows") / _ROWS_PER_SALT)


def _hash_salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), _n_salts())


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), _n_salts() - 1))


def _to_int64_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))
