"""Market basket analysis. All counts are exact, regardless of basket size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import total
from starmart.functions.lines import all_not_null, is_purchase
from starmart.operators.frames import union_by_name
from starmart.operators.skew import Groups
from starmart.parallel import run_in_parallel
from starmart.sources.scratch import materialize

# Baskets with more products than this are split into tiles of roughly this size.
TILE_SIZE = 512

# Each oversized basket takes one bit of a bigint mask. Any beyond this limit are tiled like other baskets.
_MAX_OVERSIZED_BASKETS = 63


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return the ``basket`` (sales invoice number) and ``stock_code`` of each purchase."""
    purchases = lines.filter(is_purchase() & all_not_null("invoice_no", "stock_code"))
    return purchases.select(F.col("invoice_no").alias("basket"), "stock_code")


class Baskets:
    """Distinct (``basket``, ``stock_code``) pairs, materialized once for reuse across multiple passes."""

    def __init__(self, items: DataFrame, tile_size: int = TILE_SIZE):
        self.tile_size = tile_size
        self.by_basket = Groups.measure(items, ["basket"])
        # Cluster by basket so that later per-basket aggregations do most of their work map-side.
        self.items = materialize(self.by_basket.cluster(items).distinct())
        self.sizes = self.items.groupBy("basket").agg(F.count("*").alias("size"))
        size_stats = self.sizes.agg(
            F.count("*"), total("size"), F.coalesce(F.max("size"), F.lit(0))
        )
        (self.n_baskets, self.n_items, self.max_size), self.by_product = (
            run_in_parallel(
                items.sparkSession,
                size_stats.first,
                lambda: Groups.measure(self.items, ["stock_code"]),
            )
        )

    def pairs(self, min_baskets: int = 5, min_confidence: float = 0) -> DataFrame:
        """Return the product pairs that occur in at least ``min_baskets`` baskets, with their counts and lift.

        With ``min_confidence``, a pair must also occur in that fraction of its less frequent product's baskets. Pairs
        that cannot reach the thresholds are pruned as they are counted and never materialized.

        The full set of pairs is never shuffled. Infrequent products are filtered out first. Each remaining item then
        emits one array of the more frequent products in its basket, which is shuffled by product and counted. Hot
        products have few such partners and too many rows for one task, so their arrays are aggregated map-side.

        Oversized baskets are not expanded into pairs, as each would cost more than all items combined. Instead, each
        product has a bitmask of its oversized baskets, and the bits two products share are added to their count.
        """
        oversized_baskets = self._giants()
        bits = (
            F.when(F.col("basket") == basket, 1 << rank)
            for rank, basket in enumerate(oversized_baskets)
        )
        items = self.items.withColumn("bit", F.coalesce(*bits, F.lit(0)).cast("bigint"))
        products = _index_frequent_products(items, min_baskets)

        # Pairs that occur only in oversized baskets must still be generated. They come from the smallest such basket,
        # where both products are in enough larger ones to reach the threshold. Those items get weight 0 because the
        # bitmask already counts them.
        n_larger_baskets = F.bit_count(F.col("giants").bitwiseAND(F.col("bit") - 1))
        indexed = self.by_product.lookup(items, products, "inner").withColumn(
            "weight", (F.col("bit") == 0).cast("int")
        )
        indexed = indexed.filter(
            (F.col("weight") == 1) | (n_larger_baskets >= min_baskets - 1)
        )
        thresholds = products.select(
            "id",
            F.greatest(F.lit(min_baskets), min_confidence * F.col("n")).alias("need"),
        )
        max_shared_bits = F.least(
            *(
                F.col(side).bitwiseAND(_MAX_OVERSIZED_BASKETS)
                for side in ("id", "partner")
            )
        )
        counts = self._pair_counts(indexed, thresholds).filter(
            F.col("n_both") + max_shared_bits >= F.col("need")
        )
        counts = materialize(counts)

        enriched = counts
        for side in ("id", "partner"):
            lookup = products.select(
                F.col("id").alias(side),
                F.struct("stock_code", "n", "giants").alias(f"of_{side}"),
            )
            enriched = Groups.measure(counts, [side]).lookup(enriched, lookup, "inner")
        a = F.least("of_id", "of_partner")
        b = F.greatest("of_id", "of_partner")
        pairs = enriched.select(
            a["stock_code"].alias("stock_code_a"),
            b["stock_code"].alias("stock_code_b"),
            (F.col("n_both") + F.bit_count(a["giants"].bitwiseAND(b["giants"]))).alias(
                "n_both"
            ),
            a["n"].alias("n_a"),
            b["n"].alias("n_b"),
            "need",
        )
        lift = (
            F.col("n_both")
            * float(self.n_baskets)
            / (F.col("n_a").cast("double") * F.col("n_b"))
        )
        return pairs.filter("n_both >= need").drop("need").withColumn("lift", lift)

    def frequent_sets(
        self,
        min_share: Fraction = Fraction(1, 200),
        min_baskets: int = 5,
        max_size: int = 4,
    ) -> DataFrame:
        """Return itemsets of two to ``max_size`` products whose support meets both ``min_share`` and ``min_baskets``.

        Itemsets grow level by level (Agrawal and Srikant's Apriori), and a basket is checked only for extensions of
        itemsets it contains. Each row carries only the basket's frequent products, whose number is bounded by the mean
        basket size divided by ``min_share``, regardless of the size of the basket or the dataset.
        """
        min_support = max(min_baskets, math.ceil(min_share * self.n_baskets))
        codes = F.col("stock_codes")
        last_item = F.col("last")
        level = materialize(
            self.pairs(min_support).select(
                F.array("stock_code_a", "stock_code_b").alias("stock_codes"),
                F.col("n_both").alias("n_baskets"),
            )
        )
        levels = [level]
        paired_products = level.select(F.explode(codes).alias("stock_code")).distinct()
        baskets = self.by_product.lookup(
            self.items, paired_products, "left_semi"
        ).groupBy("basket")
        baskets = materialize(
            baskets.agg(F.collect_list("stock_code").alias("products")).filter(
                "size(products) > 2"
            )
        )
        occurrences = baskets.withColumn("stock_code", F.explode("products"))
        occurrences = occurrences.withColumn("stock_codes", F.array("stock_code"))

        def extend_itemsets(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
            """Extend each itemset occurrence by one product, for each of its ``extensions`` found in the basket."""
            extensions = extensions.select(
                codes[0].alias("stock_code"), codes, last_item
            )
            joined = self.by_product.lookup(
                occurrences, extensions, "inner", also_on=["stock_codes"]
            )
            matched = joined.filter(F.array_contains("products", last_item))
            return matched.withColumn(
                "stock_codes", F.array_append(codes, last_item)
            ).drop("last")

        for size in range(2, max_size):
            extensions = level.select(
                F.slice(codes, 1, size - 1).alias("stock_codes"),
                codes[size - 1].alias("last"),
            )
            occurrences = extend_itemsets(occurrences, extensions)
            # Apriori pruning: a candidate can only be frequent if both its prefix and its suffix are frequent.
            suffixes = level.withColumn("tail", F.slice(codes, 2, size - 1))
            candidates = materialize(
                suffixes.join(
                    extensions.withColumnRenamed("stock_codes", "tail"), "tail"
                )
            )
            counts = (
                extend_itemsets(occurrences, candidates)
                .groupBy("stock_codes")
                .agg(F.count("*").alias("n_baskets"))
            )
            level = materialize(counts.filter(F.col("n_baskets") >= min_support))
            levels.append(level)
        return union_by_name(levels).select(
            codes, F.size(codes).alias("set_size"), "n_baskets"
        )

    def _giants(self) -> list[str]:
        """Return the oversized baskets (those with more pairs than the total item count), largest first."""
        limit = max(self.tile_size, math.isqrt(2 * self.n_items))
        if self.max_size <= limit:
            return []
        largest = (
            self.sizes.filter(F.col("size") > limit)
            .orderBy(F.desc("size"), "basket")
            .limit(_MAX_OVERSIZED_BASKETS)
        )
        return [row.basket for row in largest.collect()]

    def _pair_counts(self, items: DataFrame, thresholds: DataFrame) -> DataFrame:
        """Sum shared basket weights per product ``id`` and more frequent ``partner``, with the ``need`` threshold."""

        def count_pairs(arrays: DataFrame, id_stats: Groups) -> DataFrame:
            arrays = id_stats.lookup(arrays, thresholds, "inner")
            partners = arrays.select(
                "id", "need", "weight", F.explode("partners").alias("partner")
            )
            return partners.groupBy("id", "need", "partner").agg(
                F.sum("weight").alias("n_both")
            )

        is_tiled = self.max_size > self.tile_size
        arrays = (
            self._partners_by_tile(items)
            if is_tiled
            else _pair_within_tiles(_build_tiles(items, F.lit(0)))
        )
        return Groups.measure(items, ["id"]).apply(
            arrays.filter("size(partners) > 0"), count_pairs
        )

    def _partners_by_tile(self, items: DataFrame) -> DataFrame:
        """For each item and each ``tile`` of its basket, return the tile's more frequent products as ``partners``."""
        large = self.sizes.filter(F.col("size") > self.tile_size)
        large = materialize(
            large.select(
                "basket", F.ceil(F.col("size") / self.tile_size).alias("n_tiles")
            )
        )
        items = self.by_basket.lookup(items, large).fillna(1, ["n_tiles"])
        tiles = materialize(
            _build_tiles(items, F.pmod(F.hash("id"), "n_tiles"), "n_tiles")
        )

        split = tiles.filter("n_tiles > 1")
        other_tiles = F.array_remove(
            F.sequence(F.lit(0), F.col("n_tiles") - 1), F.col("tile")
        )
        probes = split.select(
            "basket",
            F.col("ids").alias("visitors"),
            F.explode(other_tiles).alias("tile"),
        )
        cross_tile = probes.join(
            split.hint("shuffle_hash"), ["basket", "tile"]
        ).withColumn("id", F.explode("visitors"))
        more_frequent = F.filter("ids", lambda other_id: other_id > F.col("id"))
        return _pair_within_tiles(tiles).union(
            cross_tile.select("id", "weight", more_frequent)
        )


def _index_frequent_products(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent products with basket count ``n``, bitmask ``giants`` and an ``id`` that increases with ``n``.

    The low six bits of an id count the product's oversized baskets, so two ids bound how many a pair can share.
    """
    products = items.groupBy("stock_code").agg(
        F.count("*").alias("n"), F.bit_or("bit").alias("giants")
    )
    sorted_products = products.filter(F.col("n") >= min_baskets).orderBy(
        "n", "stock_code"
    )
    product_id = F.shiftleft(F.monotonically_increasing_id(), 6) + F.bit_count("giants")
    return materialize(sorted_products.withColumn("id", product_id))


def _build_tiles(items: DataFrame, tile: Column, *extra_columns: str) -> DataFrame:
    """Collect the product ``ids`` of each basket and ``tile`` in ascending order."""
    grouped = items.groupBy(
        "basket", "weight", *extra_columns, tile.cast("bigint").alias("tile")
    )
    return grouped.agg(F.sort_array(F.collect_list("id")).alias("ids"))


def _pair_within_tiles(tiles: DataFrame) -> DataFrame:
    """For each item, return the more frequent products in the same tile as ``partners``."""
    items = tiles.select("weight", "ids", F.posexplode("ids").alias("index", "id"))
    return items.select(
        "id",
        "weight",
        F.slice("ids", F.col("index") + 2, F.size("ids")).alias("partners"),
    )
