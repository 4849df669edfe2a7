"""Temperature mixing: sample each source in proportion to a power of its token share.

An exponent of 1 keeps the natural shares, and 0 weights all sources equally. Each source is hash-partitioned into
blocks by document id. Every pass over a source (an epoch) reads its blocks in a new order, until its token budget is
exhausted.

With n documents, a source has at most sqrt(n) blocks of up to about sqrt(n) documents each. This bounds the rows per
window partition or join key, however large a source is. Sources are never collected, so their number is unlimited.

The ordering is hash-based, so each row's sort key can be computed independently. Sampling therefore needs only each
source's budget cutoff, and shuffles no text at any corpus size, as long as the sources can be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frames import unused_column_name, split_words, text_or_empty
from starmart.llm.lookups import Lookup, broadcast_if_small
from starmart.sources.scratch import materialize, materialize_with_metrics

_HALVINGS_PER_PASS, _PASSES = 6, 4
_ROUNDING_TOLERANCE = 1e-12
_MAX_SHUFFLE_KEY = 2**63 - 1


@dataclass(frozen=True)
class MixingTarget:
    """Targets and constraints for a mixture.

    The shares are flattened until their entropy is ``entropy`` times that of a uniform distribution, subject to no
    source being read more than ``max_epochs`` times. ``budget_share`` is the mixture size as a fraction of all tokens.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy is a share of the largest possible, from 0 to 1")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "budget_share must be positive, and cannot exceed max_epochs"
            )


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a mixture.

    ``sizes`` has the ``doc_id``, ``source`` and ``n_tokens`` of each document. ``sources`` has each source's
    ``n_docs``, ``n_tokens``, normalized ``weight`` and token ``budget``. ``schedule`` has one row per scheduled
    (source, epoch, block), and ``ends`` has one row per source with its inclusive cutoff sort key.
    """

    exponent: float
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame
    ends: Lookup
    n_visits: int
    n_blocks: int
    seed: int

    def draw(
        self, docs: DataFrame, adding: Sequence[str] = ("epoch", "weight", "position")
    ) -> DataFrame:
        """Return each row of ``docs``, identified by ``doc_id`` and ``source``, once for every time it is sampled.

        ``adding`` selects extra columns: ``epoch`` (zero-based), the source's ``weight``, and ``position``, the
        fraction (0 to 1) of the source's budget consumed before the row's block. Reading in ``position`` order
        maintains the weights throughout. Only ``position`` requires joining the schedule, which costs a shuffle if
        the schedule is too large to broadcast.
        """
        temp_cols = {
            name: unused_column_name(docs, f"drawn_{name}")
            for name in ("key", "end", "weight", "epoch", "visit")
        }
        key, cutoff, weight, epoch, entry = map(F.col, temp_cols.values())
        keyed = docs.withColumn(temp_cols["key"], _source_key())
        block = _block_index(self.seed, self.n_blocks)
        joined = self.ends.join(
            keyed,
            temp_cols["key"],
            **{temp_cols["end"]: "end", temp_cols["weight"]: "weight"},
        )

        is_in_last_epoch = (
            _sample_sort_key(
                self.seed, key, cutoff.epoch, block, _doc_shuffle_key(self.seed)
            )
            <= cutoff
        )
        n_epochs = cutoff.epoch + is_in_last_epoch.cast("int")
        sampled = joined.withColumn(
            temp_cols["epoch"],
            F.explode(F.slice(F.sequence(F.lit(0), cutoff.epoch), 1, n_epochs)),
        )
        if "position" in adding:
            entries = self.schedule.select(
                F.struct("source_key", "block", "epoch", "position").alias(
                    temp_cols["visit"]
                )
            )
            join_condition = (
                (key == entry.source_key)
                & (block == entry.block)
                & (epoch == entry.epoch)
            )
            sampled = sampled.join(
                broadcast_if_small(entries, self.n_visits), join_condition
            )
        extra_cols = {"epoch": epoch, "weight": weight, "position": entry.position}
        return sampled.withColumns(
            {column: extra_cols[column] for column in adding}
        ).drop(*temp_cols.values())


def plan_mixture(
    docs: DataFrame,
    target: MixingTarget = MixingTarget(),
    n_tokens: Column | None = None,
) -> Mixture:
    """Choose the exponent for ``docs`` (``doc_id``, ``source``, ``text``) and schedule blocks to fill each budget.

    ``n_tokens`` gives a document's size and defaults to its word count. The minimum size is 1, even for null or empty
    text. A null source is treated as a separate source. Within a source, rows with the same id, or a null id, are
    sampled together. Otherwise a source deviates from its budget by at most half a document. Empty input produces an
    empty mixture. The plan depends on the rows and the seed, but not on row order or partitioning.
    """
    size = F.size(split_words(text_or_empty())) if n_tokens is None else n_tokens
    token_counts = docs.select(
        "doc_id", "source", F.greatest(size.cast("long"), F.lit(1)).alias("n_tokens")
    )
    sizes, corpus_metrics = materialize_with_metrics(
        token_counts, n_docs=F.count("*"), n_tokens=F.sum("n_tokens")
    )
    n_blocks = isqrt(corpus_metrics["n_docs"]) + 1
    total_tokens = corpus_metrics["n_tokens"] or 1

    doc_blocks = sizes.withColumn("block", _block_index(target.seed, n_blocks))
    block_aggs = F.count("*").alias("block_docs"), F.sum("n_tokens").alias(
        "block_tokens"
    )
    blocks = materialize(doc_blocks.groupBy("source", "block").agg(*block_aggs))
    totals = blocks.groupBy("source").agg(
        F.sum("block_docs").alias("n_docs"), F.sum("block_tokens").alias("n_tokens")
    )
    sources, source_metrics = materialize_with_metrics(totals, n=F.count("*"))

    share = F.col("n_tokens") / total_tokens
    exponent, norm = _bisect_exponent(
        sources.select(share.alias("share")), source_metrics["n"], target
    )
    weight = F.pow(share, exponent) / norm
    budget = F.round(weight * total_tokens * target.budget_share).cast("long")
    sources = sources.withColumns({"weight": weight, "budget": budget})

    schedule, schedule_metrics = materialize_with_metrics(
        _schedule_blocks(blocks, sources, target.seed), n=F.count("*")
    )
    cutoffs = Lookup.store(
        _find_budget_cutoffs(schedule, doc_blocks, target.seed), "source_key"
    )
    return Mixture(
        exponent,
        sizes,
        sources,
        schedule,
        cutoffs,
        schedule_metrics["n"],
        n_blocks,
        target.seed,
    )


def mix_sources(
    docs: DataFrame,
    target: MixingTarget = MixingTarget(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Plan and sample a mixture of ``docs``; see ``plan_mixture`` and ``Mixture.draw``."""
    return plan_mixture(docs, target, n_tokens).draw(docs)


def _bisect_exponent(
    shares: DataFrame, n_sources: int, target: MixingTarget
) -> tuple[float, float]:
    """Find the exponent by bisection and return it with its normalizer, the sum of the shares raised to that power.

    Entropy and repetition both decrease as the exponent grows. An exponent is too low if it exceeds the target entropy
    or the epoch limit. Each pass over the sources evaluates every midpoint the next few bisection steps could need.
    """
    if n_sources < 2:
        return 1.0, 1.0
    share = F.col("share")
    exponent = F.col("exponent")
    raw_weight = F.pow(share, exponent)
    norm = F.sum(raw_weight)
    entropy = (F.log(norm) - F.sum(raw_weight * F.log(raw_weight)) / norm) / log(
        n_sources
    )
    max_epochs = target.budget_share * F.max(raw_weight / share) / norm
    is_too_low = (entropy > target.entropy + _ROUNDING_TOLERANCE) | (
        max_epochs > target.max_epochs + _ROUNDING_TOLERANCE
    )

    low, high, norm_at_high = 0.0, 1.0, 1.0
    n_intervals = 2**_HALVINGS_PER_PASS
    for _ in range(_PASSES):
        midpoints = F.transform(
            F.sequence(F.lit(1), F.lit(n_intervals - 1)),
            lambda i: low + i * (high - low) / n_intervals,
        )
        trials = shares.withColumn("exponent", F.explode(midpoints)).groupBy("exponent")
        results = {
            row.exponent: row
            for row in trials.agg(
                is_too_low.alias("is_too_low"), norm.alias("norm")
            ).collect()
        }
        for _ in range(_HALVINGS_PER_PASS):
            mid = results[(low + high) / 2]
            if mid.is_too_low:
                low = mid.exponent
            else:
                high, norm_at_high = mid.exponent, mid.norm
    return high, norm_at_high


def _schedule_blocks(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Schedule blocks in each epoch's order while ``room``, the budget remaining before the block, is positive."""
    keyed = blocks.withColumn("source_key", _source_key()).drop("source")
    budgeted = keyed.join(
        sources.withColumn("source_key", _source_key()).filter("budget > 0"),
        "source_key",
    )
    epochs = budgeted.withColumn(
        "epoch",
        F.explode(F.sequence(F.lit(0), F.expr("int((budget - 1) div n_tokens)"))),
    )
    window = Window.partitionBy("source_key", "epoch").orderBy(
        _block_shuffle_key(seed, "source_key", "epoch", "block"), "block"
    )
    spent_tokens = (
        F.col("epoch") * F.col("n_tokens")
        + F.sum("block_tokens").over(window)
        - F.col("block_tokens")
    )
    remaining_budget = F.col("budget") - F.col("spent")
    return (
        epochs.withColumn("spent", spent_tokens)
        .filter(remaining_budget > 0)
        .select(
            "source_key",
            "block",
            "epoch",
            "weight",
            "n_docs",
            (F.col("spent") / F.col("budget")).alias("position"),
            remaining_budget.alias("room"),
            (remaining_budget >= F.col("block_tokens")).alias("is_whole"),
        )
    )


def _find_budget_cutoffs(
    schedule: DataFrame, doc_blocks: DataFrame, seed: int
) -> DataFrame:
    """Find each source's cutoff sort key. In a partial final block, include a document if at least half of it fits."""
    doc_keys = doc_blocks.select(
        _source_key().alias("source_key"),
        "block",
        _doc_shuffle_key(seed).alias("turn"),
        "n_tokens",
    )
    window = Window.partitionBy("source_key", "block").orderBy("turn")
    doc_midpoint = (
        F.sum("n_tokens").over(window)
        - F.sum("n_tokens").over(window.rangeBetween(0, 0)) / 2
    )
    partial_block_docs = (
        doc_keys.join(schedule.filter(~F.col("is_whole")), ["source_key", "block"])
        .withColumn("fits", doc_midpoint <= F.col("room"))
        .filter("fits")
        .select(*schedule.columns, "turn")
    )
    selected = (
        schedule.filter("is_whole")
        .withColumn("turn", F.lit(_MAX_SHUFFLE_KEY))
        .union(partial_block_docs)
    )
    cutoff = F.max(
        _sample_sort_key(seed, *map(F.col, ("source_key", "epoch", "block", "turn")))
    )
    return selected.groupBy(
        "source_key", "weight", F.col("n_docs").alias("n_rows")
    ).agg(cutoff.alias("end"))


def _sample_sort_key(
    seed: int, source_key: Column, epoch: Column, block: Column, doc_key: Column
) -> Column:
    """Build a key that sorts a source's samples by epoch, then that epoch's block order, then document shuffle key."""
    block_key = _block_shuffle_key(seed, source_key, epoch, block)
    return F.struct(
        epoch.alias("epoch"),
        block_key.alias("lot"),
        block.alias("block"),
        doc_key.alias("turn"),
    )


def _block_shuffle_key(
    seed: int, source_key: Column | str, epoch: Column | str, block: Column | str
) -> Column:
    """Return a hash that permutes a source's blocks differently in each epoch."""
    return F.xxhash64(F.lit(seed), source_key, epoch, block)


def _source_key() -> Column:
    """Return a non-null, fixed-width digest of the source name for use as a join key."""
    return F.unhex(F.coalesce(F.md5(F.col("source").cast("string")), F.lit("")))


def _doc_shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _block_index(seed: int, n_blocks: int) -> Column:
    return F.pmod(_doc_shuffle_key(seed), F.lit(n_blocks))
