"""Skew-aware windows and joins that stay parallel when one key holds a large share of the rows.

Aggregations tolerate a hot key because Spark partially aggregates before the shuffle. Windows and joins do not: they
send a whole group to one task. ``Groups.measure`` detects oversized groups from a sample of the key columns.
If there are none, the methods use Spark's standard window and join. Otherwise those groups are split across many
tasks. The sample only selects the plan; every row is processed, and the result is the same either way::

    customer_stats = Groups.measure(lines, ["customer_id"])
    customer_stats.scan(lines, ["invoice_date"], spent=running_sum(F.col("line_amount")))
    customer_stats.lookup(lines, dim_customers)
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.settings import MIN_BLOCK_ROWS, TASK_ROWS
from starmart.sources.scratch import materialize

# Maximum number of blocks per input. This bounds everything that this module collects or broadcasts.
MAX_BLOCKS = 65_536

_MAX_TASK_ROWS = 16_000_000
_BLOCKS_PER_TASK = 8
_SAMPLES_PER_BLOCK = 20
_SALTS_PER_BLOCK = 4


class Span(Enum):
    """The rows of a group, relative to the current row, that a running aggregate covers."""

    BEFORE = "before"
    UP_TO = "up to and including"
    AFTER = "after"
    FROM = "from and including"
    ALL = "all"

    def window(
        self,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        nulls_last: bool = False,
    ) -> WindowSpec:
        window = Window.partitionBy(*keys)
        if self is Span.ALL:
            return window
        ascending, descending = (
            (F.asc_nulls_last, F.desc_nulls_first) if nulls_last else (F.asc, F.desc)
        )
        # Spark recomputes an unbounded following frame for every row, so use a preceding frame in reverse order.
        direction = descending if self in (Span.AFTER, Span.FROM) else ascending
        frame_end = Window.currentRow if self in (Span.UP_TO, Span.FROM) else -1
        return window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, frame_end
        )

    def without_current(self) -> Span:
        return {Span.UP_TO: Span.BEFORE, Span.FROM: Span.AFTER}.get(self, self)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    span: Span


def running_sum(value: Column, frame: Span = Span.UP_TO) -> RunningAggregate:
    return RunningAggregate(
        F.sum, lambda left, right: F.coalesce(left + right, left, right), value, frame
    )


def running_count(frame: Span = Span.UP_TO) -> RunningAggregate:
    return running_sum(F.lit(1), frame)


def running_min(value: Column, frame: Span = Span.UP_TO) -> RunningAggregate:
    return RunningAggregate(F.min, F.least, value, frame)


def running_max(value: Column, frame: Span = Span.UP_TO) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value, frame)


@dataclass(frozen=True)
class Groups:
    """Estimated group sizes for a set of key columns. With no keys, all rows form one group.

    ``oversized`` holds the hashes of the keys with more than two blocks of ``block_rows`` rows. ``n_rows`` is the
    estimated row count of the whole input, or 0 if it is too small for any group to be oversized.
    """

    keys: tuple[str, ...]
    block_rows: int
    oversized: tuple[int, ...]
    blocks_in_largest: int
    n_rows: int = 0

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], distinct_by: Sequence[str] = ()
    ) -> Groups:
        """Estimate the group sizes. With ``distinct_by``, count distinct values of those columns instead of rows."""
        if not distinct_by:
            return cls.measure_each(rows, keys)[0]
        is_sampled = (
            F.xxhash64(*keys, *distinct_by) % _get_sampling_interval(rows.sparkSession)
            == 0
        )
        return cls._from_sample(
            rows.select(*keys, *distinct_by).filter(is_sampled).distinct(), [keys]
        )[0]

    @classmethod
    def measure_each(cls, rows: DataFrame, *groupings: Sequence[str]) -> list[Groups]:
        """Estimate the group sizes for several sets of grouping keys in a single scan."""
        columns = dict.fromkeys(key for keys in groupings for key in keys)
        return cls._from_sample(
            rows.select(*columns).sample(
                1 / _get_sampling_interval(rows.sparkSession), seed=0
            ),
            groupings,
        )

    @classmethod
    def _from_sample(
        cls, sample: DataFrame, groupings: Sequence[Sequence[str]]
    ) -> list[Groups]:
        spark = sample.sparkSession
        # The last hash is null for every row, so its count is the size of the whole input.
        hashes = sample.selectExpr(
            f"posexplode(array({', '.join(map(_key_hash_sql, groupings))}, NULL)) AS (place, key)"
        )
        counts = hashes.groupBy("place", "key").agg(
            (F.count("*") * _get_sampling_interval(spark)).alias("n")
        )
        # Oversized groups exceed two blocks each, so there are fewer of them than blocks and the limit drops none.
        large_groups = counts.filter(F.col("n") > 2 * MIN_BLOCK_ROWS.of(spark)).orderBy(
            F.desc("n")
        )
        candidates = large_groups.limit(MAX_BLOCKS * len(groupings)).collect()
        n_rows = max((row.n for row in candidates), default=0)
        block_rows = _get_rows_per_block(spark, n_rows)

        def build_stats(grouping_index: int, keys: Sequence[str]) -> Groups:
            sizes = {
                row.key: row.n for row in candidates if row.place == grouping_index
            }
            oversized = tuple(
                key for key, size in sizes.items() if size > 2 * block_rows
            )
            blocks_in_largest = math.ceil(max(sizes.values(), default=0) / block_rows)
            return cls(tuple(keys), block_rows, oversized, blocks_in_largest, n_rows)

        return [
            build_stats(grouping_index, keys)
            for grouping_index, keys in enumerate(groupings)
        ]

    def n_tasks(self, spark: SparkSession, width: float = 1) -> int | None:
        """Return the number of tasks the measured input needs, or ``None`` if it is small enough to let Spark decide.

        Spark sizes tasks by compressed bytes, but rows need many times that much memory once hashed and sorted.
        ``width`` is the memory footprint of a row relative to an invoice line.
        """
        n_tasks = math.ceil(self.n_rows * width / TASK_ROWS.of(spark))
        return (
            max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else None
        )

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition by the keys, unless they are skewed, so that later aggregations on them need no shuffle."""
        return rows if self.oversized else self._shuffled(rows)

    def apply(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, Groups], DataFrame],
        ranged: bool = False,
        width: float = 1,
    ) -> DataFrame:
        """Apply a group-wise ``transform``, which receives a DataFrame of complete groups and their size statistics.

        Regular groups are shuffled once for the whole transform, using range partitioning if ``ranged`` is set.
        Oversized groups are passed separately and unshuffled, for the transform to pre-aggregate and split into blocks.
        """
        regular_rows = rows.filter(~self._is_oversized()) if self.oversized else rows
        result = transform(
            self._shuffled(regular_rows, ranged, width), replace(self, oversized=())
        )
        return (
            result.unionByName(transform(rows.filter(self._is_oversized()), self))
            if self.oversized
            else result
        )

    def lookup(
        self,
        rows: DataFrame,
        lookup_table: DataFrame,
        how: str = "left",
        also_on: Sequence[str] = (),
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Join the measured rows to a lookup table with few rows per key, on the keys and any ``also_on`` columns.

        Spark broadcasts the table if it is small enough. In case it is not, the rows of oversized groups are salted,
        and only the lookup rows for those groups are replicated for each salt. For a join that fans out, set
        ``n_tasks`` to the number of partitions its result needs.
        """

        def join_on_keys(
            left: DataFrame, right: DataFrame, *join_keys: str
        ) -> DataFrame:
            if n_tasks:
                left = left.repartition(n_tasks, *join_keys)
                right = right.repartition(n_tasks, *join_keys)
            return left.join(right, list(join_keys), how)

        if not self.oversized:
            return join_on_keys(rows, lookup_table, *self.keys, *also_on)
        is_oversized = self._is_oversized()
        n_salts = _SALTS_PER_BLOCK * self.blocks_in_largest
        # The partition ID spreads duplicate rows across salts. Unlike a random number, it is stable on task retries.
        salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(n_salts))
        salted = rows.withColumn("_salt", F.when(is_oversized, salt).otherwise(0))
        max_salt = F.when(is_oversized, n_salts - 1).otherwise(0)
        replicated = lookup_table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        return join_on_keys(salted, replicated, *self.keys, *also_on, "_salt").drop(
            "_salt"
        )

    def scan(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        extra_keys: Sequence[str] = (),
        nulls_last: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates, partitioned by the keys and ``extra_keys`` and sorted ascending by ``order_by``.

        An oversized group is split into consecutive blocks. Each block is aggregated independently, then merged with
        the totals of the group's other blocks. Rows that tie on ``order_by`` stay in one block, so ties should be few.
        """
        keys = [*self.keys, *extra_keys]

        def with_window_aggregates(df: DataFrame, *partition_keys: str) -> DataFrame:
            return df.withColumns(
                {
                    name: agg.aggregate(agg.value).over(
                        agg.span.window(partition_keys, order_by, nulls_last)
                    )
                    for name, agg in aggregates.items()
                }
            )

        if not self.oversized:
            return with_window_aggregates(rows, *keys)

        # Wrapping the keys in a struct makes the joins null-safe. With no keys, a constant that the optimizer
        # cannot fold ensures they are still planned as equi-joins.
        sort_key = _build_sort_key(order_by, nulls_last)
        group_key = F.struct(*keys) if keys else F.hash(sort_key) % 1
        rows_with_block = self._stored_with_block(
            rows.withColumn("_group", group_key), sort_key
        ).withColumn("_group", group_key)
        carry_aggregates = {f"_carry_{name}": agg for name, agg in aggregates.items()}
        merged_columns = {
            name: (F.coalesce if agg.span is Span.ALL else agg.merge)(
                F.col(f"_carry_{name}"), F.col(name)
            )
            for name, agg in aggregates.items()
        }
        return (
            with_window_aggregates(rows_with_block, *keys, "_block")
            .join(
                F.broadcast(_aggregate_other_blocks(rows_with_block, carry_aggregates)),
                ["_group", "_block"],
                "left",
            )
            .withColumns(merged_columns)
            .drop("_group", "_block", "_is_cut", *carry_aggregates)
        )

    def _shuffled(
        self, rows: DataFrame, ranged: bool = False, width: float = 1
    ) -> DataFrame:
        repartition = rows.repartitionByRange if ranged else rows.repartition
        n_tasks = self.n_tasks(rows.sparkSession, width)
        return repartition(n_tasks, *self.keys) if n_tasks else repartition(*self.keys)

    def _is_oversized(self) -> Column:
        # A SQL string sends thousands of hashes to the JVM in a single call.
        return F.expr(
            f"{_key_hash_sql(self.keys)} IN ({', '.join(map(str, self.oversized))})"
        )

    def _stored_with_block(self, rows: DataFrame, sort_key: Column) -> DataFrame:
        """Materialize the rows with their block index (``_block``) and whether their group was split (``_is_cut``).

        The index is the number of the group's block boundaries at or before the row. Boundaries are sort keys sampled
        by hash. Any set of boundaries gives the correct result, so capping their number at worst unbalances the blocks.
        """
        boundary_hash = F.xxhash64("_group", "_cut")
        boundaries = (
            rows.filter(self._is_oversized())
            .select("_group", sort_key.alias("_cut"))
            .filter(boundary_hash % self.block_rows == 0)
            .distinct()
            .orderBy(boundary_hash, "_group", "_cut")
            .limit(MAX_BLOCKS)
            .groupBy("_group")
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        )
        rows = rows.join(F.broadcast(boundaries), "_group", "left")
        rows = rows.withColumns(
            {"_position": sort_key, "_block": F.lit(0), "_is_cut": F.isnotnull("_cuts")}
        )
        # Binary search, unrolled into one projection per step so that it stays in generated code. The result must be
        # materialized: tracing a later join or filter back through the steps would take the optimizer exponential time.
        for bit in reversed(range((2 * self.blocks_in_largest).bit_length())):
            candidate_block = F.col("_block") + (1 << bit)
            reaches_boundary = F.try_element_at("_cuts", candidate_block) <= F.col(
                "_position"
            )
            rows = rows.withColumn(
                "_block",
                F.when(reaches_boundary, candidate_block).otherwise(F.col("_block")),
            )
        return materialize(rows.drop("_group", "_cuts", "_position"))


def _get_sampling_interval(spark: SparkSession) -> int:
    """Return the number of input rows that each sampled row represents."""
    return max(1, MIN_BLOCK_ROWS.of(spark) // _SAMPLES_PER_BLOCK)


def _get_rows_per_block(spark: SparkSession, n_rows: int) -> int:
    """Return the block size: a fraction of a task's expected rows, so that smaller groups cannot cause skew."""
    rows_per_task = min(
        n_rows // int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_TASK_ROWS
    )
    return max(
        MIN_BLOCK_ROWS.of(spark),
        rows_per_task // _BLOCKS_PER_TASK,
        n_rows // MAX_BLOCKS,
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"


def _build_sort_key(order_by: Sequence[Column | str], nulls_last: bool) -> Column:
    """Build a struct that sorts in the same order as the ``order_by`` columns."""
    fields = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    if nulls_last:
        fields = [field for column in fields for field in (column.isNull(), column)]
    return F.struct(*(field.alias(f"_{index}") for index, field in enumerate(fields)))


def _aggregate_other_blocks(
    rows_with_block: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each block, aggregate the blocks of the same group that fall entirely within its rows' window frames."""
    by_block = rows_with_block.filter("_is_cut").groupBy("_group", "_block")
    block_totals = by_block.agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    return block_totals.withColumns(
        {
            name: agg.aggregate(F.col(name)).over(
                agg.span.without_current().window(["_group"], ["_block"])
            )
            for name, agg in aggregates.items()
        }
    )
