"""Base classes and shared helpers for incremental tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cleaning import CHECKOUT_KEY, group_by_checkout
from starmart.operators.frames import (
    null_safe_join,
    prefilter_by_keys,
    split_by_candidate_keys,
    union_by_name,
)
from starmart.schemas import LINE_COLUMNS
from starmart.settings import TASK_ROWS
from starmart.sources.inputs import iter_batches
from starmart.sources.scratch import (
    materialize_with_metrics,
    new_workspace,
    scratch_scope,
)
from starmart.sources.tables import (
    WEEK,
    BatchId,
    Table,
    WriteResult,
    partition_by_period,
)

# The batch number used for a table's initial load.
INITIAL_LOAD = None

# Partition granularity for invoice line tables. Switch to ``DAY`` once a day's lines fill several files.
DEFAULT_PERIOD = WEEK


class IncrementalTable(ABC):
    """An incrementally updated result stored in ``table``, with auxiliary state from past batches in ``side_tables``."""

    table: Table
    side_tables: Sequence[Table] = ()

    @abstractmethod
    def apply(self, batch_no: BatchId, raw_df: DataFrame) -> object:
        """Apply a batch idempotently: rerunning a completed or interrupted batch produces the same table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later batches."""

    def maintain(self, keep_versions: int = 1, max_folders: int = 8) -> list[str]:
        """Compact small files and delete superseded ones in the main and side tables, without changing any rows.

        Call this after a batch has completed. Only files written by this process are deleted. Returns the superseded
        folders from earlier runs for a retention job to clean up.
        """
        superseded_folders = []
        for table in (self.table, *self.side_tables):
            table.compact(max_folders)
            superseded_folders += table.reclaim(keep_versions)
        return superseded_folders


def apply_batches(table: IncrementalTable, incoming_df: DataFrame) -> None:
    """Split the incoming rows by ``batch_no`` and apply the batches sequentially."""
    for batch_no, raw_df in iter_batches(incoming_df):
        with scratch_scope(incoming_df.sparkSession):
            table.apply(batch_no, raw_df)


def read_candidate_rows(
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str],
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame | None:
    """Read a superset of the existing rows that match ``df`` on partition and key.

    Returns ``None`` if no partitions overlap. Other partitions are pruned, and for a small batch almost no unrelated
    rows are shuffled. Pass ``row_counts`` if the number of rows per partition in ``df`` is already known.
    """
    existing_partitions = table.partitions()
    if row_counts is None:
        row_counts = table.rows_per_partition(df) if existing_partitions else {}
    if affected_partitions := existing_partitions & set(row_counts):
        return prefilter_by_keys(
            table.read(affected_partitions), df, key_columns, sum(row_counts.values())
        )
    return None


def collect_partitions_where(table: Table, condition: Column) -> Column:
    """Return an aggregate that collects the distinct partition names of rows matching ``condition``."""
    return F.collect_set(F.when(condition, table.partition_name))


def upsert(
    table: Table,
    batch: BatchId,
    df: DataFrame,
    key_columns: Sequence[str],
    partitions: Collection[str],
    metrics: Mapping[str, int] | None = None,
) -> WriteResult:
    """Upsert ``df`` by key, rewriting ``partitions`` and only appending to the others.

    All existing rows with a matching key must be in ``partitions``.
    """
    return table.add(
        union_retained_rows(table, df, df, key_columns, partitions),
        batch,
        partitions,
        metrics,
        clustered=True,
    )


def union_retained_rows(
    table: Table,
    inserts_df: DataFrame,
    deletes_df: DataFrame,
    key_columns: Sequence[str],
    partitions: Collection[str],
) -> DataFrame:
    """Union ``inserts_df`` with the existing rows in ``partitions`` whose key is not in ``deletes_df``.

    The result can be written with ``clustered=True``. If there are many existing rows, only deletion candidates are
    shuffled and the rest keep their layout. If there are few, all are shuffled so a small partition gets a single file.
    """
    if not partitions:
        return table.laid_out(inserts_df)
    existing_df = table.read(partitions)
    delete_keys = deletes_df.filter(table.partition_name.isin(*partitions)).select(
        *key_columns
    )

    def apply_changes(df: DataFrame) -> DataFrame:
        return table.laid_out(
            inserts_df.unionByName(
                null_safe_join(df, delete_keys, key_columns, "left_anti")
            )
        )

    if existing_df.count() <= TASK_ROWS.of(table.spark):
        return apply_changes(existing_df)
    candidates_df, unaffected_df = split_by_candidate_keys(
        existing_df, delete_keys, key_columns
    )
    return apply_changes(candidates_df).unionByName(unaffected_df)


def merge_into(
    table: Table,
    batch: BatchId,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> WriteResult:
    """Rewrite the affected partitions by applying ``merge_fn`` to the union of their existing rows and the changes."""
    if not table.exists():
        return table.add(merge_fn(changes_df), batch)
    with new_workspace(table.spark) as workspace:
        changes_df, metrics = materialize_with_metrics(
            changes_df, workspace, touched=F.collect_set(table.partition_name)
        )
        return table.add(
            merge_fn(changes_df.unionByName(table.read(metrics["touched"]))),
            batch,
            metrics["touched"],
        )


class DeduplicationLedger:
    """An append-only table of distinct rows for deduplicating across batches, however late a duplicate arrives.

    Rows are duplicates if they match on ``key_columns``. Every other column keeps its minimum value from the row's
    first batch. The ledger also records which rows each batch added, so a job that fails after writing the ledger but
    before writing the downstream table gets the same new rows on restart.
    """

    def __init__(self, table: Table, key_columns: Sequence[str]):
        self.table = table
        self.identity = key_columns

    def admit(self, batch: BatchId, df: DataFrame) -> WriteResult:
        """Deduplicate ``df`` and append the rows that are not already in the ledger."""
        if previous_write := self.table.applied(batch):
            return previous_write
        existing_df = read_candidate_rows(
            self.table, df, [name for name in CHECKOUT_KEY if name in self.identity]
        )
        if existing_df is None:
            return self._admit_all(batch, df)
        combined_df = union_by_name(
            [df, existing_df.select(*self.identity, F.lit(True).alias("_held"))]
        )
        return self.table.add(
            self._once_each(combined_df).filter(F.isnull("_held")).drop("_held"), batch
        )

    def new_rows(self, batch: BatchId, df: DataFrame) -> DataFrame:
        """Record ``df`` in the ledger and return the rows that this batch added."""
        return self.table.rows_of(self.admit(batch, df))

    def _admit_all(self, batch: BatchId, df: DataFrame) -> WriteResult:
        return self.table.add(self._once_each(df), batch)

    def _once_each(self, df: DataFrame) -> DataFrame:
        min_exprs = [
            F.min(name).alias(name) for name in df.columns if name not in self.identity
        ]
        return (
            df.groupBy(*self.identity).agg(*min_exprs) if min_exprs else df.distinct()
        )


class LineLedger(DeduplicationLedger):
    """A ledger of raw invoice lines. Duplicates share a timestamp, so only the batch's partitions are scanned."""

    def __init__(self, spark: SparkSession, path: str, period: str = DEFAULT_PERIOD):
        super().__init__(
            Table(spark, path, partition_by_period("invoice_date", period)),
            LINE_COLUMNS,
        )

    def _admit_all(self, batch: BatchId, df: DataFrame) -> WriteResult:
        """Deduplicate and cluster the rows in a single shuffle, since an initial load contains the full history."""
        deduplicated_df = group_by_checkout(df).apply(
            df, lambda group_df, _: self._once_each(group_df), ranged=True
        )
        return self.table.add(deduplicated_df, batch, clustered=True)
