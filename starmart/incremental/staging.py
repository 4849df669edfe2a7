"""The staging table, which is written by full loads, merges and file rollbacks and is the source of the marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import total
from starmart.incremental.base import (
    IncrementalTable,
    collect_partitions_where,
    read_candidate_rows,
    union_retained_rows,
)
from starmart.operators.cleaning import CHECKOUT_KEY, CLEAN_COLUMNS, normalize_lines
from starmart.operators.frames import union_by_name
from starmart.operators.repeats import should_prefilter_duplicates
from starmart.operators.staging import (
    restore_raw_rows,
    prepare_staging_with_prefilter,
    prepare_staging_for_storage,
)
from starmart.schemas import LINE_COLUMNS
from starmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from starmart.sources.tables import (
    MONTH,
    BatchId,
    Table,
    WriteResult,
    partition_by_period,
)

logger = logging.getLogger(__name__)

_STORED_STATE_COLUMNS = ("held_seq", "held_repeats")


@dataclass(frozen=True)
class MergeReport:
    """Row counts for a load: lines added, raw rows skipped as duplicates, and guest lines among those added."""

    n_added: int
    n_skipped: int
    n_guest_lines: int = 0


class StagingLines(IncrementalTable):
    """Cleaned lines that match a full reload after every change, including source files and sequence numbers.

    The table is partitioned by ``period``, which defaults to the existing partitioning, or to month for a new table.
    New lines are appended. A partition is rewritten only if one of its lines is deleted, renumbered, or duplicated in
    another file.
    """

    def __init__(self, spark: SparkSession, path: str, period: str | None = None):
        self.period = period or Table(spark, path).period() or MONTH
        self.table = Table(
            spark, path, partition_by_period("invoice_date", self.period)
        )

    def read(self) -> DataFrame:
        return self.numbered().select(*CLEAN_COLUMNS)

    def numbered(self) -> DataFrame:
        """Return the cleaned lines with their ``line_seq`` and ``invoice_date_day``."""
        return normalize_lines(self.table.read_by_day("invoice_date_day"))

    def files(self) -> set[str]:
        """Return the names of the loaded daily files, including those that added no lines."""
        return set(self.table.notes().get("files", ()))

    def replace(self, raw: DataFrame, files: Collection[str] = ()) -> MergeReport:
        """Overwrite the table with the lines staged from ``raw``, recording ``files`` as their source."""

        def write(df: DataFrame, figures: Observation, clustered: bool) -> WriteResult:
            return self.table.replace(df, clustered, {"files": sorted(files)}, figures)

        return _build_merge_report(self._store_new(raw, write))

    def apply(self, batch_no: BatchId, raw: DataFrame) -> MergeReport:
        """Merge a batch unless it has already been applied."""
        report = _build_merge_report(
            self.table.applied(batch_no)
            or self._merge(raw, partial(self.table.add, batch=batch_no))
        )
        logger.info(
            "batch %s: %d lines added, %d rows skipped",
            batch_no,
            report.n_added,
            report.n_skipped,
        )
        return report

    def add_files(self, raw: DataFrame, files: Collection[str]) -> MergeReport:
        """Merge the raw rows of the given daily files and mark the files as loaded in the same commit."""
        return _build_merge_report(
            self._merge(
                raw,
                partial(
                    self.table.revise, notes={"files": sorted({*self.files(), *files})}
                ),
            )
        )

    def withdraw(self, files: Collection[str]) -> None:
        """Roll back the given files as if they had never been loaded. Unknown file names are ignored."""
        is_withdrawn = F.col("source_file").isin(list(files)).eqNullSafe(True)
        has_duplicate_in_files = F.exists(
            "later_files", lambda name: name.isin(list(files))
        )
        write = partial(
            self.table.revise, notes={"files": sorted(self.files() - set(files))}
        )
        with scratch_scope(self.table.spark):
            withdrawn = materialize(
                self.table.read().filter(is_withdrawn | has_duplicate_in_files)
            )
            if (
                existing := read_candidate_rows(self.table, withdrawn, CHECKOUT_KEY)
            ) is not None:
                self._restage(
                    _to_raw_rows(existing).filter(~is_withdrawn), write, 0, withdrawn
                )
            elif self.files() & set(files):
                write(withdrawn)

    def _merge(self, raw: DataFrame, write: Callable[..., WriteResult]) -> WriteResult:
        partition_sizes = (
            self.table.rows_per_partition(raw) if self.table.exists() else {}
        )
        if (
            existing := read_candidate_rows(
                self.table, raw, CHECKOUT_KEY, partition_sizes
            )
        ) is None:
            return self._store_new(raw, write)
        with scratch_scope(self.table.spark):
            return self._restage(
                union_by_name([raw, _to_raw_rows(existing)]),
                write,
                sum(partition_sizes.values()),
            )

    def _store_new(
        self, raw: DataFrame, write: Callable[..., WriteResult]
    ) -> WriteResult:
        """Write rows that overlap no existing partition. A single shuffle deduplicates, numbers and clusters them.

        For large inputs that are already clustered, only rows that may have a duplicate natural key are shuffled.
        """
        metrics = Observation()
        use_prefilter = should_prefilter_duplicates(raw) and self.table.is_clustered(
            raw
        )
        with scratch_scope(self.table.spark):
            lines = (
                prepare_staging_with_prefilter(raw)
                if use_prefilter
                else prepare_staging_for_storage(raw, by_time=True)
            )
            observed = lines.observe(
                metrics,
                total("n_copies").alias("n_rows_raw"),
                F.count("*").alias("n_added"),
                F.count_if(F.isnull("customer_id")).alias("n_guest_lines"),
            )
            return write(observed.drop("n_copies"), figures=metrics, clustered=True)

    def _restage(
        self,
        raw: DataFrame,
        write: Callable[..., WriteResult],
        n_rows_raw: int,
        withdrawn: DataFrame | None = None,
    ) -> WriteResult:
        """Restage complete checkouts, upserting new or changed lines and deleting the stored rows in ``withdrawn``."""
        is_stored = F.isnotnull("held_seq")
        is_unchanged = (
            is_stored
            & (F.col("held_seq") == F.col("line_seq"))
            & (F.col("held_repeats") == _n_later_files())
        )
        changes, metrics = materialize_with_metrics(
            prepare_staging_for_storage(raw, carrying=_STORED_STATE_COLUMNS).filter(
                ~is_unchanged
            ),
            n_added=F.count_if(~is_stored),
            n_guest_lines=F.count_if(~is_stored & F.isnull("customer_id")),
            rewritten=collect_partitions_where(self.table, is_stored),
        )
        removed = changes.filter(is_stored)
        rewritten = set(metrics.pop("rewritten"))
        if withdrawn is not None:
            removed = union_by_name([removed, withdrawn])
            rewritten = rewritten | self.table.partitions_touched_by(withdrawn)
        df = union_retained_rows(
            self.table,
            changes.drop("n_copies", *_STORED_STATE_COLUMNS),
            removed,
            LINE_COLUMNS,
            rewritten,
        )
        return write(
            df,
            superseding=rewritten,
            figures=metrics | {"n_rows_raw": n_rows_raw},
            clustered=True,
        )


def _to_raw_rows(existing: DataFrame) -> DataFrame:
    """Convert stored lines back to raw rows, with their stored state attached for change detection.

    An operation either adds or removes files, never both, so the size of ``later_files`` is enough to detect a change.
    """
    return restore_raw_rows(
        existing,
        F.col("line_seq").alias("held_seq"),
        _n_later_files().alias("held_repeats"),
    )


def _n_later_files() -> Column:
    return F.coalesce(F.array_size("later_files"), F.lit(0))


def _build_merge_report(result: WriteResult) -> MergeReport:
    metrics = result.figures
    return MergeReport(
        metrics["n_added"],
        metrics["n_rows_raw"] - metrics["n_added"],
        metrics["n_guest_lines"],
    )
