"""Two incremental strategies for the fact table: upsert each batch as corrections, or append it as additional lines."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.lines import all_not_null, any_null
from starmart.functions.text import strip
from starmart.incremental.base import (
    DEFAULT_PERIOD,
    IncrementalTable,
    collect_partitions_where,
    read_candidate_rows,
    upsert,
)
from starmart.operators.cleaning import (
    CHECKOUT_KEY,
    group_by_checkout,
    group_duplicates,
)
from starmart.operators.frames import union_by_name
from starmart.operators.skew import Groups
from starmart.operators.staging import (
    fact_order_lines,
    facts_from_raw,
    get_line_seq_order,
    with_line_seq,
    with_staged_columns,
)
from starmart.parallel import run_in_parallel
from starmart.schemas import FACT_COLUMNS, LINE_COLUMNS, NATURAL_KEY
from starmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_workspace,
)
from starmart.sources.tables import (
    BatchId,
    Table,
    WriteResult,
    get_batch_number,
    partition_by_period,
)

logger = logging.getLogger(__name__)

_KEY = ("order_line_id",)


@dataclass(frozen=True)
class UpsertReport:
    """Counts of the distinct surrogate keys that a batch inserted and replaced."""

    n_inserted: int
    n_replaced: int


class UpsertedFacts(IncrementalTable):
    """A fact table upserted by surrogate key. Keys are generated per batch, so a corrected line replaces the original.

    The key includes the line's timestamp, so matching rows are always in the same partition. Rows with a null key
    cannot be upserted and are appended to ``unkeyed``.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = DEFAULT_PERIOD):
        self.spark = spark
        self.table = Table(
            spark, f"{path}/facts", partition_by_period("date_day", period)
        )
        self.unkeyed = Table(spark, f"{path}/unkeyed")
        self.side_tables = [self.unkeyed]

    def apply(self, batch_no: BatchId, raw_df: DataFrame) -> WriteResult:
        keyed_df = raw_df.filter(all_not_null(*NATURAL_KEY))
        unkeyed_df = raw_df.filter(any_null(*NATURAL_KEY))
        write_result, _ = run_in_parallel(
            self.spark,
            lambda: self.table.applied(batch_no) or self._upsert(batch_no, keyed_df),
            lambda: self.unkeyed.applied(batch_no)
            or self.unkeyed.add(_build_batch_facts(batch_no, unkeyed_df), batch_no),
        )
        return write_result

    def report(self, batch_no: BatchId) -> UpsertReport:
        """Return the inserted and replaced key counts for an applied batch."""
        write_result = self.table.applied(batch_no)
        if write_result.figures:
            return UpsertReport(**write_result.figures)
        return UpsertReport(
            self.table.rows_of(write_result).select(*_KEY).distinct().count(), 0
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, batch_no: BatchId, raw_df: DataFrame) -> WriteResult:
        if not self.table.exists():
            return self.table.add(
                _build_batch_facts(batch_no, raw_df, by_time=True),
                batch_no,
                clustered=True,
            )
        with new_workspace(self.spark) as workspace:
            facts = materialize(_build_batch_facts(batch_no, raw_df), workspace)
            tagged_dfs = [facts.withColumn("sent", F.lit(True))]
            if (
                existing_df := read_candidate_rows(self.table, facts, _KEY)
            ) is not None:
                tagged_dfs.append(existing_df.withColumn("sent", F.lit(False)))
            keys = union_by_name(tagged_dfs).groupBy(*_KEY, "date_day")
            keys = keys.agg(
                F.bool_or("sent").alias("is_sent"), F.bool_and("sent").alias("is_new")
            ).filter("is_sent")
            key_exists = ~F.col("is_new")
            metrics_df = keys.agg(
                F.count_if("is_new"),
                F.count_if(key_exists),
                collect_partitions_where(self.table, key_exists),
            )
            n_inserted, n_replaced, partitions_to_rewrite = metrics_df.first()
            logger.info(
                "batch %s: %d keys inserted, %d replaced",
                batch_no,
                n_inserted,
                n_replaced,
            )
            return upsert(
                self.table,
                batch_no,
                facts,
                _KEY,
                partitions_to_rewrite,
                asdict(UpsertReport(n_inserted, n_replaced)),
            )


def _build_batch_facts(
    batch_no: BatchId, raw_df: DataFrame, by_time: bool = False
) -> DataFrame:
    return facts_from_raw(raw_df, by_time).withColumn(
        "batch_no", F.lit(get_batch_number(batch_no) or 0)
    )


class AccumulatedFacts(IncrementalTable):
    """A fact table that matches a full rebuild from all rows received so far, regardless of arrival order.

    Each fact is stored with the remaining raw columns of its line, for deduplication and for recomputing ``line_seq``.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = DEFAULT_PERIOD):
        self.table = Table(
            spark, f"{path}/facts", partition_by_period("invoice_date", period)
        )

    def apply(self, batch_no: BatchId, raw_df: DataFrame) -> WriteResult:
        """Append facts for new lines. A partition is rewritten only if a new line changes an existing row's key."""
        if previous_write := self.table.applied(batch_no):
            return previous_write
        incoming_df = raw_df.select(
            *LINE_COLUMNS,
            F.lit(False).alias("is_held"),
            F.lit(None).cast("string").alias("held_key"),
        )
        existing_df = read_candidate_rows(self.table, incoming_df, CHECKOUT_KEY)
        if existing_df is None:
            return self.table.add(
                self._facts(incoming_df, by_time=True).drop("is_held", "held_key"),
                batch_no,
                clustered=True,
            )

        existing_df = existing_df.withColumn(
            "customer_id", F.col("customer_id").try_cast("bigint")
        )
        facts = self._facts(
            incoming_df.union(
                existing_df.select(*LINE_COLUMNS, F.lit(True), "order_line_id")
            )
        )
        with new_workspace(self.table.spark) as workspace:
            changes_df, metrics = materialize_with_metrics(
                facts.filter("NOT is_held OR order_line_id <> held_key"),
                workspace,
                rewritten=collect_partitions_where(self.table, F.col("is_held")),
            )
            return upsert(
                self.table,
                batch_no,
                changes_df.drop("is_held", "held_key"),
                LINE_COLUMNS,
                metrics["rewritten"],
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*FACT_COLUMNS)

    @staticmethod
    def _facts(df: DataFrame, by_time: bool = False) -> DataFrame:
        """Build facts from incoming and existing rows, assigning ``line_seq`` across both.

        ``is_held`` flags existing rows and ``held_key`` contains their previous surrogate key.
        """

        def deduplicate_and_number(
            group_df: DataFrame, checkout_stats: Groups
        ) -> DataFrame:
            lines = group_duplicates(group_df).agg(
                F.bool_or("is_held").alias("is_held"),
                F.max("held_key").alias("held_key"),
            )
            return with_line_seq(
                lines, checkout_stats, get_line_seq_order(strip("description"))
            )

        staged_df = with_staged_columns(
            group_by_checkout(df).apply(df, deduplicate_and_number, by_time)
        )
        return fact_order_lines(
            staged_df, "description", "country", "is_held", "held_key"
        )
