"""Incremental tables for raw rows and cleaned invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.incremental.base import DEFAULT_PERIOD, IncrementalTable, LineLedger
from starmart.operators.cleaning import CLEAN_COLUMNS, normalize_lines
from starmart.schemas import LINE_COLUMNS
from starmart.sources.tables import (
    BatchId,
    Table,
    WriteResult,
    get_batch_number,
    partition_by_value,
)


class RawFiles(IncrementalTable):
    """Raw rows partitioned by source file. A redelivered file replaces its previous version."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by_value("source_file"))

    def apply(self, batch_no: BatchId, raw_df: DataFrame) -> WriteResult:
        """Overwrite the partitions for the batch's files, without reading or rewriting existing rows."""
        batch_df = raw_df.withColumn("batch_no", F.lit(get_batch_number(batch_no) or 0))
        return self.table.add(
            batch_df, batch_no, superseding=self.table.partitions_touched_by(batch_df)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CleanLines(IncrementalTable):
    """An append-only table of cleaned lines. Each line keeps the ``source_file`` it first arrived in.

    Deduplication compares raw values, so descriptions are stored unmodified and trimmed on read.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = DEFAULT_PERIOD):
        self.lines = LineLedger(spark, f"{path}/lines", period)
        self.table = self.lines.table

    def apply(self, batch_no: BatchId, raw_df: DataFrame) -> WriteResult:
        return self.lines.admit(batch_no, raw_df.select(*LINE_COLUMNS, "source_file"))

    def read(self) -> DataFrame:
        return normalize_lines(self.table.read()).select(*CLEAN_COLUMNS)
