"""Streaming per-file not-null checks that detect a broken export while it is still arriving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.incremental.base import IncrementalTable
from starmart.schemas import REQUIRED_COLUMNS
from starmart.sources.scratch import materialize, new_workspace
from starmart.sources.tables import BatchId, Table, WriteResult


def null_counts_by_file(raw: DataFrame) -> DataFrame:
    """Return each file's row count, null counts and pass/fail status. Streaming state is one small row per file."""
    null_counts = (
        F.count_if(F.isnull(name)).alias(f"n_null_{name}")
        for name in (*REQUIRED_COLUMNS, "customer_id")
    )
    counts_df = raw.groupBy("source_file").agg(
        F.count("*").alias("n_rows"), *null_counts
    )
    max_null_count = F.greatest(*(f"n_null_{name}" for name in REQUIRED_COLUMNS))
    return counts_df.withColumn(
        "status", F.when(max_null_count > 0, "fail").otherwise("pass")
    )


class FileCounts(IncrementalTable):
    """The latest counts per file, upserted from the updates of a streaming aggregation."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/counts")

    def apply(self, batch_id: BatchId, updates_df: DataFrame) -> WriteResult:
        with new_workspace(self.table.spark) as workspace:
            # Spark commits aggregation state as the batch is read, so read it exactly once, even on a replay.
            counts_df = materialize(updates_df, workspace)
            if self.table.exists():
                counts_df = counts_df.unionByName(
                    self.table.read().join(counts_df, "source_file", "left_anti")
                )
            return self.table.add(
                counts_df, batch_id, superseding=self.table.partitions()
            )

    def read(self) -> DataFrame:
        return self.table.read()
