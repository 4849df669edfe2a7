"""Incremental ingestion of daily CSV files from a source directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental.base import IncrementalTable
from starmart.parallel import run_in_parallel
from starmart.sources.day_files import TEXT_OPTIONS, parse_files, with_source_metadata
from starmart.sources.inputs import get_stream_options
from starmart.sources.scratch import scratch_scope
from starmart.sources.tables import BatchId, Table
from starmart.streaming.runner import run_available_now

logger = logging.getLogger(__name__)


class IngestedRows(IncrementalTable):
    """Parsed rows from all ingested files, with malformed lines quarantined in a separate table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = Table(spark, f"{path}/rows")
        self.malformed = Table(spark, f"{path}/malformed_lines")
        self.side_tables = [self.malformed]

    def apply(self, batch_id: BatchId, lines_df: DataFrame) -> None:
        """Append a batch of complete files. Files with invalid headers are quarantined to avoid blocking the stream."""
        if self.table.applied(batch_id) and self.malformed.applied(batch_id):
            return
        with scratch_scope(self.spark):
            scan = parse_files(lines_df)
            run_in_parallel(
                self.spark,
                lambda: self.table.add(scan.rows, batch_id),
                lambda: self.malformed.add(scan.malformed, batch_id),
            )
        if scan.invalid_headers:
            logger.warning("set aside for their header: %s", scan.invalid_headers)
        logger.info(
            "batch %s: %d files, %d malformed lines",
            batch_id,
            scan.n_files,
            scan.n_malformed,
        )

    def read(self) -> DataFrame:
        return self.table.read()


def stream_day_files(
    spark: SparkSession, source_dir: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Return a streaming DataFrame of raw lines from the CSV files arriving in ``source_dir``."""
    options = TEXT_OPTIONS | get_stream_options(max_files_per_batch)
    return with_source_metadata(
        spark.readStream.format("text").options(**options).load(source_dir)
    )


def ingest_new_files(
    spark: SparkSession, source_dir: str, target_path: str
) -> DataFrame:
    """Ingest files added since the last call and return all rows ingested so far."""
    return run_available_now(
        stream_day_files(spark, source_dir),
        IngestedRows(spark, target_path),
        target_path,
    )
