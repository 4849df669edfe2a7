"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned rows of all day files loaded so far."""
    return read_input(spark, data_dir, "invoice_lines")


def get_stream_options(max_files_per_batch: int) -> dict[str, Any]:
    """Return the options shared by all file streams. Large backlogs are processed in bounded micro-batches."""
    # By default Spark skips files over a week older than the newest, which would drop backfills and restored exports.
    return {"maxFilesPerTrigger": max_files_per_batch, "maxFileAge": "36500d"}


def stream_input(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream, ingesting every new file regardless of its age."""
    # A file stream requires a folder or a glob pattern. As a glob, the name matches either a single file or a folder.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**get_stream_options(max_files_per_batch))
        .parquet(pattern)
    )


def iter_batches(incoming_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the batch number and raw lines of each batch, in arrival order."""
    for batch_no in sorted(
        row.batch_no for row in incoming_df.select("batch_no").distinct().collect()
    ):
        yield batch_no, incoming_df.where(F.col("batch_no") == batch_no).drop(
            "batch_no"
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).where(F.lit(False)).select(*null_columns)


def create_report_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame for a small job report, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
