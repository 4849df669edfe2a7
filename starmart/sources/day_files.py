"""Read a folder of daily CSV files into typed rows with lineage."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.errors import InvalidHeader, NoInputFiles
from starmart.functions.csv import is_valid_header
from starmart.operators.parsing import parse_lines
from starmart.schemas import CSV_HEADER, LINE_COLUMNS
from starmart.sources.files import Folder
from starmart.sources.scratch import materialize

logger = logging.getLogger(__name__)

TEXT_OPTIONS = {"pathGlobFilter": "*.csv", "lineSep": "\n"}


def day_file_name(day: date) -> str:
    return f"{day.isoformat()}.csv"


def resolve_requested_days(
    start: date | None = None, end: date | None = None, days: Iterable[date] = ()
) -> list[date]:
    """Return the sorted, distinct dates from an inclusive range, an explicit list, or both."""
    if (start is None) != (end is None):
        raise ValueError("a range needs both its first and its last day")
    offsets = range((end - start).days + 1) if start else ()
    return sorted({*days, *(start + timedelta(offset) for offset in offsets)})


def list_csv_files(
    spark: SparkSession, folder: str, days: Iterable[date] | None = None
) -> list[str]:
    """List the folder's CSV file names, optionally filtered by day. Raises ``NoInputFiles`` if none match."""
    names = [name for name in Folder(spark, folder).names() if name.endswith(".csv")]
    if days is not None:
        names = sorted({day_file_name(day) for day in days}.intersection(names))
    if not names:
        raise NoInputFiles(f"no CSV file to load in {folder}")
    return names


def with_source_metadata(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each row of a text source as ``line_text``, with its ``source_file`` and input split offset."""
    encoded_name = F.col("_metadata.file_name")
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return text_df.select(
        F.when(encoded_name.contains("%"), decoded_name)
        .otherwise(encoded_name)
        .alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
        *extra_columns,
    )


def with_row_id(lines_df: DataFrame) -> DataFrame:
    """Add a ``row_id`` that increments within each input split. It is only stable once the rows are materialized."""
    return lines_df.withColumn("row_id", F.monotonically_increasing_id())


def with_line_no(subset_df: DataFrame, materialized_df: DataFrame) -> DataFrame:
    """Add the 1-based line number within each file to a subset of the materialized lines.

    Only one row per split is shuffled, so numbering one large file costs no more than numbering many small ones.
    """
    splits_df = materialized_df.groupBy("source_file", "split_start").agg(
        F.count("*").alias("n"), F.max("row_id").alias("last")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        "source_file", "split_start", (cumulative_count - F.col("last")).alias("shift")
    )
    joined_df = subset_df.join(offsets_df, ["source_file", "split_start"])
    return joined_df.withColumn("line_no", F.col("row_id") + F.col("shift")).drop(
        "shift"
    )


@dataclass(frozen=True)
class ScanResult:
    """The result of parsing files: typed ``rows``, ``malformed`` lines and summary counts.

    A file in ``invalid_headers`` produces no rows and a single malformed line with the reason ``header``.
    """

    rows: DataFrame
    malformed: DataFrame
    n_files: int
    n_source_files: int
    n_malformed: int
    invalid_headers: list[str]


def parse_files(lines_df: DataFrame) -> ScanResult:
    """Parse complete files from ``with_source_metadata``, materializing the result so the source is read only once."""
    line_text = F.col("line_text")
    has_error = F.col("reason").isNotNull()
    parsed_df = parse_lines(with_row_id(lines_df))
    materialized_df = materialize(
        parsed_df.withColumn("line_text", F.when(has_error, line_text))
    )

    first_split_row_id = F.when(F.col("split_start") == 0, F.col("row_id"))
    header_row_id = F.when(has_error & is_valid_header(line_text), first_split_row_id)
    file_stats_df = materialized_df.groupBy("source_file").agg(
        F.min(first_split_row_id).eqNullSafe(F.min(header_row_id)).alias("has_header"),
        F.count_if("is_well_formed").alias("n_rows"),
        F.count("reason").alias("n_faults"),
    )
    # Safe to collect: one row per file is no larger than the file listing Spark already holds on the driver.
    file_stats = file_stats_df.collect()
    valid_files = [file for file in file_stats if file.has_header]
    invalid_file_names = sorted(
        file.source_file for file in file_stats if not file.has_header
    )

    in_invalid_file = F.col("source_file").isin(invalid_file_names)
    malformed_df = (
        with_line_no(
            materialized_df.filter(
                has_error | (in_invalid_file & first_split_row_id.isNotNull())
            ),
            materialized_df,
        )
        .filter((F.col("line_no") == 1) == in_invalid_file)
        .withColumn(
            "reason", F.when(in_invalid_file, "header").otherwise(F.col("reason"))
        )
    )
    return ScanResult(
        rows=materialized_df.filter(F.col("is_well_formed") & ~in_invalid_file).select(
            *LINE_COLUMNS, "source_file"
        ),
        malformed=malformed_df.select("source_file", "line_no", "reason", "line_text"),
        n_files=len(file_stats),
        n_source_files=sum(file.n_rows > 0 for file in valid_files),
        # The header is expected to fail parsing, so exclude it from each file's error count.
        n_malformed=sum(file.n_faults - 1 for file in valid_files)
        + len(invalid_file_names),
        invalid_headers=invalid_file_names,
    )


def scan_folder(
    spark: SparkSession, folder: str, days: Iterable[date] | None = None
) -> ScanResult:
    """Read the folder's CSV files, optionally filtered by day. Raises if none match or a header is invalid."""
    return scan_files(spark, folder, list_csv_files(spark, folder, days))


def scan_files(spark: SparkSession, folder: str, names: Sequence[str]) -> ScanResult:
    """Read only the named files in a folder. Raises ``InvalidHeader`` if any header is invalid."""
    pattern = ",".join(re.sub(r"([\\*?\[\]{},])", r"\\\1", name) for name in names)
    scan = parse_files(
        with_source_metadata(
            spark.read.text(
                folder, **TEXT_OPTIONS | {"pathGlobFilter": f"{{{pattern}}}"}
            )
        )
    )
    if scan.invalid_headers:
        raise InvalidHeader(
            f"expected the header {','.join(CSV_HEADER)} in {', '.join(scan.invalid_headers)}"
        )
    logger.log(
        logging.WARNING if scan.n_malformed else logging.INFO,
        "read %d files from %s; %d lines are malformed",
        scan.n_files,
        folder,
        scan.n_malformed,
    )
    return scan
