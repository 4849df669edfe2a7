"""Read file deliveries from the source system, which may be late, duplicated, misnamed or have the wrong schema."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.csv import first_header_mismatch, split_header, is_valid_header
from starmart.functions.dates import file_day
from starmart.operators.frames import prefilter_by_keys
from starmart.operators.parsing import parse_lines
from starmart.operators.skew import Groups, running_count
from starmart.schemas import CSV_HEADER, LINE_COLUMNS
from starmart.sources.day_files import (
    TEXT_OPTIONS,
    day_file_name,
    with_line_no,
    with_source_metadata,
    with_row_id,
)
from starmart.sources.inputs import read_input
from starmart.sources.scratch import materialize, materialize_with_metrics

_LINES_PER_RANGE = 2048


@dataclass(frozen=True)
class Deliveries:
    """Delivered files: ``files`` has one row per delivery with its header, and ``lines`` has one per data line."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Deliveries:
        """Load deliveries from the input tables in ``data_dir``."""
        return cls(
            read_input(spark, data_dir, "day_files"),
            read_input(spark, data_dir, "day_file_lines"),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, days: Iterable[date] | None = None
    ) -> Deliveries:
        """Load deliveries from the CSV files in a drop folder, optionally filtered by day.

        A file counts as a new delivery whenever its modification time or size changes. Empty files are ignored.
        """
        pattern = (
            "*.csv" if days is None else f"{{{','.join(map(day_file_name, days))}}}"
        )
        text_df = spark.read.text(folder, **TEXT_OPTIONS | {"pathGlobFilter": pattern})
        path, modified_at, size = (
            F.col(f"_metadata.file_{name}")
            for name in ("path", "modification_time", "size")
        )
        file_id = F.xxhash64(path, modified_at, size)
        delivered_at = modified_at.cast("timestamp_ntz")
        raw_df = with_row_id(
            with_source_metadata(
                text_df, file_id.alias("file_id"), delivered_at.alias("delivered_at")
            )
        )
        raw_df = materialize(raw_df)
        lines_df = with_line_no(raw_df, raw_df)
        headers_df = lines_df.filter(
            (F.col("split_start") == 0) & (F.col("line_no") == 1)
        )
        return cls(
            headers_df.selectExpr(
                "file_id",
                "source_file AS file_name",
                "delivered_at",
                "line_text AS header_line",
            ),
            lines_df.filter(F.col("line_no") > 1).selectExpr(
                "line_no AS line_id", "file_id", "line_text"
            ),
        )

    def before(self, cutoff: datetime) -> Deliveries:
        """Return the deliveries received before ``cutoff``."""
        is_before_cutoff = F.col("delivered_at") < F.lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        return Deliveries(self.files.filter(is_before_cutoff), self.lines)

    def with_valid_header(self) -> Deliveries:
        """Return the deliveries with the expected header, regardless of file name."""
        return Deliveries(self.files.filter(is_valid_header("header_line")), self.lines)

    def offers(self, latest: bool = False) -> DataFrame:
        """Return one row per day file with its first or ``latest`` valid ``delivery``, if any, and ``n_rejected``."""
        is_valid = is_valid_header("header_line")
        delivery = F.when(is_valid, F.struct("delivered_at", "file_id", "header_line"))
        return (
            self.files.withColumn("file_day", file_day("file_name"))
            .filter(F.col("file_day").isNotNull())
            .groupBy("file_day", "file_name")
            .agg(
                (F.max if latest else F.min)(delivery).alias("delivery"),
                F.count_if(~is_valid).alias("n_rejected"),
            )
        )

    def first_valid(self) -> Deliveries:
        """Return the first valid delivery of each day file, as held by a landing folder that is never overwritten."""
        return Deliveries(
            self.offers()
            .filter("delivery IS NOT NULL")
            .select("file_name", "delivery.*"),
            self.lines,
        )

    def lines_with(self, *file_columns: Column | str) -> DataFrame:
        """Return the lines of these deliveries, joined with the given file-level columns."""
        files_df = self.files.select("file_id", *file_columns)
        return Groups.measure(self.lines, ["file_id"]).lookup(
            self.lines, files_df, "inner"
        )


def check_headers(files_df: DataFrame) -> DataFrame:
    """Validate each delivery's header, returning its ``cells`` and the first mismatch with the expected header."""
    cells = split_header("header_line")
    return files_df.select(
        "file_id",
        "file_name",
        file_day("file_name").alias("file_day"),
        F.size(cells).alias("n_cells"),
        is_valid_header("header_line").alias("is_valid"),
        first_header_mismatch(cells).alias("first_mismatch"),
        cells.alias("cells"),
    )


@dataclass(frozen=True)
class ParsedLines:
    """Delivery lines, parsed once and materialized. Only malformed lines retain their ``line_text``.

    Right-shifting ``line_id`` by ``range_bits`` buckets the lines into ranges of a few thousand.
    """

    lines: DataFrame
    n_malformed: int
    range_bits: int

    @classmethod
    def of(cls, deliveries: Deliveries, *typed_columns: str) -> ParsedLines:
        """Parse the deliveries' lines. Collects one ID per file to filter out other deliveries at the scan."""
        file_filter = F.col("file_id").isin(
            [file.file_id for file in deliveries.files.select("file_id").collect()]
        )
        malformed_text = F.when(F.isnotnull("reason"), F.col("line_text")).alias(
            "line_text"
        )
        parsed_df = parse_lines(deliveries.lines.filter(file_filter))
        lines_df, metrics = materialize_with_metrics(
            parsed_df.select(
                "line_id",
                "file_id",
                "is_well_formed",
                "reason",
                malformed_text,
                *typed_columns,
            ),
            n=F.count("*"),
            n_malformed=F.count("reason"),
            first=F.min("line_id"),
            last=F.max("line_id"),
        )
        ids_per_range = (
            metrics["n"]
            and (metrics["last"] - metrics["first"]) * _LINES_PER_RANGE // metrics["n"]
        )
        return cls(
            lines_df, metrics["n_malformed"], min(63, ids_per_range.bit_length())
        )

    def malformed(self, files_df: DataFrame) -> DataFrame:
        """Return the malformed lines with their file, reason and ``line_no``, where the header is line 1.

        Only ranges containing a malformed line are shuffled and sorted. The other ranges only need a row count.
        """
        keys = ["file_id", "range"]
        lines_df = self.lines.select("line_id", "file_id", "reason", "line_text")
        lines_df = lines_df.withColumn(
            "range", F.shiftright("line_id", self.range_bits)
        )
        ranges_df = lines_df.groupBy(*keys).agg(
            F.count("*").alias("n"), F.count("reason").alias("n_malformed")
        )
        n_before = F.sum("n").over(
            Window.partitionBy("file_id").orderBy("range")
        ) - F.col("n")
        error_ranges_df = ranges_df.withColumn("n_before", n_before).filter(
            "n_malformed > 0"
        )
        error_ranges_df = materialize(
            error_ranges_df.join(files_df, "file_id").select(
                *keys, "n_before", "file_name"
            )
        )

        candidates_df = prefilter_by_keys(
            lines_df, error_ranges_df, keys, self.n_malformed
        )
        group_stats = Groups.measure(candidates_df, keys)
        numbered_df = group_stats.scan(
            candidates_df, ["line_id"], nth=running_count()
        ).filter(F.isnotnull("reason"))
        line_no = (F.col("n_before") + F.col("nth") + 1).alias("line_no")
        joined_df = group_stats.lookup(numbered_df, error_ranges_df, "inner")
        return joined_df.select(
            "line_id", "file_id", "file_name", line_no, "reason", "line_text"
        )


def union_by_header(deliveries: Deliveries) -> DataFrame:
    """Union the typed rows of all day files, matching columns by header name rather than position.

    Missing columns are null and unknown columns are dropped. A header must include ``Quantity`` and have no duplicate
    names. Each line carries its file's column mapping, so any number of schemas can be read in a single pass.
    """
    cells = split_header("header_line")
    usable_files_df = deliveries.files.filter(
        file_day("file_name").isNotNull()
        & F.array_contains(cells, "Quantity")
        & (F.size(F.array_distinct(cells)) == F.size(cells))
    )
    indexes = F.transform(
        F.lit(list(CSV_HEADER)), lambda name: F.array_position(cells, name) - 1
    )
    lines_df = Deliveries(usable_files_df, deliveries.lines).lines_with(
        F.col("file_name").alias("source_file"),
        F.size(cells).alias("n_fields"),
        indexes.cast("array<int>").alias("indexes"),
    )
    parsed_df = parse_lines(lines_df, F.col("indexes"), F.col("n_fields"))
    return parsed_df.filter("is_well_formed").select(
        *LINE_COLUMNS, "file_id", "source_file"
    )
