"""Load landed files or raw rows into the staging table and report duplicate and malformed rows."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.errors import MalformedInput
from starmart.functions.aggregates import total
from starmart.incremental.staging import MergeReport, StagingLines
from starmart.parallel import run_in_parallel
from starmart.schemas import LINE_COLUMNS
from starmart.sources.day_files import list_csv_files, scan_files
from starmart.sources.deliveries import Deliveries, ParsedLines
from starmart.sources.scratch import get_current_workspace, materialize, scratch_scope
from starmart.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a load. The last three fields are set only for file-based loads."""

    n_rows_raw: int
    n_rows_loaded: int
    n_guest_lines: int
    n_files: int | None = None
    n_source_files: int | None = None
    n_malformed: int | None = None

    @property
    def n_duplicates_removed(self) -> int:
        return self.n_rows_raw - self.n_rows_loaded

    @property
    def guest_share(self) -> float:
        return self.n_guest_lines / self.n_rows_loaded if self.n_rows_loaded else 0.0

    def figures(self) -> dict[str, float | None]:
        """Return all metrics by name, including derived metrics."""
        return {
            **asdict(self),
            "n_duplicates_removed": self.n_duplicates_removed,
            "guest_share": self.guest_share,
        }


def store_lines(lines_df: DataFrame, table: Table) -> LoadReport:
    """Overwrite the table with cleaned lines without repartitioning, collecting metrics in the same pass."""
    observation = Observation()
    observed_df = lines_df.observe(
        observation,
        total("n_copies").alias("raw"),
        F.count_if(F.isnull("customer_id")).alias("guests"),
    )
    write_result = table.replace(observed_df.drop("n_copies"), clustered=True)
    return _log_load_report(
        MergeReport(
            write_result.n_rows,
            observation.get["raw"] - write_result.n_rows,
            observation.get["guests"],
        )
    )


def load_rows(raw_df: DataFrame, staging: StagingLines) -> LoadReport:
    """Overwrite the staging table from raw rows."""
    return _log_load_report(staging.replace(raw_df))


def load_folder(
    folder: str,
    staging: StagingLines,
    quarantine: Table,
    strict: bool = False,
    incremental: bool = False,
) -> LoadReport:
    """Overwrite the staging table from a folder's CSV files, and the quarantine table with their malformed lines.

    An ``incremental`` load skips file names that are already loaded, appends to both tables, and reports only the new
    data. With ``strict``, any malformed line fails the load and leaves the staging table unchanged.
    """
    spark = quarantine.spark
    loaded_files = staging.files() if incremental else set()
    file_names = [
        name for name in list_csv_files(spark, folder) if name not in loaded_files
    ]
    if not file_names:
        return LoadReport(0, 0, 0, 0, 0, 0)

    with scratch_scope(spark):
        scan = scan_files(spark, folder, file_names)

        def quarantine_malformed() -> None:
            if incremental and quarantine.exists():
                _quarantine_files(quarantine, scan.malformed, file_names)
            else:
                quarantine.replace(scan.malformed, notes={"files": file_names})

        if strict and scan.n_malformed:
            quarantine_malformed()
            first = scan.malformed.orderBy("source_file", "line_no").first()
            raise MalformedInput(
                f"{scan.n_malformed} malformed lines, the first in {first.source_file}, line {first.line_no} "
                f"({first.reason}); all are in {quarantine.folder.path}"
            )
        if incremental:
            # Write the staging table last, because its commit marks the files as loaded.
            quarantine_malformed()
            merge_report = staging.add_files(scan.rows, file_names)
        else:
            merge_report, _ = run_in_parallel(
                spark,
                lambda: staging.replace(scan.rows, file_names),
                quarantine_malformed,
            )
    report = _log_load_report(merge_report)
    logger.info("the loaded rows come from %d files", scan.n_source_files)
    return replace(
        report,
        n_files=scan.n_files,
        n_source_files=scan.n_source_files,
        n_malformed=scan.n_malformed,
    )


def remove_from_quarantine(quarantine: Table, file_names: Collection[str]) -> None:
    """Delete the given files' lines from the quarantine table."""
    tracked_files = set(quarantine.notes().get("files", ()))
    if tracked_files.intersection(file_names):
        remaining_df = quarantine.read().filter(
            ~F.col("source_file").isin(list(file_names))
        )
        quarantine.replace(
            remaining_df, notes={"files": sorted(tracked_files.difference(file_names))}
        )


def load_valid_files(
    deliveries: Deliveries, target: Table, failures: Table
) -> DataFrame:
    """Load each file all-or-nothing and return one status row per file. Each line is parsed once.

    Typed rows from files with no malformed lines are written to ``target``. The file and line number of each
    malformed line are written to ``failures``.
    """
    result_workspace = get_current_workspace(target.spark)
    with scratch_scope(target.spark):
        parsed = ParsedLines.of(deliveries, *LINE_COLUMNS)
        if failures.replace(parsed.malformed(deliveries.files)).n_rows:
            logger.warning(
                "some files were refused; %s names each file and line",
                failures.folder.path,
            )
        file_errors = failures.read().groupBy("file_id")
        file_errors = file_errors.agg(
            F.count("*").alias("n_malformed"),
            F.min("line_no").alias("first_bad_line_no"),
        )

        typed_df = parsed.lines.filter("is_well_formed")
        valid_deliveries = Deliveries(
            deliveries.files.join(file_errors, "file_id", "left_anti"), typed_df
        )
        valid_df = valid_deliveries.lines_with(F.col("file_name").alias("source_file"))
        target.replace(valid_df.select(*LINE_COLUMNS, "source_file", "file_id"))

        status_df = deliveries.files.join(file_errors, "file_id", "left")
        for count_col, df in {"n_typed": typed_df, "n_stored": target.read()}.items():
            status_df = status_df.join(
                df.groupBy("file_id").agg(F.count("*").alias(count_col)),
                "file_id",
                "left",
            )
        status_df = status_df.fillna(0, ["n_typed", "n_malformed", "n_stored"]).select(
            "file_name",
            (F.col("n_typed") + F.col("n_malformed")).alias("n_lines"),
            "n_malformed",
            "first_bad_line_no",
            (F.col("n_malformed") == 0).alias("accepted"),
            "n_stored",
        )
        return materialize(status_df, result_workspace)


def _quarantine_files(
    quarantine: Table, malformed_df: DataFrame, file_names: Collection[str]
) -> None:
    """Quarantine the given files' malformed lines, replacing any left by an interrupted or rejected load."""
    remove_from_quarantine(quarantine, file_names)
    quarantine.revise(
        malformed_df,
        notes={"files": sorted({*quarantine.notes().get("files", ()), *file_names})},
    )


def _log_load_report(merge_report: MergeReport) -> LoadReport:
    report = LoadReport(
        merge_report.n_added + merge_report.n_skipped,
        merge_report.n_added,
        merge_report.n_guest_lines,
    )
    logger.log(
        logging.WARNING if report.n_duplicates_removed else logging.INFO,
        "loaded %d of %d rows; %d duplicates removed; %d lines (%.1f%%) have no customer",
        report.n_rows_loaded,
        report.n_rows_raw,
        report.n_duplicates_removed,
        report.n_guest_lines,
        100 * report.guest_share,
    )
    return report
