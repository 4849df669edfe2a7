"""Ingestion queries that validate, land and parse delivered CSV files into typed rows."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.star import STAGING
from starmart.plans.extract import land_days, land_range, landing_results_to_df
from starmart.plans.load import load_valid_files
from starmart.plans.runs import LANDING_FOLDER
from starmart.plans.warehouse import Warehouse
from starmart.queries.definitions import (
    LINE_COLUMN_LIST,
    FILE_CTES,
    date_range_sql,
    build_star_ctes,
)
from starmart.schemas import CSV_HEADER
from starmart.sources.day_files import scan_folder
from starmart.sources.deliveries import (
    Deliveries,
    ParsedLines,
    check_headers,
    union_by_header,
)
from starmart.sources.inputs import read_input
from starmart.sources.scratch import new_target_path, scratch_scope
from starmart.sources.tables import Table

logger = logging.getLogger(__name__)

LISTED_DAYS = tuple(
    date(2021, *month_day)
    for month_day in [
        (2, 22),
        (3, 2),
        (3, 4),
        (3, 5),
        (3, 7),
        (3, 12),
        (3, 25),
        (4, 15),
    ]
)


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's header and log rejected files with the header cells found."""
    checked_df = check_headers(read_input(spark, data_dir, "day_files"))
    for file in checked_df.filter(~F.col("is_valid")).toLocalIterator():
        logger.warning(
            "rejected %s: found the header %s, expected %s",
            file.file_name,
            file.cells,
            list(CSV_HEADER),
        )
    return checked_df.drop("cells")


FILE_HEADERS_SQL = f"""
WITH {FILE_CTES}
SELECT file_id, file_name, file_day, len(cells)::INT AS n_cells, is_valid,
       list_min([i FOR i IN range(1, 10) IF cells[i] IS DISTINCT FROM {list(CSV_HEADER)}[i]])::INT AS first_mismatch
FROM deliveries"""


def extract_day_range(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: date = date(2021, 2, 15),
    last: date = date(2021, 4, 25),
) -> DataFrame:
    """Land the daily files in a date range and report each day as landed, rejected or missing.

    Each day's first delivery with a valid header is landed unchanged. Landed days include its file ID and size.
    """
    results = land_range(
        Deliveries.from_tables(spark, data_dir),
        first,
        last,
        target or new_target_path(spark, LANDING_FOLDER),
    )
    return landing_results_to_df(spark, results).select(
        "file_day", "status", "file_id", "n_lines", "n_bytes"
    )


LANDED_RANGE_SQL = f"""
WITH {FILE_CTES}
SELECT file_day,
       CASE WHEN file_id IS NOT NULL THEN 'landed'
            WHEN file_day IN (SELECT file_day FROM deliveries) THEN 'rejected' ELSE 'missing' END AS status,
       file_id, n_lines, n_bytes
FROM (SELECT {date_range_sql("DATE '2021-02-15'", "DATE '2021-04-25'")} AS file_day)
LEFT JOIN held USING (file_day) LEFT JOIN sizes USING (file_id)"""


def extract_listed_days(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    days: Sequence[date] = LISTED_DAYS,
    previous_run_at: datetime = datetime(2021, 3, 8),
) -> DataFrame:
    """Land the given days in a folder populated by a previous run, without overwriting existing files."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    landing_dir = target or new_target_path(spark, LANDING_FOLDER)
    land_days(deliveries.before(previous_run_at), None, landing_dir)
    return landing_results_to_df(
        spark, land_days(deliveries, days, landing_dir)
    ).select("file_day", "status", "file_id", "n_lines")


LANDED_LIST_SQL = f"""
WITH {FILE_CTES}
SELECT file_day,
       CASE WHEN delivered_at < '2021-03-08' THEN 'kept' WHEN file_id IS NOT NULL THEN 'landed'
            WHEN file_day IN (SELECT file_day FROM deliveries) THEN 'rejected' ELSE 'missing' END AS status,
       file_id, n_lines
FROM (SELECT unnest({[str(day) for day in LISTED_DAYS]})::DATE AS file_day)
LEFT JOIN held USING (file_day) LEFT JOIN sizes USING (file_id)"""


def extract_with_overwrite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land all days, then rerun in overwrite mode to apply corrections. Return one row per final landed file.

    A delivery with an invalid header is counted in ``n_rejected`` and never overwrites a valid file.
    """
    deliveries = Deliveries.from_tables(spark, data_dir)
    landing_dir = target or new_target_path(spark, LANDING_FOLDER)
    land_days(deliveries, None, landing_dir)
    landed_df = landing_results_to_df(
        spark, land_days(deliveries, None, landing_dir, overwrite=True)
    ).filter("status <> 'rejected'")
    is_replaced = (F.col("status") == "replaced").alias("replaced")
    return landed_df.select(
        "file_name", "file_id", is_replaced, "n_rejected", "n_lines", "n_bytes"
    )


OVERWRITTEN_FILES_SQL = f"""
WITH {FILE_CTES}
SELECT file_name, file_id, file_id NOT IN (SELECT file_id FROM held) AS replaced,
       (SELECT count(*) FROM deliveries o WHERE o.file_name = d.file_name AND NOT o.is_valid) AS n_rejected,
       n_lines, n_bytes
FROM deliveries d JOIN sizes USING (file_id) WHERE is_valid AND file_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1"""


def scan_day_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land all days and read the folder back as typed rows with their source file names.

    Duplicates are preserved. Malformed lines are dropped and their count is logged.
    """
    landing_dir = target or new_target_path(spark, LANDING_FOLDER)
    land_days(Deliveries.from_tables(spark, data_dir), None, landing_dir)
    return scan_folder(spark, landing_dir).rows


SCANNED_ROWS_SQL = f"WITH {FILE_CTES} SELECT * FROM held_rows"


def load_staging_table(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Land all days and load them into the staging table as typed, deduplicated rows with lineage.

    Malformed lines go to the warehouse's quarantine table. With ``strict`` they fail the load, leaving the existing
    table unchanged.
    """
    warehouse = Warehouse(spark, target or new_target_path(spark, "warehouse"))
    land_days(
        Deliveries.from_tables(spark, data_dir), None, warehouse.folder / LANDING_FOLDER
    )
    warehouse.load_folder(warehouse.folder / LANDING_FOLDER, strict)
    return warehouse.read(STAGING)


LOADED_LINES_SQL = f"WITH {FILE_CTES}, {build_star_ctes('held_rows')} SELECT {LINE_COLUMN_LIST}, source_file, is_cancellation FROM lines"


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each malformed line to a quarantine table with its file, line number and rejection reason.

    The reason is ``fields`` if the line does not split into eight fields, otherwise the first column that fails to cast.
    """
    quarantine_table = Table(spark, target or new_target_path(spark, "quarantine"))
    deliveries = Deliveries.from_tables(spark, data_dir).with_valid_header()
    with scratch_scope(spark):
        quarantine_table.replace(ParsedLines.of(deliveries).malformed(deliveries.files))
    return quarantine_table.read()


MALFORMED_LINES_SQL = f"""
WITH {FILE_CTES}
SELECT line_id, file_id, file_name, line_no, reason, line_text FROM parsed WHERE is_valid AND reason IS NOT NULL"""


def strict_load_verdicts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each daily file all-or-nothing and report the first malformed line of each rejected file."""
    target = target or new_target_path(spark, "strict-load")
    deliveries = Deliveries.from_tables(spark, data_dir).first_valid()
    return load_valid_files(
        deliveries, Table(spark, f"{target}/rows"), Table(spark, f"{target}/failures")
    )


STRICT_VERDICTS_SQL = f"""
WITH {FILE_CTES}
SELECT held.file_name, count(line_id) AS n_lines, count(reason) AS n_malformed,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no, n_malformed = 0 AS accepted,
       CASE WHEN accepted THEN n_lines ELSE 0 END AS n_stored
FROM held LEFT JOIN parsed USING (file_id) GROUP BY held.file_name"""


def union_files_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all daily files, including those with reordered, missing or extra columns.

    Columns are matched by header name. This recovers files that header validation would reject after schema drift
    in the source.
    """
    return union_by_header(Deliveries.from_tables(spark, data_dir))


ALIGNED_ROWS_SQL = f"""
WITH {FILE_CTES}
SELECT {LINE_COLUMN_LIST}, file_id, source_file FROM parsed
WHERE reason IS NULL AND file_day IS NOT NULL AND list_unique(cells) = len(cells)"""
