"""Write one validated file per day, named ``YYYY-MM-DD.csv``, to the landing folder that load jobs read from."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import CSV_HEADER
from starmart.settings import MIN_BLOCK_ROWS
from starmart.sources.day_files import day_file_name, resolve_requested_days
from starmart.sources.deliveries import Deliveries
from starmart.sources.files import Folder
from starmart.sources.inputs import create_report_df

logger = logging.getLogger(__name__)

# Records which delivery each landed file came from. Spark ignores files whose name starts with an underscore.
MANIFEST_FILE = "_receipts.json"

# Write-ahead log of manifest entries for files about to be landed, each with the stamp of the file it will replace.
_PENDING_MANIFEST_FILE = "_intent.json"


@dataclass(frozen=True)
class LandingResult:
    """The result of landing one requested day.

    ``status`` is ``landed``, ``replaced`` or ``kept`` if the day's file exists in the folder afterwards, ``rejected``
    if all its deliveries had an invalid header, and ``missing`` if there was no delivery.
    """

    file_day: date
    file_name: str
    status: str
    n_rejected: int
    file_id: int | None = None
    n_lines: int | None = None
    n_bytes: int | None = None


def land_range(
    source: Deliveries,
    start_date: date,
    end_date: date,
    folder: str,
    overwrite: bool = False,
) -> list[LandingResult]:
    """Land every day from ``start_date`` to ``end_date``, inclusive."""
    return land_days(
        source, resolve_requested_days(start_date, end_date), folder, overwrite
    )


def land_days(
    source: Deliveries,
    days: Iterable[date] | None,
    folder: str,
    overwrite: bool = False,
) -> list[LandingResult]:
    """Land the given days, or all delivered days. Days with no valid delivery are reported without failing the run.

    By default, each day uses its first delivery with a valid header and existing files are skipped. With ``overwrite``
    it uses its latest valid delivery, so a correction replaces the existing file but an invalid delivery never does.
    """
    landing = Folder(source.files.sparkSession, folder)
    landing.create()
    # Safe to collect: at most one row per calendar day.
    candidates = {
        candidate.file_day: candidate
        for candidate in source.offers(latest=overwrite).collect()
    }
    days = sorted(candidates if days is None else set(days))
    existing_files = set(landing.names())
    manifest = {
        name: entry
        for name, entry in _recover_manifest(landing).items()
        if name in existing_files
    }

    files_to_write = {
        candidate.delivery.file_id: candidate.file_name
        for candidate in map(candidates.get, days)
        if candidate
        and candidate.delivery
        and (overwrite or candidate.file_name not in existing_files)
        if manifest.get(candidate.file_name, {}).get("file_id")
        != candidate.delivery.file_id
    }
    new_entries = (
        _write_files(source, files_to_write, landing) if files_to_write else {}
    )
    manifest |= new_entries

    results = []
    for day in days:
        name = day_file_name(day)
        if name in new_entries:
            status = "replaced" if name in existing_files else "landed"
        elif name in existing_files:
            status = "kept"
        else:
            status = "rejected" if day in candidates else "missing"
        n_rejected = candidates[day].n_rejected if day in candidates else 0
        results.append(
            LandingResult(day, name, status, n_rejected, **manifest.get(name, {}))
        )
    _log_landing_results(results, folder)
    return results


def landing_results_to_df(
    spark: SparkSession, results: Iterable[LandingResult]
) -> DataFrame:
    """Convert landing results to a DataFrame."""
    schema = (
        "file_day date, file_name string, status string, n_rejected bigint, file_id bigint, n_lines bigint, "
        "n_bytes bigint"
    )
    return create_report_df(spark, [asdict(result) for result in results], schema)


def _write_files(
    source: Deliveries, names_by_id: dict[int, str], landing: Folder
) -> dict[str, dict]:
    """Write the deliveries byte for byte under their target file names, and return a manifest entry for each.

    Large files are written in parallel as consecutive parts, then concatenated. Where concatenation is unsupported, as
    on object stores, each file is streamed by a dedicated task. A file gets its final name only once it is complete.
    """
    is_selected = F.col("file_id").isin(*names_by_id)
    lines = source.lines.filter(is_selected)
    headers = source.files.filter(is_selected).select(
        "file_id", F.col("header_line").alias("line_text")
    )
    # Headers have a null line_id, so they sort first.
    content = lines.unionByName(headers, allowMissingColumns=True)
    line_counts = dict(lines.groupBy("file_id").count().collect())
    if max(line_counts.values(), default=0) <= 2 * MIN_BLOCK_ROWS.of(landing.spark):
        content = content.repartition(
            min(len(names_by_id), landing.spark.sparkContext.defaultParallelism),
            "file_id",
        )
    elif landing.can_concatenate():
        content = content.repartitionByRange("file_id", "line_id")
    else:
        partition_id = (
            F.array_position(
                F.lit(list(names_by_id)).cast("array<long>"), F.col("file_id")
            )
            - 1
        )
        content = content.repartitionById(len(names_by_id), partition_id.cast("int"))

    with landing.new_workspace() as workspace:
        writer = (
            content.sortWithinPartitions("file_id", "line_id")
            .drop("line_id")
            .write.partitionBy("file_id")
        )
        writer.option("maxRecordsPerFile", 0).text(
            f"{workspace.path}/parts", compression="none", lineSep="\n"
        )
        temp_files = _merge_part_files(
            landing,
            [f"{workspace.name}/parts/file_id={file_id}" for file_id in names_by_id],
        )
        entries = {
            name: {
                "file_id": file_id,
                "n_lines": line_counts.get(file_id, 0),
                "n_bytes": landing.size(temp_file),
            }
            for temp_file, (file_id, name) in zip(temp_files, names_by_id.items())
        }
        landing.publish_json(
            _PENDING_MANIFEST_FILE,
            {name: [entry, landing.stamp(name)] for name, entry in entries.items()},
        )
        for temp_file, name in zip(temp_files, names_by_id.values()):
            landing.publish(temp_file, name)
    _recover_manifest(landing)
    return entries


def _recover_manifest(landing: Folder) -> dict[str, dict]:
    """Commit pending entries for files the last run published, even if it was interrupted, and return the manifest."""
    manifest = landing.read_json(MANIFEST_FILE, {})
    if pending := landing.read_json(_PENDING_MANIFEST_FILE):
        manifest |= {
            name: entry
            for name, (entry, old_stamp) in pending.items()
            if landing.stamp(name) != old_stamp
        }
        landing.publish_json(MANIFEST_FILE, manifest)
        landing.publish_json(_PENDING_MANIFEST_FILE, {})
    return manifest


def _merge_part_files(landing: Folder, subfolders: list[str]) -> list[str]:
    """Concatenate each subfolder's part files in partition order, and return one file path per subfolder."""

    def list_part_files(subfolder: str) -> list[str]:
        sorted_names = sorted(
            landing.names(subfolder),
            key=lambda name: int(re.match(r"part-(\d+)", name)[1]),
        )
        return [f"{subfolder}/{name}" for name in sorted_names]

    parts_by_target = {
        f"{subfolder}/whole": list_part_files(subfolder) for subfolder in subfolders
    }
    landing.concatenate(
        {target: parts for target, parts in parts_by_target.items() if len(parts) > 1}
    )
    return [
        target if len(parts) > 1 else parts[0]
        for target, parts in parts_by_target.items()
    ]


def _log_landing_results(results: list[LandingResult], folder: str) -> None:
    if rejected_days := [
        str(result.file_day) for result in results if result.n_rejected
    ]:
        logger.warning(
            "deliveries without the header %s were rejected for %s",
            ",".join(CSV_HEADER),
            rejected_days,
        )
    if missing_days := [
        str(result.file_day) for result in results if result.status == "missing"
    ]:
        logger.warning("nothing was delivered for %s", missing_days)
    logger.info(
        "days in %s: %s", folder, dict(Counter(result.status for result in results))
    )
