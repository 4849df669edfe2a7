"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are committed, so an interrupted write can lose
data. Instead, each write goes to a new folder, and a small JSON state file then lists the current folders::

    <table>/w000002-3fa1c2d4/part=2020-11-02/*.parquet
    <table>/_current.json

The state file also records which batches have been applied, which makes batch writes idempotent. A table supports one
writer at a time. Writes never delete files, so concurrent readers are unaffected. Afterwards, ``reclaim`` deletes the
superseded folders written by this process, and ``superseded_folders`` lists those left by earlier runs.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.errors import TableNotFound
from starmart.sources.files import Folder
from starmart.sources.inputs import create_empty_df

PERIODS = DAY, WEEK, MONTH = "day", "week", "month"

# The partition for rows with a null date.
NULL_DATE_PARTITION = "0001-01-01"

# The number of previous versions whose folders are tracked in the table state.
MAX_RETAINED_VERSIONS = 30

# A stream replays only its last micro-batch, so the batch history is capped at this many entries per stream.
MAX_KEPT_MICRO_BATCHES = 100

# With Spark's defaults a scan task reads at most 32 files, so it never spans more partitions than this limit.
_MAX_OPEN_FILES = 40
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_CURRENT_STATE_FILE = "_current.json"
_PARTITION_COLUMN = "part"
_UNPARTITIONED_KEY = ""
_WRITE_FOLDER = re.compile(r"w(?P<version>\d+)-[0-9a-f]{8}")


class MicroBatch(NamedTuple):
    """A micro-batch identifier. Each stream numbers its batches independently, starting at 0."""

    stream_id: str
    number: int


# A scheduled batch is identified by its number. ``None`` denotes the initial load.
BatchId = int | MicroBatch | None

# Metrics to store with a write: either precomputed or observed while the rows are written.
Metrics = Mapping[str, int] | Observation | None


def get_batch_number(batch: BatchId) -> int | None:
    return batch.number if isinstance(batch, MicroBatch) else batch


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partitioning: a description and the expression that computes each row's partition value."""

    description: str
    partition: Column


def partition_by_period(time_col: str, period: str) -> PartitionSpec:
    """Partition by day, week or month, using the period's start date as the value. Null dates go to 0001-01-01."""
    if period not in PERIODS:
        raise ValueError(f"cannot partition by {period}")
    day = F.col(time_col).cast("date")
    period_start = day if period == DAY else F.trunc(day, period)
    return PartitionSpec(
        f"{period} of {time_col}",
        F.coalesce(period_start, F.lit(NULL_DATE_PARTITION).cast("date")),
    )


def partition_by_value(text: str) -> PartitionSpec:
    """Partition by the string column ``text``, hashing values that are not path-safe."""
    return PartitionSpec(
        text,
        F.when(F.col(text).rlike(r"^[0-9a-z.-]{1,60}\z"), F.col(text)).otherwise(
            F.sha2(text, 256)
        ),
    )


def partition_by_hash(key: str, n_partitions: int) -> PartitionSpec:
    """Hash-partition by a column or SQL expression into a fixed number of partitions."""
    return PartitionSpec(
        f"{n_partitions} hashes of {key}",
        F.pmod(F.xxhash64(F.expr(key)), F.lit(n_partitions)),
    )


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet with Zstandard, which, unlike Snappy, halves the size of the hex keys that dominate fact tables.

    With a single output writer, each task would sort all its rows by partition and spill. Concurrent writers are
    therefore enabled unless the session already sets a limit. The setting is not restored afterwards, because writes
    in other threads may have been planned with it.
    """
    conf = df.sparkSession.conf
    if partition_by and conf.get(_OPEN_FILES_SETTING, None) is None:
        conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")


@dataclass(frozen=True)
class WriteResult:
    """A completed write: its output folder, row count and caller-supplied metrics."""

    folder: str
    n_rows: int
    figures: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table.

    Rows are shuffled by partition before writing, so that tasks do not each write a small file to every partition.
    Pass ``clustered=True`` to skip the shuffle when each task already holds a contiguous time range.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionSpec | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout

    @property
    def partition_name(self) -> Column:
        """The name of the partition that a row belongs to."""
        return self.layout.partition.cast("string")

    def with_layout(self, layout: PartitionSpec | None) -> Table:
        """Return a handle to the same table with a different partition spec, for use with ``replace``."""
        return Table(self.spark, self.folder.path, layout)

    def period(self) -> str | None:
        """Return the period that the stored rows are partitioned by, if any."""
        first_word = (self._state().get("layout") or "").partition(" ")[0]
        return first_word if first_word in PERIODS else None

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata recorded by writers, which is committed atomically with the data."""
        return self._state().get("notes", {})

    def folders(self) -> dict[str, list[str]]:
        """Return the current folders of each partition."""
        return self._state()["partitions"]

    def exists(self) -> bool:
        """Return whether the table has a committed write. Files from interrupted writes are ignored."""
        return self.folder.exists(_CURRENT_STATE_FILE)

    def partitions(self) -> set[str]:
        """Return the names of the existing partitions."""
        return set(self._state()["partitions"])

    def partitions_touched_by(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that rows of ``df`` belong to."""
        existing = self.partitions()
        return existing & set(self.rows_per_partition(df)) if existing else set()

    def rows_per_partition(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition, including partitions that do not exist yet."""
        counts_df = df.groupBy(self.layout.partition.alias(_PARTITION_COLUMN)).count()
        return dict(
            counts_df.select(F.col(_PARTITION_COLUMN).cast("string"), "count").collect()
        )

    def is_clustered(self, df: DataFrame) -> bool:
        """Return whether a write can skip the shuffle: no task spans more partitions than the open file limit."""
        task_partitions_df = df.select(
            F.spark_partition_id().alias("task"), self.layout.partition
        ).distinct()
        return (
            task_partitions_df.groupBy("task")
            .count()
            .filter(F.col("count") > _get_max_open_files(self.spark))
            .isEmpty()
        )

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Shuffle the rows by table partition so they can be written with ``clustered=True``."""
        if self.layout is None:
            return df
        # Rebalancing splits a skewed partition across tasks, while a small partition usually gets a single file.
        return (
            df.withColumn(_PARTITION_COLUMN, self.layout.partition)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``partitions``. Later writes do not affect the result."""
        state = self._finished_state()
        names = state["partitions"] if partitions is None else sorted(partitions)
        return self._scan(
            state,
            [folder for name in names for folder in state["partitions"].get(name, [])],
        )

    def read_by_day(self, day: str) -> DataFrame:
        """Read the table with partition pruning enabled for filters on the date column ``day``.

        With daily partitions, any filter on that column prunes. With longer periods, only single-day filters do.
        """
        state = self._finished_state()
        period = self.period()
        folders = sorted(
            folder for folders in state["partitions"].values() for folder in folders
        )
        if not period or not folders:
            return self.read()
        schema = StructType.fromJson(state["schema"]).add(_PARTITION_COLUMN, "date")
        scans = [
            self.spark.read.load(
                [self.folder / name for name in subfolders],
                "parquet",
                schema,
                basePath=self.folder / write_folder,
            )
            for write_folder, subfolders in groupby(folders, _get_write_folder)
        ]
        df = reduce(DataFrame.union, scans)
        if period == DAY:
            return df.withColumn(
                day,
                F.nullif(
                    F.col(_PARTITION_COLUMN), F.lit(NULL_DATE_PARTITION).cast("date")
                ),
            ).drop(_PARTITION_COLUMN)
        return df.filter(
            F.col(_PARTITION_COLUMN) == partition_by_period(day, period).partition
        ).drop(_PARTITION_COLUMN)

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given table folders, whether current or superseded."""
        return self._scan(self._finished_state(), folders)

    def rows_of(self, write: WriteResult) -> DataFrame:
        """Read the rows produced by a single write."""
        return self.read_folders(self.partitions_of(write).values())

    def partitions_of(self, write: WriteResult) -> dict[str, str]:
        """Map each partition populated by a write to its folder."""
        if self.layout is None:
            return {_UNPARTITIONED_KEY: write.folder}
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{write.folder}/{name}"
            for name in self.folder.names(write.folder)
        }

    def applied(self, batch: BatchId) -> WriteResult | None:
        """Return the write that applied the batch, if any. Raises ``ValueError`` for an expired micro-batch."""
        applied_batches = self._state()["batches"]
        if isinstance(batch, MicroBatch):
            latest_number = max(
                _get_micro_batch_numbers(applied_batches, batch.stream_id).values(),
                default=0,
            )
            if batch.number <= latest_number - MAX_KEPT_MICRO_BATCHES:
                raise ValueError(
                    f"{self.folder.path} is at batch {latest_number}, too far on to recognise {batch.number}"
                )
        record = applied_batches.get(_get_batch_label(batch))
        return record and WriteResult(**record)

    def replace(
        self,
        df: DataFrame,
        clustered: bool = False,
        notes: Mapping[str, Any] | None = None,
        figures: Metrics = None,
    ) -> WriteResult:
        """Overwrite the table with ``df``, discarding previous notes and the batch history."""
        state = self._state() | {"partitions": {}, "batches": {}, "notes": notes or {}}
        return self._write(df, state, clustered, None, figures)

    def add(
        self,
        df: DataFrame,
        batch: BatchId,
        superseding: Collection[str] = (),
        figures: Metrics = None,
        clustered: bool = False,
    ) -> WriteResult:
        """Append a batch, replacing the partitions in ``superseding``. An already applied batch is a no-op."""
        if previous_write := self.applied(batch):
            return previous_write
        state = self._without(superseding)
        if isinstance(batch, MicroBatch):
            for label, number in _get_micro_batch_numbers(
                state["batches"], batch.stream_id
            ).items():
                if number <= batch.number - MAX_KEPT_MICRO_BATCHES:
                    del state["batches"][label]
        return self._write(df, state, clustered, _get_batch_label(batch), figures)

    def revise(
        self,
        df: DataFrame,
        superseding: Collection[str] = (),
        figures: Metrics = None,
        clustered: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> WriteResult:
        """Write rows like ``add``, for callers that track progress in the table's notes instead of by batch ID."""
        state = self._without(superseding)
        return self._write(
            df,
            state | {"notes": state.get("notes", {}) | (notes or {})},
            clustered,
            None,
            figures,
        )

    def compact(self, max_folders: int = 8) -> set[str]:
        """Compact the small folders of partitions with more than ``max_folders``, and return those partition names.

        A folder is skipped while it is larger than all smaller ones combined. A row is therefore rewritten only when
        its folder can double in size, so the cost scales with the newly added data rather than the table size.
        """
        previous_state = self._state()
        fragmented = {
            name: folders
            for name, folders in previous_state["partitions"].items()
            if len(folders) > max_folders
        }
        if fragmented:
            state = self._without(fragmented)
            for name, folders in fragmented.items():
                if retained_folders := self._outweighing(folders)[
                    : max(0, max_folders - 1)
                ]:
                    state["partitions"][name] = retained_folders
            df = self._scan(
                previous_state,
                sorted(
                    _get_referenced_folders(previous_state)
                    - _get_referenced_folders(state)
                ),
            )
            self._write(
                df if self.layout else df.hint("rebalance"), state, clustered=False
            )
        return set(fragmented)

    def superseded_folders(self, keep_versions: int = 0) -> list[str]:
        """List folders unused by the current and ``keep_versions`` previous versions, excluding in-progress writes."""
        return [self.folder / name for name in self._superseded(keep_versions)]

    def reclaim(self, keep_versions: int = 0) -> list[str]:
        """Delete the superseded folders written by this process, and return the remaining superseded folders."""
        superseded = self._superseded(keep_versions)
        for name in filter(self.folder.is_own, superseded):
            self.folder.remove_own(name)
        return [
            self.folder / name for name in superseded if not self.folder.is_own(name)
        ]

    def _outweighing(self, folders: Collection[str]) -> list[str]:
        """Take folders in descending size order while each is larger than all remaining folders combined."""
        sizes = {folder: self.folder.total_size(folder) for folder in folders}
        large_folders = []
        remaining_bytes = sum(sizes.values())
        for folder in sorted(sizes, key=sizes.get, reverse=True):
            remaining_bytes -= sizes[folder]
            if sizes[folder] <= remaining_bytes:
                break
            large_folders.append(folder)
        return large_folders

    def _superseded(self, keep_versions: int) -> list[str]:
        if not 0 <= keep_versions <= MAX_RETAINED_VERSIONS:
            raise ValueError(
                f"from 0 to {MAX_RETAINED_VERSIONS} earlier versions can be kept"
            )
        state = self._state()
        referenced = _get_referenced_folders(state).union(
            *state.get("retired", [])[:keep_versions]
        )
        referenced_write_folders = set(map(_get_write_folder, referenced))
        stale = []
        for write_folder in self.folder.names():
            match = _WRITE_FOLDER.fullmatch(write_folder)
            if not match or (
                int(match["version"]) > state["version"]
                and not self.folder.is_own(write_folder)
            ):
                continue
            if write_folder not in referenced_write_folders:
                stale.append(write_folder)
            elif write_folder not in referenced:
                stale += [
                    f"{write_folder}/{part}"
                    for part in self.folder.names(write_folder)
                    if f"{write_folder}/{part}" not in referenced
                ]
        return stale

    def _state(self) -> dict:
        return self.folder.read_json(
            _CURRENT_STATE_FILE, {"version": 0, "partitions": {}, "batches": {}}
        )

    def _finished_state(self) -> dict:
        if not (state := self._state())["version"]:
            raise TableNotFound(f"no finished table at {self.folder.path}")
        return state

    def _without(self, partitions: Collection[str]) -> dict:
        state = self._state()
        return {
            **state,
            "partitions": {
                name: folders
                for name, folders in state["partitions"].items()
                if name not in partitions
            },
        }

    def _scan(self, state: dict, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(self.folder / name for name in folders)
        )

    def _write(
        self,
        df: DataFrame,
        state: dict,
        clustered: bool,
        batch: str | None = None,
        figures: Metrics = None,
    ) -> WriteResult:
        """Write the DataFrame, then commit ``state`` with the new folders added."""
        layout = self.layout and self.layout.description
        if state["partitions"] and state["layout"] != layout:
            raise ValueError(
                f"{self.folder.path} is partitioned by {state['layout']}, not by {layout}"
            )
        version = state["version"] + 1
        with self.folder.writing(f"w{version:06d}") as folder:
            n_rows = self._write_files(df, folder, clustered)
            write = WriteResult(
                folder,
                n_rows,
                (
                    figures.get
                    if isinstance(figures, Observation)
                    else dict(figures or {})
                ),
            )
            for name, partition_folder in self.partitions_of(write).items():
                state["partitions"].setdefault(name, []).append(partition_folder)
            if batch:
                state["batches"][batch] = asdict(write)
            if (previous_state := self._state())["version"] != state["version"]:
                raise RuntimeError(
                    f"another writer changed {self.folder.path} meanwhile"
                )
            retired = [
                sorted(
                    _get_referenced_folders(previous_state)
                    - _get_referenced_folders(state)
                ),
                *previous_state.get("retired", []),
            ]
            state |= {
                "version": version,
                "layout": layout,
                "schema": df.schema.jsonValue(),
            }
            self.folder.publish_json(
                _CURRENT_STATE_FILE,
                state | {"retired": retired[:MAX_RETAINED_VERSIONS]},
            )
        return write

    def _write_files(self, df: DataFrame, folder: str, clustered: bool) -> int:
        """Write the DataFrame as Parquet and return the row count observed during the write."""
        if self.layout:
            df = (df if clustered else self.laid_out(df)).withColumn(
                _PARTITION_COLUMN, self.layout.partition
            )
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("n"))
        write_parquet(
            observed_df,
            self.folder / folder,
            _PARTITION_COLUMN if self.layout else None,
        )
        return observation.get["n"]


def _get_max_open_files(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get(_OPEN_FILES_SETTING, None) or _MAX_OPEN_FILES))


def _get_batch_label(batch: BatchId) -> str:
    if isinstance(batch, MicroBatch):
        return f"{batch.stream_id}/{batch.number}"
    return "initial" if batch is None else str(batch)


def _get_micro_batch_numbers(labels: Collection[str], stream_id: str) -> dict[str, int]:
    """Map the batch labels of the given stream to their micro-batch numbers."""
    prefix = f"{stream_id}/"
    return {
        label: int(label.removeprefix(prefix))
        for label in labels
        if label.startswith(prefix)
    }


def _get_referenced_folders(state: dict) -> set[str]:
    return set().union(*state["partitions"].values())


def _get_write_folder(folder: str) -> str:
    return folder.partition("/")[0]
