"""Tests for table storage and the shared folder for intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from starmart.errors import TableNotFound
from starmart.sources import tables
from starmart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_workspace,
    get_shared_folder,
)
from starmart.sources.tables import (
    DAY,
    MONTH,
    WEEK,
    MicroBatch,
    Table,
    partition_by_value,
    partition_by_period,
)
from tests.support import bag, make_raw_row, make_raw_df


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), partition_by_period("invoice_date", MONTH))


def make_frame_from_timestamps(spark, *timestamps):
    return make_raw_df(spark, [make_raw_row(str(ts), time=ts) for ts in timestamps])


def collect_invoice_numbers(df):
    return sorted(row.invoice_no for row in df.collect())


def test_read_without_committed_write_raises_table_not_found(table):
    with pytest.raises(TableNotFound):
        table.read()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_frame_from_timestamps(spark, "2020-01-05"))
    with pytest.raises(Exception, match="made up"):
        table.replace(
            table.read().withColumn(
                "country", F.raise_error(F.lit("made up for the test")).cast("string")
            )
        )
    assert collect_invoice_numbers(table.read()) == ["2020-01-05"]


def test_uncommitted_write_is_superseded_only_by_later_commit(spark, table, tmp_path):
    first_write = table.replace(make_frame_from_timestamps(spark, "2020-01-05"))
    for name in ("w000002-0123abcd", "notes"):
        (tmp_path / name).mkdir()
    assert table.superseded_folders() == []
    table.replace(make_frame_from_timestamps(spark, "2020-01-06"))
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        first_write.folder,
        "w000002-0123abcd",
    ]


def test_batch_overwrites_only_specified_partitions_and_is_idempotent(spark, table):
    table.replace(make_frame_from_timestamps(spark, "2020-01-05", "2020-02-05", None))
    snapshot_df = table.read()
    for _ in ("the batch", "its repeat"):
        write = table.add(
            make_frame_from_timestamps(spark, "2020-02-09", "2020-03-09"),
            1,
            superseding={"2020-02-01"},
        )
    assert collect_invoice_numbers(table.read()) == [
        "2020-01-05",
        "2020-02-09",
        "2020-03-09",
        "None",
    ]
    assert collect_invoice_numbers(table.rows_of(write)) == ["2020-02-09", "2020-03-09"]
    assert collect_invoice_numbers(table.read(["2020-01-01", "1999-01-01"])) == [
        "2020-01-05"
    ]
    assert collect_invoice_numbers(snapshot_df) == ["2020-01-05", "2020-02-05", "None"]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=2020-02-01"
    ]


def test_compaction_preserves_rows_and_applied_batches(spark, table):
    for batch_no in range(3):
        table.add(
            make_frame_from_timestamps(spark, "2020-01-05", f"2020-0{batch_no + 2}-05"),
            batch_no,
        )
    rows_before = bag(table.read())
    assert table.compact(max_folders=2) == {"2020-01-01"}
    assert bag(table.read()) == rows_before and table.applied(0)
    assert len(table.read(["2020-01-01"]).inputFiles()) == 1


def test_compaction_skips_large_folder(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    large_write = table.add(spark.range(100_000), None)
    for batch_no in range(3):
        table.add(spark.range(1), batch_no)
    table.compact(max_folders=3)
    ((large_folder, compacted_folder),) = table.folders().values()
    assert (
        large_folder == large_write.folder
        and table.read_folders([compacted_folder]).count() == 3
    )
    assert table.read().count() == 100_003


def test_old_micro_batch_ids_are_evicted_but_cannot_be_reapplied(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_KEPT_MICRO_BATCHES", 2)
    df = make_frame_from_timestamps(spark, "2020-01-05")
    other_batches = [0, MicroBatch("other", 0)]
    for batch in [
        *other_batches,
        *(MicroBatch("long", batch_no) for batch_no in (0, 1, 2, 3, 3)),
    ]:
        table.add(df, batch)
    assert len(table.folder.read_json("_current.json")["batches"]) == 4 and all(
        map(table.applied, other_batches)
    )
    with pytest.raises(ValueError, match="too far on"):
        table.add(df, MicroBatch("long", 1))
    assert table.read().count() == 6


@pytest.mark.parametrize(
    ("period", "name"),
    [(DAY, "2021-01-02"), (WEEK, "2020-12-28"), (MONTH, "2021-01-01")],
)
def test_partition_name_is_period_start_date(spark, tmp_path, period, name):
    table = Table(spark, str(tmp_path), partition_by_period("invoice_date", period))
    df = make_frame_from_timestamps(spark, "2021-01-02 23:59", None)
    table.replace(df)
    assert table.partitions() == table.partitions_touched_by(df) == {name, "0001-01-01"}


def test_arbitrary_file_names_map_to_distinct_partitions(spark, tmp_path):
    names = ["a.csv", "A.csv", "a.csv ", "", "../a=b%2F[*]", "x" * 300]
    table = Table(spark, str(tmp_path), partition_by_value("source_file"))
    rows = [make_raw_row(source_file=name) for name in names]
    table.replace(make_raw_df(spark, rows))
    assert len(table.partitions_touched_by(table.read())) == len(names)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    # These two names hash to different shuffle partitions. Names in the same shuffle partition are split together.
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 1000 = 0, 'tiny', 'huge') AS name"
    )
    table = Table(session, str(tmp_path), partition_by_value("name"))
    assert table.replace(skewed_df).n_rows == 100_000
    assert len(table.read(["huge"]).inputFiles()) >= 4
    assert len(table.read(["tiny"]).inputFiles()) == 1


def test_append_with_different_partitioning_is_rejected(spark, table):
    table.replace(make_frame_from_timestamps(spark, "2020-01-05"))
    with pytest.raises(ValueError, match="partitioned by month of invoice_date"):
        Table(spark, table.folder.path, partition_by_period("invoice_date", DAY)).add(
            make_frame_from_timestamps(spark, "2020-01-06"), 1
        )


def test_intermediate_results_persist_in_shared_folder_until_workspace_closes(spark):
    with new_workspace(spark) as workspace:
        (file,) = materialize(spark.range(3).coalesce(1), workspace).inputFiles()
        path = Path(file.removeprefix("file:"))
        assert path.exists() and path.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_cluster_requires_shared_folder():
    spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(spark)
