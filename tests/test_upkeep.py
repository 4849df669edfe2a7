"""Tests for warehouse merges, source file withdrawal, maintenance and publishing. Failures are simulated."""

from datetime import date
from pathlib import Path

import duckdb
import pytest

from starmart.errors import AmountOutOfRange
from starmart.operators.star import FACT, MARTS, STAGED, STAGING, build_star_models
from starmart.plans.publishing import publish
from starmart.plans.runs import run_daily
from starmart.plans.warehouse import (
    QUARANTINE,
    TEST_RESULTS,
    Warehouse,
    build_warehouse,
)
from starmart.queries import upkeep
from starmart.queries.warehouse import warehouse_sql_query
from starmart.sources import files
from starmart.sources.scratch import get_shared_folder
from starmart.sources.tables import DAY, MONTH, Table
from tests.odd_data import generate_raw_rows
from tests.support import (
    HEADER,
    bag,
    make_csv_line,
    make_deliveries,
    make_raw_row,
    make_raw_df,
    to_records,
)


class SimulatedCrash(BaseException):
    """Simulates a process being killed mid-job."""


def crash_before_write(monkeypatch, table_name, job):
    """Run the job and simulate a crash just before it commits to the given table."""
    original_publish = files.Folder.publish

    def publish_or_crash(folder, draft, name):
        if folder.path.endswith(table_name):
            raise SimulatedCrash
        original_publish(folder, draft, name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files.Folder, "publish", publish_or_crash)
        job()


def snapshot_models(models):
    return {name: bag(model) for name, model in models.items()}


def test_batch_merge_and_mart_refresh_match_full_rebuild(spark, tmp_path):
    rows = [
        make_raw_row("1", time="2015-01-15"),
        make_raw_row("5", quantity=9),
        *generate_raw_rows(150, seed=3),
    ]
    batch_rows = [
        make_raw_row("5", quantity=2),
        make_raw_row("1", "B", time="2020-03-02"),
        *generate_raw_rows(150, seed=4),
        *rows[10:30],
    ]
    warehouse = build_warehouse(make_raw_df(spark, rows), str(tmp_path))
    (unchanged_file,) = (
        file for file in warehouse.read(FACT).inputFiles() if "part=2015-01" in file
    )
    warehouse.staging.apply(1, make_raw_df(spark, batch_rows))
    warehouse.refresh_marts()
    assert snapshot_models(warehouse.models()) == snapshot_models(
        build_star_models(make_raw_df(spark, rows + batch_rows))
    )
    assert unchanged_file in warehouse.read(FACT).inputFiles()


def test_withdraw_retried_after_crash_matches_rebuild_without_file(
    spark, tmp_path, monkeypatch
):
    withdrawn_rows = [
        make_raw_row("1", quantity=1, source_file="a.csv"),
        make_raw_row("2", source_file="a.csv"),
        make_raw_row(
            "3",
            time="2020-05-01",
            price="9",
            country="Southland",
            description="NEW",
            source_file="a.csv",
        ),
        make_raw_row("4", None, customer_id=None, source_file="a.csv"),
    ]
    retained_rows = [
        make_raw_row("0", "B", time="2020-01-01", customer_id=8),
        make_raw_row("1", quantity=5, source_file="b.csv"),
    ]
    retained_rows += [
        make_raw_row("2", source_file=name) for name in ("b.csv", "c.csv")
    ]
    warehouse = build_warehouse(
        make_raw_df(spark, withdrawn_rows + retained_rows), str(tmp_path)
    )
    crash_before_write(
        monkeypatch,
        "dim_customers",
        lambda: warehouse.withdraw(["a.csv", "unknown.csv"]),
    )
    warehouse.withdraw(["a.csv", "unknown.csv"])
    assert snapshot_models(warehouse.models()) == snapshot_models(
        build_star_models(make_raw_df(spark, retained_rows))
    )
    assert bag(warehouse.read(STAGING).filter("invoice_no = '2'"), "source_file") == {
        ("b.csv",): 1
    }


def test_incremental_run_reads_only_new_files_and_matches_full_run(
    spark, tmp_path, monkeypatch
):
    source = make_deliveries(
        spark,
        (
            "2021-02-09.csv",
            HEADER,
            [
                make_csv_line("1"),
                make_csv_line("0", time="2020-12-01 10:00:00"),
                "cut short",
            ],
        ),
        (
            "2021-02-08.csv",
            HEADER,
            [
                make_csv_line("1"),
                make_csv_line("1", quantity="2"),
                make_csv_line("2", customer=""),
                "cut",
            ],
        ),
    )
    expected_warehouse = run_daily(source, None, f"{tmp_path}/full").warehouse
    target = tmp_path / "incremental"
    run_daily(source, [date(2021, 2, 9)], str(target))
    (target / "landing/2021-02-09.csv").write_text(
        "This would fail the load if it were read again."
    )
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"), "starmart")
    scratch_before = set(scratch_dir.glob("_work-*"))

    crash_before_write(
        monkeypatch,
        STAGING,
        lambda: run_daily(source, None, str(target), incremental=True),
    )
    run = run_daily(source, None, str(target), incremental=True)
    assert (
        run.load.n_files,
        run.load.n_malformed,
        run.load.n_rows_raw,
        run.load.n_rows_loaded,
    ) == (1, 1, 3, 2)
    for name in (STAGING, STAGED, *MARTS, QUARANTINE, TEST_RESULTS):
        assert bag(run.warehouse.read(name)) == bag(expected_warehouse.read(name))
    assert set(scratch_dir.glob("_work-*")) == scratch_before


def test_reclaim_skips_retained_versions_and_folders_not_written_by_this_process(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    previous_run_folder = table.replace(spark.range(1)).folder
    monkeypatch.setattr(files, "_written_here", set())
    (tmp_path / "notes").mkdir()
    version_folders = [table.replace(spark.range(n)).folder for n in range(5)]
    assert table.reclaim(keep_versions=1) == [f"{tmp_path}/{previous_run_folder}"]
    assert table.folder.names() == ["notes", previous_run_folder, *version_folders[-2:]]
    with pytest.raises(PermissionError):
        table.folder.remove_own("notes")


def test_maintenance_removes_stale_files_and_preserves_applied_batches(spark, tmp_path):
    warehouse = build_warehouse(
        make_raw_df(spark, [make_raw_row("0", time="2020-01-01"), make_raw_row("1")]),
        str(tmp_path),
    )
    batch_df = make_raw_df(
        spark, [make_raw_row("2"), make_raw_row("1", source_file="again.csv")]
    )
    warehouse.staging.apply(1, batch_df)
    warehouse.refresh_marts()
    snapshot_before = snapshot_models(warehouse.models())
    assert warehouse.maintain(keep_versions=0, max_folders=1) == []
    assert snapshot_models(warehouse.models()) == snapshot_before
    assert [
        len(list((tmp_path / name).rglob("*.parquet"))) for name in (STAGING, FACT)
    ] == [2, 2]

    files_before_replay = set(tmp_path.rglob("*.parquet"))
    warehouse.staging.apply(1, batch_df)
    warehouse.maintain(keep_versions=0, max_folders=1)
    assert set(tmp_path.rglob("*.parquet")) == files_before_replay


def test_reclaim_warehouse_storage_leaves_only_current_rows_on_disk(
    spark, odd_rows_data
):
    for stats in to_records(upkeep.reclaim_warehouse_storage(spark, odd_rows_data)):
        assert stats["n_rows"] == stats["n_rows_on_disk"] > 0
        assert (
            stats["n_files_after"] < stats["n_files_before"]
            and stats["n_bytes_after"] < stats["n_bytes_before"]
        )


def test_external_clients_read_each_published_row_once(spark, tmp_path, monkeypatch):
    def build_and_publish(*invoices):
        warehouse = build_warehouse(
            make_raw_df(
                spark,
                [make_raw_row(invoice_no, time=ts) for invoice_no, ts in invoices],
            ),
            f"{tmp_path}/w",
        )
        return publish(warehouse, f"{tmp_path}/place")

    def read_published_invoices():
        invoices = sorted(
            duckdb.sql(
                f"SELECT invoice_no FROM '{folders[FACT]}/**/*.parquet'"
            ).fetchall()
        )
        assert (
            sorted(spark.newSession().sql(f"SELECT invoice_no FROM {FACT}").collect())
            == invoices
        )
        return invoices

    folders = build_and_publish(("1", "2020-01-05"))
    crash_before_write(
        monkeypatch, FACT, lambda: build_and_publish(("2", "2020-02-05"))
    )
    with pytest.raises(RuntimeError, match=FACT):
        publish(Warehouse(spark, f"{tmp_path}/w"), f"{tmp_path}/place")
    assert read_published_invoices() == [("1",)]
    assert build_and_publish(("2", "2020-02-05"), ("3", None)) == folders
    assert read_published_invoices() == [("2",), ("3",)]
    with pytest.raises(FileExistsError):
        publish(Warehouse(spark, f"{tmp_path}/w"), f"{tmp_path}/w")


@pytest.mark.parametrize(
    ("period", "days"), [(MONTH, "= DATE '2020-03-02'"), (DAY, "> DATE '2020-03-01'")]
)
def test_sql_date_filter_prunes_partitions(spark, tmp_path, empty_data, period, days):
    rows = [
        make_raw_row("1", time="2020-01-05"),
        make_raw_row("2"),
        make_raw_row("3", time=None),
    ]
    build_warehouse(make_raw_df(spark, rows), str(tmp_path), period)
    for file in tmp_path.rglob("part=*/*.parquet"):
        if "part=2020-03" not in str(file):
            file.write_bytes(b"Opening this file would fail the query.")
    for table_name, date_col in ((FACT, "date_day"), (STAGED, "invoice_date_day")):
        query = f"SELECT invoice_no FROM {table_name} WHERE {date_col} {days}"
        assert warehouse_sql_query(
            spark, empty_data, query, str(tmp_path)
        ).collect() == [("2",)]


def test_out_of_range_amount_reports_source_file_and_can_be_withdrawn(spark, tmp_path):
    rows = [
        make_raw_row("1"),
        make_raw_row("2", quantity=2**62, source_file="wrong.csv"),
    ]
    with pytest.raises(AmountOutOfRange, match="invoice 2 in wrong.csv"):
        build_warehouse(make_raw_df(spark, rows), str(tmp_path))
    assert Warehouse(spark, str(tmp_path)).withdraw(["wrong.csv"])[FACT] == 1
