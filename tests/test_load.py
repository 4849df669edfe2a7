"""Reading and loading a folder of day files. The broken lines are made up for the tests."""

from datetime import date

import pytest

from starmart.errors import InvalidHeader, MalformedInput, NoInputFiles
from starmart.operators.star import STAGING
from starmart.plans.load import LoadReport, load_valid_files
from starmart.plans.warehouse import QUARANTINE, Warehouse
from starmart.sources.day_files import scan_folder
from starmart.sources.deliveries import ParsedLines
from starmart.sources.tables import Table
from tests.support import HEADER, bag, make_csv_line, make_deliveries, write_csv


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "day files"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_rows_include_source_file_name(spark, folder):
    write_csv(folder, "2021-02-08.csv", make_csv_line("1"), "", make_csv_line("1"))
    write_csv(
        folder,
        "late copy+1 100%.csv",
        make_csv_line("2"),
        header="\ufeff" + HEADER,
        line_end="\r\n",
    )
    write_csv(folder, "2021-02-10.csv.tmp", make_csv_line("3"))
    assert bag(
        scan_folder(spark, str(folder)).rows, "invoice_no", "country", "source_file"
    ) == {
        ("1", "Northland", "2021-02-08.csv"): 2,
        ("2", "Northland", "late copy+1 100%.csv"): 1,
    }


def test_scan_reads_only_requested_days(spark, folder):
    write_csv(folder, "2021-02-08.csv", make_csv_line())
    write_csv(folder, "2021-02-09.csv", "1,2", header="foo,bar")
    assert (
        scan_folder(
            spark, str(folder), [date(2021, 2, 7), date(2021, 2, 8)]
        ).rows.count()
        == 1
    )


def test_folder_without_csv_files_fails(spark, folder):
    write_csv(folder, "notes.txt")
    for path in (folder, folder / "absent"):
        with pytest.raises(NoInputFiles):
            scan_folder(spark, str(path))


@pytest.mark.parametrize("first_line", ["foo,bar", HEADER.lower(), make_csv_line(), ""])
def test_invalid_header_raises_with_file_name(spark, folder, first_line):
    write_csv(folder, "2021-02-08.csv", make_csv_line())
    write_csv(folder, "2021-02-09.csv", HEADER, make_csv_line(), header=first_line)
    with pytest.raises(InvalidHeader, match="in 2021-02-09.csv$"):
        scan_folder(spark, str(folder))


def test_malformed_lines_keep_line_numbers_across_splits(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    injected_lines = {
        2: "cut short",
        57: HEADER,
        58: "",
        199: make_csv_line(time="noon"),
    }
    write_csv(
        folder,
        "2021-02-08.csv",
        *(injected_lines.get(line_no, make_csv_line()) for line_no in range(2, 200)),
    )
    scan = scan_folder(session, str(folder))
    assert set(bag(scan.malformed, "line_no", "reason")) == {
        (2, "fields"),
        (57, "quantity"),
        (199, "invoice_date"),
    }
    assert (scan.n_malformed, scan.rows.count()) == (3, 194)


def test_load_deduplicates_across_files_and_accounts_for_every_row(warehouse, folder):
    write_csv(
        folder,
        "2021-02-09.csv",
        make_csv_line(price="2.550", customer="7.0"),
        make_csv_line(description="JUG "),
        "cut",
    )
    write_csv(
        folder,
        "2021-02-08.csv",
        make_csv_line(),
        make_csv_line(),
        make_csv_line("C2", quantity="-1", customer=""),
    )
    write_csv(folder, "2021-02-10.csv")
    for _ in ("first load", "reload"):
        report = warehouse.load_folder(str(folder))
        assert report == LoadReport(
            5, 3, n_guest_lines=1, n_files=3, n_source_files=2, n_malformed=1
        )
        assert bag(
            warehouse.read(STAGING),
            "invoice_no",
            "description",
            "source_file",
            "is_cancellation",
        ) == {
            ("1001", "JUG", "2021-02-08.csv", False): 1,
            ("1001", "JUG", "2021-02-09.csv", False): 1,
            ("C2", "JUG", "2021-02-08.csv", True): 1,
        }
        assert bag(warehouse.read(QUARANTINE)) == {
            ("2021-02-09.csv", 4, "fields", "cut"): 1
        }
    assert (report.n_duplicates_removed, report.guest_share) == (2, 1 / 3)


def test_failed_strict_load_leaves_table_unchanged(warehouse, folder):
    write_csv(folder, "2021-02-08.csv", make_csv_line("1"))
    warehouse.load_folder(str(folder), strict=True)
    write_csv(
        folder, "2021-02-09.csv", make_csv_line("2"), make_csv_line(customer="seven")
    )
    with pytest.raises(MalformedInput, match=r"2021-02-09.csv, line 3 \(customer_id\)"):
        warehouse.load_folder(str(folder), strict=True)
    assert bag(warehouse.read(STAGING), "invoice_no") == {("1",): 1}


def test_rejects_only_file_with_malformed_line(spark, tmp_path):
    source = make_deliveries(
        spark,
        ("2021-02-08.csv", HEADER, [make_csv_line("1"), "", make_csv_line("1")]),
        (
            "2021-02-09.csv",
            HEADER,
            [make_csv_line("2"), "", make_csv_line(price="free")],
        ),
    )
    target = Table(spark, f"{tmp_path}/rows")
    failures = Table(spark, f"{tmp_path}/failures")
    results_df = load_valid_files(source, target, failures)
    assert set(bag(results_df)) == {
        ("2021-02-08.csv", 2, 0, None, True, 2),
        ("2021-02-09.csv", 2, 1, 4, False, 0),
    }
    assert bag(target.read(), "invoice_no") == {("1",): 2}
    assert bag(failures.read(), "file_name", "line_no", "reason") == {
        ("2021-02-09.csv", 4, "unit_price"): 1
    }


def test_blank_line_in_crlf_file_is_not_counted(spark, tmp_path):
    source = make_deliveries(
        spark,
        (
            "2021-02-08.csv",
            HEADER + "\r",
            [make_csv_line("1") + "\r", "\r", make_csv_line("2") + "\r"],
        ),
    )
    results_df = load_valid_files(
        source, Table(spark, f"{tmp_path}/rows"), Table(spark, f"{tmp_path}/failures")
    )
    assert bag(results_df, "n_lines", "accepted", "n_stored") == {(2, True, 2): 1}


def test_malformed_lines_are_numbered_across_ranges(spark):
    malformed_line_nos = (2, 4000, 9001)
    source = make_deliveries(
        spark,
        ("other.csv", "foo,bar", ["unwanted"]),
        (
            "2021-02-08.csv",
            HEADER,
            [
                "cut short" if line_no in malformed_line_nos else make_csv_line()
                for line_no in range(2, 9002)
            ],
        ),
    ).with_valid_header()
    parsed = ParsedLines.of(source)
    assert parsed.lines.count() == 9000
    assert sorted(
        row.line_no for row in parsed.malformed(source.files).collect()
    ) == list(malformed_line_nos)
