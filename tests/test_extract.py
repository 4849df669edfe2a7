"""Landing delivered files. The error pages and broken lines are made up for the tests."""

from datetime import date

import pytest

from starmart.plans.extract import land_days, land_range
from starmart.settings import MIN_BLOCK_ROWS
from starmart.sources.day_files import resolve_requested_days
from starmart.sources.deliveries import Deliveries
from starmart.sources.files import Folder
from tests.support import HEADER, make_csv_line, make_deliveries, write_csv

MONDAY, TUESDAY, WEDNESDAY = (date(2021, 2, day) for day in (8, 9, 10))


def content(header, lines):
    return "".join(f"{text}\n" for text in (header, *lines)).encode()


def read_landed_files(folder):
    return {path.name: path.read_bytes() for path in folder.glob("*.csv")}


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_files_are_landed_byte_for_byte(spark, tmp_path, monkeypatch, can_concatenate):
    monkeypatch.setattr(Folder, "can_concatenate", lambda self: can_concatenate)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MIN_BLOCK_ROWS.name, "100")
    files = [
        (
            "2021-02-08.csv",
            f" {HEADER}\t",
            [
                "",
                ' "unclosed, é\U0001f3fa ',
                make_csv_line(),
                make_csv_line() + "\r",
                "",
            ],
        ),
        ("2021-02-09.csv", HEADER, [make_csv_line(str(i)) for i in range(3000)]),
        ("2021-02-10.csv", HEADER, []),
    ]
    results = land_days(make_deliveries(session, *files), None, str(tmp_path))
    assert read_landed_files(tmp_path) == {
        name: content(header, lines) for name, header, lines in files
    }
    assert [(result.n_lines, result.n_bytes) for result in results] == [
        (len(f[2]), len(content(*f[1:]))) for f in files
    ]
    assert not list(tmp_path.glob("_work-*"))


def test_missing_and_rejected_days_are_logged_without_aborting(spark, tmp_path, caplog):
    source = make_deliveries(
        spark,
        ("2021-02-08.csv", "foo,bar", ["1,2"]),
        ("2021-02-10.csv", HEADER, [make_csv_line()]),
    )
    results = land_range(source, MONDAY, WEDNESDAY, str(tmp_path))
    assert [result.status for result in results] == ["rejected", "missing", "landed"]
    assert list(read_landed_files(tmp_path)) == ["2021-02-10.csv"]
    assert "2021-02-08" in caplog.text and "2021-02-09" in caplog.text


def test_replacing_existing_file_requires_overwrite_and_valid_delivery(spark, tmp_path):
    name = "2021-02-08.csv"
    original = [make_csv_line("1")]
    corrected = [make_csv_line("2")]
    source = make_deliveries(
        spark,
        (name, None, []),
        (name, HEADER, original),
        (name, HEADER, corrected),
        (name, "<html>", []),
    )

    def run_extract(overwrite):
        (result,) = land_days(source, [MONDAY, MONDAY], str(tmp_path), overwrite)
        return result.status, result.file_id, read_landed_files(tmp_path)[name]

    assert run_extract(overwrite=False) == ("landed", 2, content(HEADER, original))
    assert run_extract(overwrite=False) == ("kept", 2, content(HEADER, original))
    assert run_extract(overwrite=True) == ("replaced", 3, content(HEADER, corrected))
    written_at = (tmp_path / name).stat().st_mtime_ns
    assert run_extract(overwrite=True) == ("kept", 3, content(HEADER, corrected))
    assert (tmp_path / name).stat().st_mtime_ns == written_at


def test_drop_folder_is_landed_unchanged_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    drop_dir = tmp_path / "drop"
    landing_dir = tmp_path / "landing"
    write_csv(
        drop_dir,
        "2021-02-08.csv",
        *(make_csv_line(str(i)) for i in range(200)),
        "",
        line_end="\r\n",
    )
    write_csv(drop_dir, "2021-02-09.csv", "1,2", header="foo,bar")
    write_csv(drop_dir, "2021-02-10.csv", make_csv_line())
    days = [MONDAY, TUESDAY]
    results = land_days(
        Deliveries.from_folder(session, str(drop_dir), days), days, str(landing_dir)
    )
    assert [result.status for result in results] == ["landed", "rejected"]
    assert read_landed_files(landing_dir) == {
        "2021-02-08.csv": read_landed_files(drop_dir)["2021-02-08.csv"]
    }


def test_days_are_requested_as_a_range_a_list_or_both():
    assert resolve_requested_days(MONDAY, TUESDAY, [WEDNESDAY, MONDAY]) == [
        MONDAY,
        TUESDAY,
        WEDNESDAY,
    ]
    assert resolve_requested_days(TUESDAY, MONDAY) == []
    with pytest.raises(ValueError):
        resolve_requested_days(MONDAY)


@pytest.mark.parametrize(
    ("stopped_at", "held_id"), [("_receipts.json", 2), ("2021-02-08.csv", 1)]
)
def test_receipt_matches_landed_file_after_crash(
    spark, tmp_path, monkeypatch, stopped_at, held_id
):
    source = make_deliveries(
        spark,
        ("2021-02-08.csv", HEADER, [make_csv_line("1")]),
        ("2021-02-08.csv", HEADER, [make_csv_line("2")]),
    )
    land_days(source, None, str(tmp_path))
    original_publish = Folder.publish

    def publish_or_fail(folder, temp_path, name):
        if name == stopped_at:
            raise InterruptedError
        original_publish(folder, temp_path, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", publish_or_fail)
        land_days(source, None, str(tmp_path), overwrite=True)
    (result,) = land_days(source, None, str(tmp_path))
    assert (result.status, result.file_id, result.n_lines) == ("kept", held_id, 1)
    assert read_landed_files(tmp_path) == {
        "2021-02-08.csv": content(HEADER, [make_csv_line(str(held_id))])
    }
