"""End-to-end CLI tests, from CSV ingestion to query results."""

import json

import pytest

from starmart.cli import main
from tests.support import make_csv_line, write_csv


@pytest.fixture
def starmart(spark, capsys):
    def run_cli(*args):
        return main([str(arg) for arg in args]), capsys.readouterr().out

    return run_cli


def test_pipeline_steps_run_individually(starmart, tmp_path):
    csv_dir = tmp_path / "drop"
    warehouse_dir = tmp_path / "warehouse"
    write_csv(
        csv_dir,
        "2021-02-08.csv",
        make_csv_line("1"),
        make_csv_line("1"),
        make_csv_line("2", quantity="10"),
    )

    assert starmart("load", warehouse_dir)[0] == 1
    _, extract_output = starmart(
        "extract",
        warehouse_dir,
        "--csv-folder",
        csv_dir,
        "--first",
        "2021-02-07",
        "--last",
        "2021-02-08",
    )
    assert [day["status"] for day in json.loads(extract_output)] == [
        "missing",
        "landed",
    ]
    assert json.loads(starmart("load", warehouse_dir)[1])["n_duplicates_removed"] == 1
    assert starmart("test", warehouse_dir)[0] == 1
    assert json.loads(starmart("build", warehouse_dir)[1])["fact_order_lines"] == 2
    assert starmart("test", warehouse_dir)[0] == 0
    assert (
        "40.80"
        in starmart(
            "sql", warehouse_dir, "SELECT sum(line_amount) FROM fact_order_lines"
        )[1]
    )
    assert "JUG" in starmart("preview", warehouse_dir, "dim_products")[1]


def test_run_fails_on_data_quality_failure(starmart, tmp_path):
    write_csv(tmp_path / "drop", "2021-02-08.csv", make_csv_line(time=""))
    exit_code, output = starmart(
        "run", tmp_path / "warehouse", "--csv-folder", tmp_path / "drop"
    )
    assert exit_code == 1
    assert "invoice_date" in {
        test["column_name"] for test in json.loads(output)["failed_tests"]
    }


def test_builtin_query_writes_to_output_directory(
    starmart, spark, small_data, tmp_path
):
    assert (
        starmart(
            "query", "column_profile", small_data, "--output", tmp_path / "profile"
        )[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 8
