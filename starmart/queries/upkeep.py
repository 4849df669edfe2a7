"""Warehouse maintenance: incremental loads, file withdrawal, storage cleanup and publishing."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_amounts, total
from starmart.incremental.base import apply_batches
from starmart.operators.changes import count_changes
from starmart.operators.frames import combine_single_rows, union_by_name
from starmart.operators.repeats import count_keys
from starmart.operators.star import FACT, STAGING
from starmart.plans.publishing import PUBLISHED_TABLES, publish
from starmart.plans.runs import RunResult, run_daily
from starmart.plans.warehouse import Warehouse, build_warehouse
from starmart.queries.definitions import (
    ALL_ROWS,
    LINE_COLUMN_LIST,
    FILE_CTES,
    sum_money_sql,
    build_star_ctes,
    sum_bigint_sql,
)
from starmart.queries.quality import STANDARD_FAILURES
from starmart.sources.deliveries import Deliveries
from starmart.sources.inputs import invoice_lines, read_input, create_report_df
from starmart.sources.scratch import new_target_path

# Delivery cutoff time for each run. The last run finds no new files.
RUN_TIMES = (datetime(2021, 4, 10), datetime(2021, 4, 11), datetime.max, datetime.max)

WITHDRAWN_FILES = ("2020-03-12.csv", "2020-07-15.csv", "2021-01-09.csv")

_RUN_SCHEMA = (
    "run_no int, n_new_files bigint, n_new_malformed bigint, n_new_rows_raw bigint, n_rows_added bigint, "
    "n_facts bigint, n_keys bigint, n_customers bigint, total_orders bigint, n_products bigint, "
    "total_times_sold bigint, n_days bigint, net_revenue decimal(28,2), passed boolean"
)
_DATA_FILE_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}


def _table_sql(name: str, source: str) -> str:
    columns = (
        f"{LINE_COLUMN_LIST}, source_file, is_cancellation FROM lines"
        if name == STAGING
        else f"* FROM {name}"
    )
    return f"(WITH {build_star_ctes(source)} SELECT {columns})"


def incremental_daily_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Run the daily job incrementally for each cutoff in ``run_times`` and return one summary row per run.

    Each run parses only new files and produces the same tables as a full refresh. Its summary row contains the load
    counts and the table metrics after the run.
    """
    source, target = Deliveries.from_tables(spark, data_dir), target or new_target_path(
        spark, "warehouse"
    )
    reports = [
        {
            "run_no": run_no,
            **_get_run_metrics(
                run_daily(source.before(run_time), None, target, incremental=True)
            ),
        }
        for run_no, run_time in enumerate(run_times, 1)
    ]
    return create_report_df(spark, reports, _RUN_SCHEMA)


def _get_run_metrics(run: RunResult) -> dict:
    read_table = run.warehouse.read
    revenue = sum_amounts(F.when(~F.col("is_cancellation"), F.col("line_amount")))
    metrics_df = combine_single_rows(
        count_keys(read_table(FACT), "order_line_id").select("n_keys"),
        read_table(FACT).agg(revenue.alias("net_revenue")),
        read_table("dim_customers").agg(total("n_orders").alias("total_orders")),
        read_table("dim_products").agg(total("n_times_sold").alias("total_times_sold")),
    )
    return metrics_df.first().asDict() | {
        "n_new_files": run.load.n_files,
        "n_new_malformed": run.load.n_malformed,
        "n_new_rows_raw": run.load.n_rows_raw,
        "n_rows_added": run.load.n_rows_loaded,
        "n_facts": run.mart_rows[FACT],
        "n_customers": run.mart_rows["dim_customers"],
        "n_products": run.mart_rows["dim_products"],
        "n_days": run.mart_rows["dim_date"],
        "passed": run.verdict.passed,
    }


def _full_run_sql(run_no: int, run_time: datetime) -> str:
    delivered_files_sql = (
        f"(SELECT file_name FROM held WHERE delivered_at < '{run_time}')"
    )
    return f"""(
WITH seen_rows AS (FROM held_rows WHERE source_file IN {delivered_files_sql}), {build_star_ctes("seen_rows")}
SELECT {run_no} AS run_no, (SELECT count(*) FROM {delivered_files_sql}) AS n_new_files,
       (SELECT count(reason) FROM held_lines WHERE source_file IN {delivered_files_sql}) AS n_new_malformed,
       (SELECT count(*) FROM seen_rows) AS n_new_rows_raw, count(*) AS n_rows_added, count(*) AS n_facts,
       count(DISTINCT order_line_id) AS n_keys, (SELECT count(*) FROM dim_customers) AS n_customers,
       (SELECT {sum_bigint_sql("n_orders")} FROM dim_customers) AS total_orders,
       (SELECT count(*) FROM dim_products) AS n_products,
       (SELECT {sum_bigint_sql("n_times_sold")} FROM dim_products) AS total_times_sold,
       (SELECT count(*) FROM dim_date) AS n_days, {sum_money_sql("line_amount", "NOT is_cancellation")} AS net_revenue,
       (SELECT max(failures) = 0 FROM ({STANDARD_FAILURES})) AS passed
FROM fact_order_lines)"""


_INCREMENTAL_METRICS = (
    "n_new_files",
    "n_new_malformed",
    "n_new_rows_raw",
    "n_rows_added",
)

INCREMENTAL_RUNS_SQL = f"""
WITH {FILE_CTES}
SELECT * REPLACE ({", ".join(f"{name} - lag({name}, 1, 0) OVER (ORDER BY run_no) AS {name}" for name in _INCREMENTAL_METRICS)})
FROM ({" UNION ALL ".join(_full_run_sql(*run) for run in enumerate(RUN_TIMES, 1))})"""


def withdraw_day_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    file_names: Sequence[str] = WITHDRAWN_FILES,
) -> DataFrame:
    """Build the warehouse, remove the rows loaded from the given files, and count the changes per table.

    A line that also appears in another file is retained and attributed to that file. An updated row counts as both
    removed and added.
    """
    warehouse = build_warehouse(
        invoice_lines(spark, data_dir), target or new_target_path(spark, "warehouse")
    )
    before = warehouse.models()
    warehouse.withdraw(file_names)
    after = warehouse.models()
    return union_by_name(
        _count_table_changes(name, before[name], after[name])
        for name in PUBLISHED_TABLES
    )


def _count_table_changes(
    name: str, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    group_columns = ["invoice_date"] if name in (STAGING, FACT) else []
    return count_changes(before_df, after_df, group_columns).select(
        F.lit(name).alias("table_name"), "*"
    )


WITHDRAWAL_CHANGES_SQL = " UNION ALL ".join(
    f"""(
WITH old AS {_table_sql(name, "invoice_lines")},
     new AS {_table_sql(name, f"(FROM invoice_lines WHERE source_file NOT IN {WITHDRAWN_FILES})")}
SELECT '{name}' AS table_name, (SELECT count(*) FROM old) AS n_rows_before, (SELECT count(*) FROM new) AS n_rows_after,
       (SELECT count(*) FROM (FROM old EXCEPT ALL FROM new)) AS n_removed,
       (SELECT count(*) FROM (FROM new EXCEPT ALL FROM old)) AS n_added)"""
    for name in PUBLISHED_TABLES
)


def reclaim_warehouse_storage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the warehouse, merge the incoming batches, rebuild the marts, then compact and vacuum the tables.

    Returns one row per table with file counts and sizes before and after maintenance, the table's row count, and the
    row count across all files remaining on disk.
    """
    warehouse = build_warehouse(
        invoice_lines(spark, data_dir), target or new_target_path(spark, "warehouse")
    )
    apply_batches(warehouse.staging, read_input(spark, data_dir, "incoming_lines"))
    warehouse.build_marts()
    stats_before = {
        row.table_name: row
        for row in union_by_name(
            _get_file_stats(warehouse, name) for name in PUBLISHED_TABLES
        ).collect()
    }
    warehouse.maintain(keep_versions=0, max_folders=1)

    def build_storage_report(name: str) -> DataFrame:
        on_disk_df = (
            spark.read.schema("any int")
            .options(**_DATA_FILE_READ_OPTIONS)
            .parquet(warehouse.folder / name)
        )
        return combine_single_rows(
            _get_file_stats(warehouse, name),
            warehouse.read(name).agg(F.count("*").alias("n_rows")),
            on_disk_df.agg(F.count("*").alias("n_rows_on_disk")),
        ).select(
            "table_name",
            "n_rows",
            "n_rows_on_disk",
            F.lit(stats_before[name].n_files).cast("bigint").alias("n_files_before"),
            F.lit(stats_before[name].n_bytes).cast("bigint").alias("n_bytes_before"),
            F.col("n_files").alias("n_files_after"),
            F.col("n_bytes").alias("n_bytes_after"),
        )

    return union_by_name(map(build_storage_report, PUBLISHED_TABLES))


def _get_file_stats(warehouse: Warehouse, name: str) -> DataFrame:
    files_df = (
        warehouse.spark.read.format("binaryFile")
        .options(**_DATA_FILE_READ_OPTIONS)
        .load(warehouse.folder / name)
    )
    return files_df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("n_files"),
        total("length").alias("n_bytes"),
    )


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build and publish the warehouse, repeat with the incoming lines added, and profile the output as plain Parquet.

    Returns row and null counts per table and column. Tables are written under ``published`` in the target directory.
    """
    target = target or new_target_path(spark, "warehouse")
    raw_df = invoice_lines(spark, data_dir)
    for input_df in (
        raw_df,
        raw_df.unionByName(
            read_input(spark, data_dir, "incoming_lines").drop("batch_no")
        ),
    ):
        warehouse = build_warehouse(input_df, target)
        table_paths = publish(warehouse, f"{target}/published", database)

    def profile_table(name: str) -> DataFrame:
        columns = warehouse.read(name).columns
        null_counts = (F.count_if(F.isnull(column)).alias(column) for column in columns)
        counts_df = spark.read.parquet(table_paths[name]).agg(
            F.count("*").alias("n_rows"), *null_counts
        )
        profile_df = counts_df.unpivot("n_rows", columns, "column_name", "n_null")
        return profile_df.select(
            F.lit(name).alias("table_name"), "column_name", "n_rows", "n_null"
        )

    return union_by_name(map(profile_table, PUBLISHED_TABLES))


PUBLISHED_PROFILE_SQL = " UNION ALL ".join(
    f"""(
SELECT '{name}' AS table_name, column_name, n_rows, n_rows - n_filled AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {_table_sql(name, ALL_ROWS)})
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE n_rows))))"""
    for name in PUBLISHED_TABLES
)
