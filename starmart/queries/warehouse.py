"""Queries that build individual star schema models or the full warehouse."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import calendar, cleaning, dimensions, staging, statistics
from starmart.operators.star import (
    FACT,
    STAGED,
    STAGING,
    run_sql,
    join_fact_to_dimensions,
    build_star_models,
)
from starmart.plans.load import store_lines
from starmart.plans.runs import PipelineRun, run_daily, run_from_rows
from starmart.plans.warehouse import Warehouse, build_warehouse
from starmart.queries.definitions import (
    LINE_COLUMN_LIST,
    FILE_CTES,
    STAR_CTES,
    sum_money_sql,
    build_star_ctes,
)
from starmart.queries.quality import STANDARD_FAILURES
from starmart.sources.deliveries import Deliveries
from starmart.sources.files import Folder
from starmart.sources.inputs import invoice_lines, read_input
from starmart.sources.scratch import new_target_path

TRADE_BY_WEEKDAY_AND_HOUR = """
    SELECT day_of_week, hour(invoice_date) AS hour_of_day, is_weekend, count(*) AS n_lines,
           count(DISTINCT invoice_no) AS n_invoices, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(28, 2)) AS revenue
    FROM fact_order_lines JOIN dim_date USING (date_day)
    WHERE NOT is_cancellation
    GROUP BY ALL"""

FACT_TOTALS_BY_DAY = """
    SELECT date_day, sum(n_lines) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
           count(DISTINCT customer_id) AS n_customers, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount
    FROM (SELECT date_day, invoice_no, customer_id, count(*) AS n_lines, sum(line_amount) AS amount
          FROM fact_order_lines GROUP BY ALL)
    GROUP BY date_day"""


def _get_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target or new_target_path(spark, "warehouse"))


def _write_and_read_model(
    model_df: DataFrame, name: str, target: str | None
) -> DataFrame:
    table = _get_warehouse(model_df.sparkSession, target).table(name)
    table.replace(model_df)
    return table.read()


def clean_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated lines, each with its earliest source file, and report the number of duplicates removed.

    Descriptions are trimmed only after deduplication. Cancellations are flagged but kept.
    """
    raw_df = invoice_lines(spark, data_dir)
    table = _get_warehouse(spark, target).table("clean_lines")
    store_lines(
        cleaning.clean_lines(cleaning.group_by_checkout(raw_df).cluster(raw_df)), table
    )
    return table.read()


CLEAN_LINES_SQL = f"WITH {STAR_CTES} SELECT {LINE_COLUMN_LIST}, source_file, is_cancellation FROM lines"


def stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines with their date, amount, sequence number and surrogate key.

    The key includes the sequence number because the export has no line number and the natural key is not unique.
    """
    return staging.stage_lines(staging.staging_lines(invoice_lines(spark, data_dir)))


STAGE_LINES_SQL = f"WITH {STAR_CTES} SELECT * FROM stage_lines"


def dim_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension.

    One row per customer with the latest country, first and last invoice times and invoice count. All guests map to the
    ``UNKNOWN`` member, so every fact row has a matching customer.
    """
    return _write_and_read_model(
        dimensions.dim_customers(invoice_lines(spark, data_dir)),
        "dim_customers",
        target,
    )


DIM_CUSTOMERS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customers"


def dim_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the product dimension.

    One row per stock code that was ever sold, with its latest description, price range and number of sale lines.
    """
    lines_df = cleaning.get_distinct_lines(invoice_lines(spark, data_dir))
    return _write_and_read_model(
        dimensions.dim_products(lines_df), "dim_products", target
    )


DIM_PRODUCTS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_products"


def dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the date dimension.

    One row per day from the first invoice to the last, so daily reports have no gaps. Days of the week are numbered
    from 0 (Sunday), and weeks follow ISO 8601.
    """
    return _write_and_read_model(
        calendar.dim_date(invoice_lines(spark, data_dir)), "dim_date", target
    )


DIM_DATE_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_date"


def fact_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the fact table.

    One row per line, including cancellations, with its amount, surrogate key and foreign keys to the three dimensions.
    """
    warehouse = _get_warehouse(spark, target)
    warehouse.build_facts_from(invoice_lines(spark, data_dir))
    return warehouse.read(FACT)


FACT_ORDER_LINES_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_order_lines"


def fiscal_holiday_calendar(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the per-country calendar of fiscal periods, holidays and business days.

    The fiscal year starts on 1 April and is labelled with its starting year. A business day is a weekday that is not a
    holiday in that country.
    """
    calendar_df = calendar.build_fiscal_holiday_calendar(
        invoice_lines(spark, data_dir), read_input(spark, data_dir, "holidays")
    )
    return _write_and_read_model(calendar_df, "dim_country_days", target)


FISCAL_HOLIDAY_CALENDAR_SQL = f"""
WITH {STAR_CTES}
SELECT c.country, date_day, (year - (month < 4)::INT)::INT AS fiscal_year,
       ((month + 8) % 12 // 3 + 1)::INT AS fiscal_quarter, ((month + 8) % 12 + 1)::INT AS fiscal_month,
       count(holiday_date) > 0 AS is_holiday, min(holiday_name) AS holiday_name,
       NOT (is_weekend OR is_holiday) AS is_business_day
FROM (SELECT country, unnest((SELECT list(date_day) FROM dim_date)) AS date_day
      FROM (SELECT DISTINCT country FROM lines WHERE country IS NOT NULL)) c
JOIN dim_date USING (date_day) LEFT JOIN holidays h ON h.country = c.country AND holiday_date = date_day
GROUP BY c.country, date_day, year, month, is_weekend"""


def build_star_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and write the full star schema, and return the row and distinct key counts of each model.

    The models can then be queried by name in ``spark.sql``. Fewer keys than rows indicates null or duplicate keys.
    """
    warehouse = build_warehouse(
        invoice_lines(spark, data_dir), target or new_target_path(spark, "warehouse")
    )
    return statistics.compute_model_sizes(warehouse.models())


MODEL_SIZES_SQL = f"""
WITH {STAR_CTES}
SELECT 'stage_lines' AS model_name, count(*) AS n_rows, count(DISTINCT order_line_id) AS n_keys FROM stage_lines
UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_id) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), count(DISTINCT stock_code) FROM dim_products
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_day) FROM dim_date
UNION ALL SELECT 'fact_order_lines', count(*), count(DISTINCT order_line_id) FROM fact_order_lines"""


def star_join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the fact table to the customer, product and date dimensions.

    Returns a wide, denormalized table for BI tools. Attributes are null where a dimension has no matching key.
    """
    warehouse = _get_warehouse(spark, None)
    warehouse.load_rows(invoice_lines(spark, data_dir))
    models = warehouse.models(
        warehouse.build_marts(["dim_customers", "dim_products", "dim_date"])
    )
    # The fact table is read only once, so there is no need to materialize it.
    return join_fact_to_dimensions(
        models | {FACT: staging.fact_order_lines(models[STAGED])}
    )


STAR_JOIN_SQL = f"""
WITH {STAR_CTES}
SELECT order_line_id, invoice_no, stock_code, customer_id, date_day, line_amount, is_cancellation,
       country AS customer_country, n_orders, description, n_times_sold, iso_week, is_weekend
FROM fact_order_lines
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (stock_code)
LEFT JOIN dim_date USING (date_day)"""


def warehouse_sql_query(
    spark: SparkSession,
    data_dir: str,
    query: str = TRADE_BY_WEEKDAY_AND_HOUR,
    target: str | None = None,
) -> DataFrame:
    """Run a SQL query against the models. The default query reports sales by day of week and hour.

    The query can reference ``staging_lines``, ``stage_lines`` and the four marts. With a ``target``, it runs against
    the warehouse at that path, which is built first if missing, and date filters benefit from partition pruning.
    Without one, nothing is written and only the data the query needs is computed.
    """
    raw_df = invoice_lines(spark, data_dir)
    if target is None:
        return run_sql(build_star_models(raw_df), query)
    warehouse = Warehouse(spark, target)
    return (
        warehouse
        if warehouse.table(STAGING).exists()
        else build_warehouse(raw_df, target)
    ).sql(query)


TRADE_BY_WEEKDAY_AND_HOUR_SQL = f"""
WITH {STAR_CTES}
SELECT dayofweek(date_day)::INT AS day_of_week, hour(invoice_date)::INT AS hour_of_day,
       isodow(date_day) > 5 AS is_weekend, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       {sum_money_sql()} AS revenue
FROM sales WHERE date_day IS NOT NULL GROUP BY ALL"""


def preview_fact_table(
    spark: SparkSession, data_dir: str, target: str | None = None, n_rows: int = 10
) -> DataFrame:
    """Build the fact table and return a preview of up to ``n_rows`` rows."""
    warehouse = _get_warehouse(spark, target)
    warehouse.build_facts_from(invoice_lines(spark, data_dir))
    return warehouse.preview(FACT, n_rows)


def run_statistics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """The figures of a full run, also stored as ``run_statistics.json``.

    One row: what was read, loaded and removed, the sizes of the dimensions, and the trade. ``net_revenue`` leaves
    cancellations out rather than subtracting them.
    """
    metrics_df = statistics.run_statistics(invoice_lines(spark, data_dir))
    folder = Folder(spark, target or new_target_path(spark, "statistics"))
    folder.publish_text(
        "run_statistics.json", metrics_df.select(F.to_json(F.struct("*"))).first()[0]
    )
    return spark.read.schema(metrics_df.schema).json(folder / "run_statistics.json")


_RUN_METRIC_EXPRS = f"""
       (SELECT count(*) FROM dim_customers) AS n_customers, (SELECT count(*) FROM dim_products) AS n_products,
       (SELECT count(*) FROM dim_date) AS n_days, count(DISTINCT country) AS n_countries,
       count(*) FILTER (is_cancellation) AS n_cancellations, {sum_money_sql("amount", "NOT is_cancellation")} AS net_revenue"""

RUN_STATISTICS_SQL = f"""
WITH {STAR_CTES}
SELECT (SELECT count(*) FROM invoice_lines) AS n_rows_raw, count(*) AS n_rows_loaded,
       (SELECT count(*) FROM invoice_lines) - count(*) AS n_duplicates_removed,
       (SELECT count(DISTINCT source_file) FROM invoice_lines) AS n_source_files, {_RUN_METRIC_EXPRS}
FROM lines"""


def daily_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    days: Iterable[date] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the daily pipeline end to end and return a single summary row.

    Lands the files for ``days`` (all delivered days by default), reloads the staging table from all landed files,
    rebuilds the marts and runs the standard data quality tests. If a test fails, ``passed`` is false and the tables are
    kept for inspection.
    """
    run = run_daily(
        Deliveries.from_tables(spark, data_dir),
        days,
        target or new_target_path(spark, "warehouse"),
        run_id,
    )
    counts = {
        "n_files": run.load.n_files,
        "n_malformed": run.load.n_malformed,
        "n_rows_raw": run.load.n_rows_raw,
        "n_rows_loaded": run.load.n_rows_loaded,
        "n_facts": run.mart_rows[FACT],
        "n_customers": run.mart_rows["dim_customers"],
        "n_products": run.mart_rows["dim_products"],
        "n_days": run.mart_rows["dim_date"],
    }
    return statistics.compute_sales_metrics(run.warehouse.read(STAGING)).select(
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        "n_countries",
        "n_cancellations",
        "net_revenue",
        F.lit(run.verdict.passed).alias("passed"),
    )


DAILY_RUN_SQL = f"""
WITH {FILE_CTES}, {build_star_ctes("held_rows")}
SELECT (SELECT count(*) FROM held) AS n_files, (SELECT count(reason) FROM held_lines) AS n_malformed,
       (SELECT count(*) FROM held_rows) AS n_rows_raw, count(*) AS n_rows_loaded,
       (SELECT count(*) FROM fact_order_lines) AS n_facts, {_RUN_METRIC_EXPRS},
       (SELECT max(failures) = 0 FROM ({STANDARD_FAILURES})) AS passed
FROM lines"""


def resume_stopped_run(
    spark: SparkSession, data_dir: str, target: str | None = None, run_id: str = "1"
) -> DataFrame:
    """Stop a run after the load and the first mart, resume it, and return daily totals from the fact table.

    The resumed run skips the steps recorded as complete in the run journal and produces the same tables as an
    uninterrupted run.
    """
    raw_df = invoice_lines(spark, data_dir)
    target = target or new_target_path(spark, "warehouse")
    partial_run = PipelineRun(Warehouse(spark, target), run_id)
    partial_run.load_rows(raw_df)
    partial_run.build(["dim_date"])
    return run_from_rows(raw_df, target, run_id).warehouse.sql(FACT_TOTALS_BY_DAY)


FACT_TOTALS_BY_DAY_SQL = f"""
WITH {STAR_CTES}
SELECT date_day, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers, {sum_money_sql("line_amount")} AS amount
FROM fact_order_lines GROUP BY date_day"""
