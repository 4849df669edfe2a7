"""Data quality tests and diagnostic reports."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import audits, repairs, statistics
from starmart.operators.star import FACT
from starmart.plans.testing import release_valid_files
from starmart.plans.warehouse import Warehouse, build_warehouse
from starmart.queries.definitions import (
    AMOUNT_EXPR,
    IS_CANCELLATION_EXPR,
    LINE_COLUMN_LIST,
    STAR_CTES,
    sum_money_sql,
    trim_sql,
    sum_bigint_sql,
)
from starmart.schemas import LINE_COLUMNS
from starmart.sources.inputs import invoice_lines, read_input
from starmart.sources.scratch import new_target_path
from starmart.sources.tables import Table


def quality_test_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the star schema and report the failure count for each of its 19 standard tests.

    The tests cover not-null, uniqueness and referential integrity constraints. To stop on a failure, call
    ``Warehouse.test``, which returns the pass/fail result along with this report.
    """
    result = build_warehouse(
        invoice_lines(spark, data_dir), target or new_target_path(spark, "warehouse")
    ).test()
    return result.report.select(
        "model_name", "column_name", "test_kind", "failures", "status"
    )


_DIMENSION_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "stock_code",
    "dim_date": "date_day",
}
_UNIQUE_KEYS = [*_DIMENSION_KEYS.items(), ("fact_order_lines", "order_line_id")]
_NOT_NULL_COLUMNS = [
    *_UNIQUE_KEYS,
    *(("fact_order_lines", column) for column in _DIMENSION_KEYS.values()),
    *(
        ("stage_lines", column)
        for column in (
            "order_line_id",
            "invoice_no",
            "stock_code",
            "invoice_date",
            "quantity",
        )
    ),
]

STANDARD_FAILURES = "\nUNION ALL ".join(
    [
        *(
            f"SELECT '{model}' AS model_name, '{column}' AS column_name, 'not_null' AS test_kind, "
            f"count(*) - count({column}) AS failures FROM {model}"
            for model, column in _NOT_NULL_COLUMNS
        ),
        *(
            f"SELECT '{model}', '{key}', 'unique', count({key}) "
            f"FROM (SELECT {key} FROM {model} GROUP BY {key} HAVING count(*) > 1)"
            for model, key in _UNIQUE_KEYS
        ),
        *(
            f"SELECT 'fact_order_lines', '{key}', 'relationships', count({key}) "
            f"FROM fact_order_lines ANTI JOIN {model} USING ({key}) "
            f"WHERE '{key}' <> 'stock_code' OR NOT is_cancellation"
            for model, key in _DIMENSION_KEYS.items()
        ),
    ]
)

TEST_REPORT_SQL = f"WITH {STAR_CTES} SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM ({STANDARD_FAILURES})"


def run_declared_checks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the star schema and run the tests declared in the rule table.

    Return one row per rule with status ``pass``, ``fail``, or ``error`` if it cannot run. To stop on a failure, call
    ``Warehouse.test_declared``, which returns the pass/fail result along with this report.
    """
    warehouse = build_warehouse(
        invoice_lines(spark, data_dir), target or new_target_path(spark, "warehouse")
    )
    return warehouse.test_declared(read_input(spark, data_dir, "quality_rules")).report


def _unpivot_model_sql(model: str, is_cancellation_expr: str) -> str:
    """Build SQL that unpivots a model to one row per cell.

    A placeholder row of nulls, with ``is_real`` set to false, preserves the columns of an empty model.
    """
    return f"""
    SELECT '{model}' AS model_name, column_name, cell.*, cancelled, is_real FROM (
        UNPIVOT (SELECT {{'type': typeof(COLUMNS(* EXCLUDE is_real)), 'value': COLUMNS(* EXCLUDE is_real)::TEXT}},
                        {is_cancellation_expr} AS cancelled, is_real
                 FROM (SELECT *, true AS is_real FROM {model} UNION ALL BY NAME SELECT false AS is_real))
        ON COLUMNS(* EXCLUDE (cancelled, is_real)) INTO NAME column_name VALUE cell)"""


DECLARED_CHECKS_SQL = f"""
WITH {STAR_CTES},
cells AS ({_unpivot_model_sql("stage_lines", "is_cancellation")} UNION ALL {_unpivot_model_sql("fact_order_lines", "is_cancellation")}
    UNION ALL {" UNION ALL ".join(_unpivot_model_sql(model, "NULL") for model in _DIMENSION_KEYS)}),
types AS (SELECT DISTINCT model_name, column_name, type FROM cells),
runnable AS (
    SELECT r.* FROM quality_rules r JOIN types own USING (model_name, column_name)
    LEFT JOIN types parent ON (parent.model_name, parent.column_name) = (parent_model, parent_column)
    WHERE (test_kind IN ('not_null', 'unique') OR test_kind = 'relationships' AND own.type = parent.type)
      AND (NOT skip_cancellations OR r.model_name IN ('stage_lines', 'fact_order_lines'))),
tested AS (
    SELECT rule_id, test_kind, parent_model, parent_column, value, count(*) AS n
    FROM runnable JOIN cells USING (model_name, column_name)
    WHERE is_real AND NOT (skip_cancellations AND cancelled) GROUP BY ALL),
judged AS (
    SELECT rule_id, CASE test_kind WHEN 'not_null' THEN if(t.value IS NULL, n, 0)
                                   WHEN 'unique' THEN (t.value IS NOT NULL AND n > 1)::INT
                                   ELSE if(t.value IS NOT NULL AND p.value IS NULL, n, 0) END AS n_failing
    FROM tested t LEFT JOIN (SELECT DISTINCT model_name, column_name, value FROM cells) p
      ON p.model_name = parent_model AND p.column_name = parent_column AND p.value = t.value)
SELECT rule_id, failures, CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'error' END AS status
FROM quality_rules
LEFT JOIN (SELECT rule_id, {sum_bigint_sql("n_failing")} AS failures FROM runnable LEFT JOIN judged USING (rule_id) GROUP BY ALL)
USING (rule_id)"""


def quality_gated_release(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Release valid files, block files with missing values or duplicate keys, and report on every file.

    Each file is validated independently and written in full to the ``released`` or ``blocked`` table. To stop on a
    blocked file, call ``release_valid_files``, which returns the pass/fail result along with this report.
    """
    target = target or new_target_path(spark, "release")
    released_table = Table(spark, f"{target}/released")
    blocked_table = Table(spark, f"{target}/blocked")
    return release_valid_files(
        invoice_lines(spark, data_dir), released_table, blocked_table
    ).report


RELEASED_FILES_SQL = """
WITH keyed AS (
    SELECT *, invoice_no || stock_code || strftime(invoice_date, '%Y-%m-%d %H:%M:%S')
              || row_number() OVER (PARTITION BY source_file, invoice_no, stock_code, invoice_date) AS key
    FROM (SELECT DISTINCT * FROM invoice_lines))
SELECT source_file, count(*) AS n_lines, count(*) FILTER (key IS NULL OR quantity IS NULL) AS n_incomplete,
       count(DISTINCT key) FILTER (n_sharing > 1) AS n_repeated_keys, n_incomplete + n_repeated_keys = 0 AS released,
       if(released, n_lines, 0) AS n_released
FROM (SELECT *, count(*) OVER (PARTITION BY source_file, key) AS n_sharing FROM keyed) GROUP BY source_file"""


def check_not_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged lines that fail a not-null test.

    A line appears once per failed test, with the first source file that contains it.
    """
    return audits.find_incomplete_lines(invoice_lines(spark, data_dir))


INCOMPLETE_LINES_SQL = f"""
WITH {STAR_CTES}
SELECT * FROM (
    SELECT unnest([if(invoice_no IS NULL, 'invoice_no', NULL), if(stock_code IS NULL, 'stock_code', NULL),
                   if(invoice_date IS NULL, 'invoice_date', NULL), if(quantity IS NULL, 'quantity', NULL),
                   if(invoice_no || stock_code || invoice_date IS NULL, 'order_line_id', NULL)]) AS column_name,
           invoice_no, stock_code, invoice_date, quantity, source_file
    FROM lines)
WHERE column_name IS NOT NULL"""


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines missing a timestamp, country, description or price, imputed from the same invoice or product."""
    return repairs.fill_missing_values(invoice_lines(spark, data_dir))


FILLED_LINES_SQL = f"""
WITH offers AS (
    SELECT stock_code, nullif({trim_sql("description")}, '') AS description, unit_price FROM invoice_lines
    WHERE NOT {IS_CANCELLATION_EXPR} AND unit_price > 0),
gaps AS (
    SELECT *,
           (SELECT min(invoice_date) FROM invoice_lines o WHERE o.invoice_no = g.invoice_no AND g.invoice_date IS NULL
            HAVING count(DISTINCT invoice_date) = 1) AS new_date,
           (SELECT min(country) FROM invoice_lines o WHERE o.invoice_no = g.invoice_no AND g.country IS NULL
            HAVING count(DISTINCT country) = 1) AS new_country,
           (SELECT description FROM offers o WHERE o.stock_code = g.stock_code AND g.description IS NULL
            GROUP BY description ORDER BY count(description) DESC, description DESC LIMIT 1) AS new_description,
           (SELECT unit_price FROM offers o WHERE o.stock_code = g.stock_code AND g.unit_price IS NULL
            GROUP BY unit_price ORDER BY count(*) DESC, unit_price DESC LIMIT 1) AS new_price
    FROM (SELECT {LINE_COLUMN_LIST}, min(source_file) AS source_file FROM invoice_lines
          WHERE country || description || invoice_date || unit_price IS NULL GROUP BY ALL) g)
SELECT invoice_no, stock_code, coalesce(description, new_description) AS description, quantity,
       coalesce(invoice_date, new_date) AS invoice_date, coalesce(unit_price, new_price) AS unit_price, customer_id,
       coalesce(country, new_country) AS country, source_file,
       [name FOR name IN [if(new_date IS NULL, NULL, 'invoice_date'), if(new_country IS NULL, NULL, 'country'),
                          if(new_description IS NULL, NULL, 'description'), if(new_price IS NULL, NULL, 'unit_price')]
        IF name IS NOT NULL] AS filled_columns
FROM gaps"""


def check_unique_line_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys (invoice, product and timestamp) shared by more than one line."""
    return audits.find_duplicate_natural_keys(invoice_lines(spark, data_dir))


REPEATED_KEYS_SQL = f"""
WITH {STAR_CTES}
SELECT invoice_no, stock_code, invoice_date, count(*) AS n_lines, count(DISTINCT quantity) AS n_quantities,
       count(DISTINCT unit_price) AS n_prices
FROM lines WHERE invoice_no || stock_code || invoice_date IS NOT NULL GROUP BY ALL HAVING n_lines > 1"""


def check_product_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that would fail the relationship test if it did not skip cancellations."""
    return audits.find_orphan_products(invoice_lines(spark, data_dir))


PRODUCT_ORPHANS_SQL = f"""
WITH {STAR_CTES}
SELECT stock_code, count(*) AS n_lines, {sum_money_sql()} AS amount, min(invoice_date) AS first_seen_at
FROM lines ANTI JOIN dim_products USING (stock_code) WHERE stock_code IS NOT NULL GROUP BY stock_code"""


def check_incoming_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and date keys in the incoming lines that are missing from the current dimensions.

    Run this before a merge to see which dimension rows must be loaded first and how many lines reference each.
    """
    return audits.find_incoming_orphans(
        invoice_lines(spark, data_dir), read_input(spark, data_dir, "incoming_lines")
    )


INCOMING_ORPHANS_SQL = f"""
WITH {STAR_CTES},
children AS (
    SELECT coalesce(customer_id::TEXT, 'UNKNOWN') AS customer_id, if({IS_CANCELLATION_EXPR}, NULL, stock_code) AS stock_code,
           invoice_date::DATE AS date_day
    FROM (SELECT DISTINCT {LINE_COLUMN_LIST} FROM incoming_lines))
""" + "\nUNION ALL ".join(
    f"SELECT '{key}' AS column_name, {key}::TEXT AS key_value, count(*) AS n_lines "
    f"FROM children ANTI JOIN {model} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"
    for model, key in _DIMENSION_KEYS.items()
)


def inconsistent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines conflict with each other or with their cancellation flag.

    An invoice should have one customer, country and timestamp, and negative quantities if and only if it is a
    cancellation.
    """
    return audits.find_inconsistent_invoices(invoice_lines(spark, data_dir))


INCONSISTENT_INVOICES_SQL = f"""
WITH {STAR_CTES}
SELECT invoice_no, count(*) AS n_lines, count(DISTINCT [customer_id]) AS n_customers,
       count(DISTINCT [country]) AS n_countries, count(DISTINCT [invoice_date]) AS n_times,
       count(*) FILTER (sign(quantity) = if(is_cancellation, 1, -1)) AS n_wrong_sign
FROM lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING n_customers > 1 OR n_countries > 1 OR n_times > 1 OR n_wrong_sign > 0"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with outlier prices, such as those caused by a misplaced decimal point.

    A price is an outlier if it is at least five times, or at most one fifth of, the product's median price.
    """
    return audits.find_price_outliers(invoice_lines(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH {STAR_CTES}
SELECT invoice_no, stock_code, invoice_date, quantity, unit_price, median_price,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM sales
JOIN (SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
      FROM sales WHERE unit_price > 0 GROUP BY stock_code) USING (stock_code)
WHERE unit_price > 0 AND (unit_price >= 5::HUGEINT * median_price OR 5::HUGEINT * unit_price <= median_price)"""


def reconcile_raw_to_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the fact table and reconcile it with the raw rows by month to verify that only duplicates were dropped."""
    raw_df = invoice_lines(spark, data_dir)
    warehouse = Warehouse(spark, target or new_target_path(spark, "warehouse"))
    warehouse.build_facts_from(raw_df)
    return audits.reconcile(raw_df, warehouse.read(FACT))


RECONCILIATION_SQL = f"""
SELECT date_trunc('month', invoice_date)::DATE AS month_start, count(*) AS n_raw, {sum_money_sql()} AS raw_amount,
       count(*) FILTER (copy_no > 1) AS n_duplicates, {sum_money_sql("amount", "copy_no > 1")} AS duplicate_amount,
       count(*) FILTER (copy_no = 1) AS n_facts, {sum_money_sql("amount", "copy_no = 1")} AS fact_amount, true AS balanced
FROM (SELECT *, {AMOUNT_EXPR} AS amount, row_number() OVER (PARTITION BY {LINE_COLUMN_LIST}) AS copy_no FROM invoice_lines)
GROUP BY month_start"""


def duplicates_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates removed from each source file."""
    return statistics.count_duplicates_by_file(invoice_lines(spark, data_dir))


DUPLICATES_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS n_rows_raw, count(*) FILTER (copy_no > 1) AS n_repeated_within,
       count(*) FILTER (copy_no = 1 AND file_no > 1) AS n_seen_earlier,
       count(*) FILTER (copy_no = 1 AND file_no = 1) AS n_rows_loaded
FROM (SELECT source_file, row_number() OVER (PARTITION BY {LINE_COLUMN_LIST}, source_file) AS copy_no,
             dense_rank() OVER (PARTITION BY {LINE_COLUMN_LIST} ORDER BY source_file) AS file_no
      FROM invoice_lines)
GROUP BY source_file"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in each column of the cleaned lines."""
    return statistics.column_profile(invoice_lines(spark, data_dir))


COLUMN_PROFILE_SQL = f"WITH {STAR_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{column}' AS column_name, count(*) AS n_rows, n_rows - count({column}) AS n_null, "
    f"round(n_null * 10000 // nullif(n_rows, 0) * 0.01, 1)::DECIMAL(4, 1) AS pct_null, "
    f"count(DISTINCT {column}) AS n_distinct FROM lines"
    for column in LINE_COLUMNS
)
