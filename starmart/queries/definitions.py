"""Shared expressions and common table expressions (CTEs) for the DuckDB SQL queries."""

from starmart.schemas import CSV_HEADER, LINE_COLUMNS

LINE_COLUMN_LIST = ", ".join(LINE_COLUMNS)
IS_CANCELLATION_EXPR = "coalesce(starts_with(invoice_no, 'C'), false)"
AMOUNT_EXPR = "round(quantity::DECIMAL(20, 0) * unit_price, 2)"


def trim_sql(expr: str) -> str:
    whitespace = r"[\pZ\x09-\x0D\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def file_day_sql(file_name: str) -> str:
    is_day_file = rf"regexp_full_match({file_name}, '\d{{4}}-\d\d-\d\d\.csv')"
    return f"CASE WHEN {is_day_file} THEN try_cast({file_name}[:10] AS DATE) END"


def sum_money_sql(expr: str = "amount", condition: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)::DECIMAL(28, 2)"


def sum_bigint_sql(expr: str, condition: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)::BIGINT"


def latest(expr: str) -> str:
    not_null = f"{expr} IS NOT NULL AND invoice_date IS NOT NULL"
    return f"first({expr} ORDER BY invoice_date DESC, {expr} DESC) FILTER ({not_null})"


def date_range_sql(start: str, end: str) -> str:
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE"


def build_star_ctes(source: str = "invoice_lines") -> str:
    """Build the CTEs for ``lines``, ``sales`` and the star schema models from a relation of raw rows."""
    return f"""
lines AS (
    SELECT * REPLACE ({trim_sql("description")} AS description),
           {IS_CANCELLATION_EXPR} AS is_cancellation, {AMOUNT_EXPR} AS amount, invoice_date::DATE AS date_day
    FROM (SELECT {LINE_COLUMN_LIST}, min(source_file) AS source_file FROM {source} GROUP BY ALL)),
sales AS (SELECT * FROM lines WHERE NOT is_cancellation),
stage_lines AS (
    SELECT *, md5(invoice_no || stock_code || strftime(invoice_date, '%Y-%m-%d %H:%M:%S') || line_seq) AS order_line_id
    FROM (SELECT invoice_no, stock_code, description, quantity, invoice_date, date_day AS invoice_date_day, unit_price,
                 customer_id, country, is_cancellation, amount::DECIMAL(18, 2) AS line_amount,
                 row_number() OVER same_key AS line_seq
          FROM lines
          WINDOW same_key AS (PARTITION BY invoice_no, stock_code, invoice_date
                              ORDER BY unit_price, quantity, description, customer_id, country))),
fact_order_lines AS (
    SELECT order_line_id, invoice_no, stock_code, coalesce(customer_id::TEXT, 'UNKNOWN') AS customer_id,
           invoice_date::DATE AS date_day, invoice_date, quantity, unit_price, line_amount, is_cancellation
    FROM stage_lines),
dim_customers AS (
    SELECT coalesce(customer_id::TEXT, 'UNKNOWN') AS customer_id, {latest("country")} AS country,
           min(invoice_date) AS first_seen_at, max(invoice_date) AS last_seen_at, count(DISTINCT invoice_no) AS n_orders
    FROM lines GROUP BY lines.customer_id),
dim_products AS (
    SELECT stock_code, {latest("description")} AS description, min(unit_price) AS min_unit_price,
           max(unit_price) AS max_unit_price, count(*) AS n_times_sold
    FROM sales GROUP BY stock_code),
dim_date AS (
    SELECT date_day, year(date_day)::INT AS year, month(date_day)::INT AS month, day(date_day)::INT AS day,
           dayofweek(date_day)::INT AS day_of_week, week(date_day)::INT AS iso_week, isodow(date_day) > 5 AS is_weekend
    FROM (SELECT {date_range_sql("min(date_day)", "max(date_day)")} AS date_day FROM lines))"""


STAR_CTES = build_star_ctes()

ALL_ROWS = "(SELECT *, 0 AS batch_no FROM invoice_lines UNION ALL SELECT * FROM incoming_lines)"

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'

# ``deliveries`` adds the header cells, ``held`` selects the first valid delivery of each daily file, and ``parsed``
# parses every non-empty line using its own file's header.
FILE_CTES = rf"""
deliveries AS (
    SELECT *, cells = {list(CSV_HEADER)} AS is_valid
    FROM (SELECT *, {file_day_sql("file_name")} AS file_day,
                 coalesce([{trim_sql("cell")} FOR cell IN string_split(header_line, ',')], []) AS cells
          FROM day_files)),
held AS (
    SELECT * FROM deliveries WHERE is_valid AND file_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, file_id) = 1),
sizes AS (
    SELECT file_id, count(line_id) AS n_lines, strlen(header_line) + 1 + {sum_bigint_sql("strlen(line_text) + 1")} AS n_bytes
    FROM day_files LEFT JOIN day_file_lines USING (file_id) GROUP BY file_id, header_line),
split AS (
    SELECT *, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN
               [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM day_file_lines JOIN deliveries USING (file_id)),
texts AS (
    SELECT *, {", ".join(f"fields[list_position(cells, '{column}')] AS {column}_text" for column in CSV_HEADER)}
    FROM split WHERE line_text <> ''),
typed AS (
    SELECT *, InvoiceNo_text AS invoice_no, StockCode_text AS stock_code, Description_text AS description,
           Country_text AS country, file_name AS source_file,
           try_cast(regexp_extract(Quantity_text, '^[+-]?\d+$') AS BIGINT) AS quantity,
           try_strptime(regexp_extract(InvoiceDate_text, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
               AS invoice_date,
           try_cast(regexp_extract(UnitPrice_text, '^[+-]?\d*(\.\d{{0,4}}0*)?$') AS DECIMAL(18, 4)) AS unit_price,
           try_cast(regexp_extract(CustomerID_text, '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS customer_id
    FROM texts),
parsed AS (
    SELECT *, CASE WHEN len(fields) IS DISTINCT FROM len(cells) THEN 'fields'
                   WHEN quantity IS NULL THEN 'quantity'
                   WHEN invoice_date IS NULL AND InvoiceDate_text IS NOT NULL THEN 'invoice_date'
                   WHEN unit_price IS NULL AND UnitPrice_text IS NOT NULL THEN 'unit_price'
                   WHEN customer_id IS NULL AND CustomerID_text IS NOT NULL THEN 'customer_id' END AS reason
    FROM typed),
held_lines AS (SELECT * FROM parsed WHERE file_id IN (SELECT file_id FROM held)),
held_rows AS (SELECT {LINE_COLUMN_LIST}, source_file FROM held_lines WHERE reason IS NULL)"""
