"""Column names and types shared by all jobs. Schemas are always explicit, never inferred."""

# Maps each header field of a daily CSV file to its column name, in file order.
CSV_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
CSV_HEADER = tuple(CSV_COLUMNS)

# Deduplication key: rows that match on all of these columns are the same invoice line.
LINE_COLUMNS = tuple(CSV_COLUMNS.values())

# Not strictly unique: a product can be scanned twice on one invoice within the same second.
NATURAL_KEY = ("invoice_no", "stock_code", "invoice_date")

# A null in any of these columns makes a line incomplete. A null customer ID is valid and denotes a guest.
REQUIRED_COLUMNS = (*NATURAL_KEY, "quantity")

STAGED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "invoice_date_day",
    "unit_price",
    "customer_id",
    "country",
    "is_cancellation",
    "line_amount",
    "line_seq",
    "order_line_id",
)

FACT_COLUMNS = (
    "order_line_id",
    "invoice_no",
    "stock_code",
    "customer_id",
    "date_day",
    "invoice_date",
    "quantity",
    "unit_price",
    "line_amount",
    "is_cancellation",
)

PRICE_TYPE = "decimal(18,4)"
LINE_AMOUNT_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(28,2)"

RAW_LINES_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    f"unit_price {PRICE_TYPE}, customer_id bigint, country string, source_file string"
)

INPUT_SCHEMAS = {
    "invoice_lines": RAW_LINES_SCHEMA,
    "incoming_lines": f"{RAW_LINES_SCHEMA}, batch_no int",
    "day_files": "file_id bigint, file_name string, delivered_at timestamp_ntz, header_line string",
    "day_file_lines": "line_id bigint, file_id bigint, line_text string",
    "holidays": "holiday_date date, country string, holiday_name string",
    "quality_rules": (
        "rule_id bigint, model_name string, column_name string, test_kind string, "
        "parent_model string, parent_column string, skip_cancellations boolean"
    ),
}
