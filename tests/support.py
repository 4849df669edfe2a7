"""Test helpers for building small inputs and comparing results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmart.schemas import CSV_HEADER, INPUT_SCHEMAS, RAW_LINES_SCHEMA
from starmart.sources.deliveries import Deliveries
from starmart.sources.inputs import create_report_df

HEADER = ",".join(CSV_HEADER)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def parse_timestamp(text):
    return text and datetime.fromisoformat(text)


def make_raw_row(
    invoice_no="1001",
    stock_code="A",
    quantity=1,
    time="2020-03-02 09:00",
    price="2.50",
    **overrides,
):
    """Build a raw row with valid defaults for unspecified fields."""
    return {
        "invoice_no": invoice_no,
        "stock_code": stock_code,
        "description": "JUG",
        "quantity": quantity,
        "invoice_date": parse_timestamp(time),
        "unit_price": price and Decimal(price),
        "customer_id": 7,
        "country": "Northland",
        "source_file": "2020-03-02.csv",
        **overrides,
    }


def make_raw_df(spark, rows):
    return create_report_df(spark, rows, RAW_LINES_SCHEMA)


def make_csv_line(
    invoice="1001",
    description="JUG",
    quantity="6",
    time="2021-02-08 08:26:00",
    price="2.55",
    customer="7",
):
    return f"{invoice},A,{description},{quantity},{time},{price},{customer},Northland"


def write_csv(directory, file_name, *lines, header=HEADER, line_end="\n"):
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_bytes(
        "".join(text + line_end for text in (header, *lines)).encode()
    )


def make_delivery_tables(*files):
    """Build day_files and day_file_lines records from (name, header, lines) tuples, delivered one minute apart."""
    indexed_files = list(enumerate(files, 1))
    file_lines = [
        (file_id, text) for file_id, (_, _, lines) in indexed_files for text in lines
    ]
    return {
        "day_files": [
            {
                "file_id": file_id,
                "file_name": name,
                "delivered_at": datetime(2021, 3, 1, 2, file_id),
                "header_line": header,
            }
            for file_id, (name, header, _) in indexed_files
        ],
        "day_file_lines": [
            {"line_id": 3 * index, "file_id": file_id, "line_text": text}
            for index, (file_id, text) in enumerate(file_lines)
        ][::-1],
    }


def make_deliveries(spark, *files):
    tables = make_delivery_tables(*files)
    return Deliveries(
        *(
            create_report_df(spark, records, INPUT_SCHEMAS[name])
            for name, records in tables.items()
        )
    )


def write_parquet(path, records, schema=RAW_LINES_SCHEMA):
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(", "))
    ]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def write_data_folder(data_dir, **tables):
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against the input tables in data_dir and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def to_records(result):
    """Convert a DataFrame or Arrow table to a list of dictionaries."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def bag(result, *columns):
    """Return a Counter of row tuples, optionally limited to the given columns, for order-independent comparison."""

    def normalize_value(value):
        return (
            round(value, 9)
            if isinstance(value, float)
            else tuple(value) if isinstance(value, list) else value
        )

    return Counter(
        tuple(normalize_value(row[name]) for name in columns or row)
        for row in to_records(result)
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
