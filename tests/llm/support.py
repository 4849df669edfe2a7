"""Shared test data and reference implementations for the corpus tests. All texts in these tests are synthetic."""

import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from starmart.sources.inputs import create_report_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One",
    " two  words ",
    "tab\tvertical\vfeed\freturn\r\nend\n",
    "no\u00a0break \u2003 wide\u3000 spaces\u2028 and ▁ signs▁ here",
    "ÄÖÜ äöü İı K ſ ΟΔΟΣ é e\u0301 \u0301x",
    "日本語のテキスト。 😀 emoji\x00nul \x1f\x7f \ufffd",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b it's 12,345.67",
    "x" * 300 + " " * 40 + "y\n \n  z",
]


def make_df(spark, rows, schema):
    columns = StructType.fromDDL(schema).names
    return create_report_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def read_table_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(rng, n_words, vocab_size=5000):
    """Generate lines of random synthetic words, each line ending in a period."""
    words = [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]
    return "\n".join(
        " ".join(words[start : start + 20]) + "." for start in range(0, n_words, 20)
    )


def run_duckdb_query(data_dir, table, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
        return connection.sql(sql).to_arrow_table()
