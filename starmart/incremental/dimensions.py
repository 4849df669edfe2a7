"""Incremental dimension tables that match a full rebuild after every batch.

Rows are stored as mergeable summaries (partial aggregates). Each batch appends one per dimension member it contains,
and they are merged on read. Min, max and latest values are unaffected by duplicates, but counts would be inflated, so
a deduplication ledger ensures that each order or line is counted once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.lines import all_not_null, is_sale
from starmart.incremental.base import (
    DEFAULT_PERIOD,
    IncrementalTable,
    DeduplicationLedger,
    LineLedger,
)
from starmart.operators import dimensions
from starmart.schemas import LINE_COLUMNS
from starmart.sources.tables import BatchId, Table, WriteResult, partition_by_hash

# After this many batches of summaries have accumulated, the next batch compacts them into one row per member.
MAX_APPENDS = 16

_ORDER = ("customer_id", "invoice_no")

# Invoice numbers are sequential, so dropping the last six digits maps a batch's orders to only a few partitions.
_INVOICE_RANGE = "left(invoice_no, length(invoice_no) - 6)"


class CustomerDimension(IncrementalTable):
    """The customer dimension. A late-arriving row never overwrites the country from a newer row."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/members")
        self.orders = DeduplicationLedger(
            Table(spark, f"{path}/orders", partition_by_hash(_INVOICE_RANGE, 4096)),
            _ORDER,
        )
        self.side_tables = [self.orders.table]

    def apply(self, batch_no: BatchId, raw_df: DataFrame) -> WriteResult:
        if previous_write := self.table.applied(batch_no):
            return previous_write
        new_orders = self.orders.new_rows(
            batch_no, raw_df.filter(all_not_null("invoice_no")).select(*_ORDER)
        )
        summaries = dimensions.summarize_customers(raw_df, new_orders)
        return _merge_summaries(
            self.table, batch_no, summaries, dimensions.merge_customer_summaries
        )

    def read(self) -> DataFrame:
        return dimensions.customers_from_summaries(
            dimensions.merge_customer_summaries(self.table.read())
        )


class ProductDimension(IncrementalTable):
    """The product dimension. Redelivered lines are not double-counted."""

    def __init__(self, spark: SparkSession, path: str, period: str = DEFAULT_PERIOD):
        self.table = Table(spark, f"{path}/members")
        self.sales = LineLedger(spark, f"{path}/sales", period)
        self.side_tables = [self.sales.table]

    def apply(self, batch_no: BatchId, raw_df: DataFrame) -> WriteResult:
        if previous_write := self.table.applied(batch_no):
            return previous_write
        new_sales = self.sales.new_rows(
            batch_no, raw_df.filter(is_sale()).select(*LINE_COLUMNS)
        )
        summaries = dimensions.summarize_products(new_sales)
        return _merge_summaries(
            self.table, batch_no, summaries, dimensions.merge_product_summaries
        )

    def read(self) -> DataFrame:
        return dimensions.products_from_summaries(
            dimensions.merge_product_summaries(self.table.read())
        )


def _merge_summaries(
    table: Table,
    batch: BatchId,
    summaries: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> WriteResult:
    if sum(map(len, table.folders().values())) < MAX_APPENDS:
        return table.add(merge_fn(summaries), batch)
    return table.add(
        merge_fn(summaries.unionByName(table.read())),
        batch,
        superseding=table.partitions(),
    )
