"""Incrementally maintained totals that handle late-arriving and duplicate lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import cancelled_amount, sum_amounts, revenue, total
from starmart.functions.dates import invoice_day
from starmart.functions.lines import all_not_null
from starmart.incremental.base import (
    DEFAULT_PERIOD,
    IncrementalTable,
    LineLedger,
    merge_into,
)
from starmart.operators.revenue import compute_hourly_totals
from starmart.schemas import LINE_COLUMNS
from starmart.sources.tables import (
    MONTH,
    BatchId,
    Table,
    WriteResult,
    get_batch_number,
    partition_by_period,
)


def _filter_dated_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(all_not_null("invoice_date")).select(*LINE_COLUMNS)


class DailyTotals(IncrementalTable):
    """Line counts, invoice counts and amounts per day, with the last batch that added a line to that day."""

    def __init__(self, spark: SparkSession, path: str, period: str = DEFAULT_PERIOD):
        self.table = Table(
            spark, f"{path}/totals", partition_by_period("date_day", MONTH)
        )
        self.lines = LineLedger(spark, f"{path}/lines", period)
        self.side_tables = [self.lines.table]

    def apply(self, batch_no: BatchId, raw: DataFrame) -> WriteResult:
        """Recompute the days that have new lines. Invoice counts are not additive, as an invoice may span batches."""
        if previous_write := self.table.applied(batch_no):
            return previous_write
        ledger = self.lines.table
        batch_col = F.lit(get_batch_number(batch_no)).cast("int")
        inserted = self.lines.admit(
            batch_no, _filter_dated_rows(raw).withColumn("batch_no", batch_col)
        )
        if not self.table.exists():
            return self.table.add(self._totals(ledger.read()), batch_no)

        affected_days = (
            ledger.rows_of(inserted).select(invoice_day().alias("date_day")).distinct()
        )
        month_by_day = dict(
            affected_days.select(
                F.unix_date("date_day"), self.table.partition_name
            ).collect()
        )
        lines = ledger.read(ledger.partitions_of(inserted)).filter(
            F.unix_date(invoice_day()).isin(list(month_by_day))
        )
        months = set(month_by_day.values())
        unchanged_days = self.table.read(months).filter(
            ~F.unix_date("date_day").isin(list(month_by_day))
        )
        return self.table.add(
            self._totals(lines).unionByName(unchanged_days),
            batch_no,
            superseding=months,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _totals(lines: DataFrame) -> DataFrame:
        return lines.groupBy(invoice_day().alias("date_day")).agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("invoice_no").alias("n_invoices"),
            revenue().alias("revenue"),
            cancelled_amount().alias("cancelled_amount"),
            F.max("batch_no").alias("last_batch_no"),
        )


class HourlyTotals(IncrementalTable):
    """Line counts and amounts per hour and country."""

    def __init__(self, spark: SparkSession, path: str, period: str = DEFAULT_PERIOD):
        self.table = Table(
            spark, f"{path}/totals", partition_by_period("hour_start", MONTH)
        )
        self.lines = LineLedger(spark, f"{path}/lines", period)
        self.side_tables = [self.lines.table]

    def apply(self, batch_no: BatchId, raw: DataFrame) -> WriteResult:
        """Aggregate the new lines and merge the result into the stored totals."""
        if previous_write := self.table.applied(batch_no):
            return previous_write
        batch_totals = compute_hourly_totals(
            self.lines.new_rows(batch_no, _filter_dated_rows(raw))
        )
        return merge_into(self.table, batch_no, batch_totals, self._add_up)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        amount_sums = (
            sum_amounts(name).alias(name) for name in ("revenue", "cancelled_amount")
        )
        return totals.groupBy("hour_start", "country").agg(
            total("n_lines").alias("n_lines"), *amount_sums
        )
