"""Links from cancellations to sales, updated incrementally as new sales arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import explode_date_range, invoice_day
from starmart.functions.lines import all_not_null, is_cancellation
from starmart.incremental.base import (
    DEFAULT_PERIOD,
    IncrementalTable,
    LineLedger,
    collect_partitions_where,
    union_retained_rows,
)
from starmart.operators.frames import prefilter_by_keys, union_by_name
from starmart.operators.returns import (
    LINK_COLUMNS,
    LOOKBACK_PERIOD,
    CUSTOMER_PRODUCT_KEY,
    link_to_sales,
    get_linkable_purchases,
)
from starmart.parallel import run_in_parallel
from starmart.schemas import LINE_COLUMNS
from starmart.sources.scratch import materialize_with_metrics, scratch_scope
from starmart.sources.tables import (
    MONTH,
    BatchId,
    Table,
    WriteResult,
    partition_by_period,
)


class CancellationLinks(IncrementalTable):
    """A table linking each cancellation to the best-matching sale seen so far.

    Only cancellations need deduplication. Duplicate purchases do not affect links, so purchases are simply appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        look_back: timedelta = LOOKBACK_PERIOD,
        period: str = DEFAULT_PERIOD,
    ):
        self.table = Table(
            spark, f"{path}/links", partition_by_period("invoice_date", MONTH)
        )
        self.cancellations = LineLedger(spark, f"{path}/cancellations", MONTH)
        self.purchases = Table(
            spark, f"{path}/purchases", partition_by_period("invoice_date", period)
        )
        self.side_tables = [self.cancellations.table, self.purchases]
        self.look_back = look_back

    def apply(self, batch_no: BatchId, raw_df: DataFrame) -> WriteResult:
        purchases = get_linkable_purchases(raw_df)
        # Linking uses the batch's purchases directly, so it does not have to wait for them to be written.
        write_result, _ = run_in_parallel(
            self.table.spark,
            lambda: self.table.applied(batch_no)
            or self._link(batch_no, raw_df.filter(is_cancellation()), purchases),
            lambda: self.purchases.add(purchases, batch_no),
        )
        return write_result

    def read(self) -> DataFrame:
        return self.table.read()

    def _link(
        self, batch_no: BatchId, raw_cancellations: DataFrame, purchases: DataFrame
    ) -> WriteResult:
        """Link new cancellations and re-evaluate existing links whose lookback window includes a new purchase.

        An existing link is already the best match among previously loaded sales, so only new cancellations need to
        scan stored purchases, and only in the partitions covering their lookback window. New links are appended. A
        monthly partition is rewritten only if one of its links gets a better match.
        """
        new_cancellations = self.cancellations.new_rows(
            batch_no, raw_cancellations.select(*LINE_COLUMNS)
        ).select(*LINK_COLUMNS)
        if not self.table.exists():
            return self.table.add(
                link_to_sales(new_cancellations, purchases, self.look_back), batch_no
            )

        window_days = self.look_back.days + 1
        existing_purchases = self.purchases.read(
            self.purchases.partitions_touched_by(
                _expand_date_window(new_cancellations, -window_days, 0)
            )
        )
        links_in_window = self.table.read(
            self.table.partitions_touched_by(
                _expand_date_window(purchases, 0, window_days)
            )
        )
        affected_links = prefilter_by_keys(
            links_in_window, purchases, CUSTOMER_PRODUCT_KEY
        )
        linked_sale_exprs = (
            "sale_invoice_no AS invoice_no",
            "sale_date AS invoice_date",
            "sale_quantity AS quantity",
        )
        candidate_sales = union_by_name(
            [
                purchases,
                existing_purchases,
                affected_links.selectExpr(*CUSTOMER_PRODUCT_KEY, *linked_sale_exprs),
            ]
        )
        sale = F.struct("sale_invoice_no", "sale_date", "sale_quantity")
        is_existing_link = all_not_null("held_sale")
        cancellations = union_by_name(
            [
                new_cancellations,
                affected_links.select(*LINK_COLUMNS, sale.alias("held_sale")),
            ]
        )
        with scratch_scope(self.table.spark):
            changes_df, metrics = materialize_with_metrics(
                link_to_sales(cancellations, candidate_sales, self.look_back).filter(
                    ~sale.eqNullSafe(F.col("held_sale"))
                ),
                rewritten=collect_partitions_where(self.table, is_existing_link),
            )
            updated_links = changes_df.filter(is_existing_link)
            partitions_to_rewrite = metrics["rewritten"]
            merged_df = union_retained_rows(
                self.table,
                changes_df.drop("held_sale"),
                updated_links,
                LINK_COLUMNS,
                partitions_to_rewrite,
            )
            return self.table.add(
                merged_df, batch_no, partitions_to_rewrite, clustered=True
            )


def _expand_date_window(
    lines: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Expand each distinct invoice day into all dates within the given day offsets, returned as ``invoice_date``."""
    days = lines.select(invoice_day().alias("day")).distinct()
    return days.select(
        explode_date_range(
            F.date_add("day", start_offset), F.date_add("day", end_offset)
        ).alias("invoice_date")
    )
