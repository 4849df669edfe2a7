"""Match cancellations to their most likely original sales, which the source data does not reference.

Joining cancellations to sales on customer and product would be a many-to-many join. Instead, both are unioned into
one timeline per customer and product and matched with running aggregates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import (
    cancelled_amount,
    sum_amounts,
    safe_divide,
    revenue,
    total,
)
from starmart.functions.dates import month_start
from starmart.functions.lines import (
    line_amount,
    all_not_null,
    is_cancellation,
    is_purchase,
    is_return,
    is_sale,
)
from starmart.operators.cleaning import get_distinct_lines, drop_duplicate_lines
from starmart.operators.frames import prefilter_by_keys, union_by_name
from starmart.operators.skew import Groups, Span, running_max, running_min, running_sum
from starmart.schemas import MONEY_TYPE
from starmart.sources.scratch import materialize

LOOKBACK_PERIOD = timedelta(days=90)
CUSTOMER_PRODUCT_KEY = ("customer_id", "stock_code")
LINK_COLUMNS = ("invoice_no", "stock_code", "customer_id", "invoice_date", "quantity")


def get_linkable_purchases(df: DataFrame) -> DataFrame:
    """Return the ``LINK_COLUMNS`` of the purchases that a cancellation can be linked to."""
    return df.filter(
        is_purchase() & all_not_null(*CUSTOMER_PRODUCT_KEY, "invoice_date")
    ).select(*LINK_COLUMNS)


def link_to_sales(
    cancellations: DataFrame,
    candidates: DataFrame,
    lookback: timedelta = LOOKBACK_PERIOD,
) -> DataFrame:
    """As-of join each cancellation to the customer's latest purchase of the product within ``lookback``, if any.

    Ties resolve to the greatest invoice number, then quantity. One purchase may match many cancellations.
    ``candidates`` may contain duplicates and non-purchase lines.
    """

    def with_latest_purchase(events: DataFrame, group_stats: Groups) -> DataFrame:
        order_by = ["invoice_date", is_cancellation()]
        if group_stats.oversized:
            # The order of tied events is irrelevant, but splitting an oversized group between them needs a tiebreaker.
            events = events.withColumn("event_no", F.monotonically_increasing_id())
            order_by = [*order_by, "event_no"]
        purchase = F.when(is_sale(), F.struct("invoice_date", "invoice_no", "quantity"))
        return (
            group_stats.scan(events, order_by, sale=running_max(purchase))
            .filter(is_cancellation())
            .drop("event_no")
        )

    is_linkable = all_not_null(*CUSTOMER_PRODUCT_KEY, "invoice_date")
    linkable = cancellations.filter(is_linkable)
    events = union_by_name(
        [
            prefilter_by_keys(
                get_linkable_purchases(candidates), linkable, CUSTOMER_PRODUCT_KEY
            ),
            linkable,
        ]
    )
    linked = Groups.measure(events, CUSTOMER_PRODUCT_KEY).apply(
        events, with_latest_purchase
    )
    sale = F.when(
        F.col("sale.invoice_date") >= F.col("invoice_date") - lookback, F.col("sale")
    )
    return union_by_name([linked, cancellations.filter(~is_linkable)]).select(
        *cancellations.columns,
        sale["invoice_no"].alias("sale_invoice_no"),
        sale["invoice_date"].alias("sale_date"),
        sale["quantity"].alias("sale_quantity"),
    )


def match_cancellations(
    raw: DataFrame, lookback: timedelta = LOOKBACK_PERIOD
) -> DataFrame:
    """Return every cancellation line with its likely original sale."""
    cancellations = materialize(
        get_distinct_lines(raw.filter(is_cancellation())).select(*LINK_COLUMNS)
    )
    return link_to_sales(cancellations, raw, lookback)


def compute_revenue_net_of_returns(
    raw: DataFrame, lookback: timedelta = LOOKBACK_PERIOD
) -> DataFrame:
    """Compute monthly net revenue in two ways: with cancellations attributed to the booking month or to the sale month.

    Returns lag sales, so the first view overstates a strong month and understates the next. Unmatched cancellations
    stay in their booking month. Both views have the same total across all months.
    """
    cancellations = get_distinct_lines(raw.filter(is_cancellation())).select(
        *LINK_COLUMNS, line_amount().alias("amount")
    )
    cancellations = materialize(cancellations)
    links = link_to_sales(cancellations, raw, lookback)
    is_linked = all_not_null("sale_date")

    def sum_by_month(df: DataFrame, date_col: Column, **amounts: Column) -> DataFrame:
        grouped = df.groupBy(month_start(date_col.cast("date")).alias("month_start"))
        return grouped.agg(
            *(sum_amounts(amount).alias(name) for name, amount in amounts.items())
        )

    timestamp = F.col("invoice_date")
    amount = F.col("amount")
    attributed_amounts = {
        "returned_from_month": F.when(is_linked, amount),
        "unmatched_in_month": F.when(~is_linked, amount),
    }
    monthly_subtotals = union_by_name(
        [
            sum_by_month(
                get_distinct_lines(raw.filter(is_sale())),
                timestamp,
                revenue=line_amount(),
            ),
            sum_by_month(cancellations, timestamp, cancelled_in_month=amount),
            sum_by_month(
                links, F.coalesce("sale_date", timestamp), **attributed_amounts
            ),
        ]
    )
    return sum_by_month(
        monthly_subtotals,
        F.col("month_start"),
        **{name: F.col(name) for name in monthly_subtotals.columns[1:]},
    ).withColumns(
        {
            "net_as_booked": F.expr("revenue + cancelled_in_month").cast(MONEY_TYPE),
            "net_by_sale": F.expr(
                "revenue + returned_from_month + unmatched_in_month"
            ).cast(MONEY_TYPE),
        }
    )


def allocate_returns(raw: DataFrame) -> DataFrame:
    """Allocate returned units to the same customer's earlier purchases of the product in FIFO order.

    The result holds the ``units`` for each pair of return and sale timestamps. Unmatched units have a null ``sold_at``
    and are never allocated to a later purchase.

    Purchased units are numbered sequentially per customer and product. Each purchase and each return covers an
    interval of those numbers, and an allocation is the overlap of two intervals.
    """
    movements = raw.filter(
        all_not_null(*CUSTOMER_PRODUCT_KEY, "invoice_date")
        & (is_purchase() | is_return())
    )
    group_stats = Groups.measure(movements, CUSTOMER_PRODUCT_KEY)
    return group_stats.apply(
        prefilter_by_keys(
            movements, movements.filter(is_return()), CUSTOMER_PRODUCT_KEY
        ),
        _compute_fifo_allocations,
    )


def _compute_fifo_allocations(movements: DataFrame, group_stats: Groups) -> DataFrame:
    interval_ends = _compute_cumulative_units(
        drop_duplicate_lines(movements), group_stats
    )
    # Units between consecutive interval ends belong to the first purchase and first return that end there or later.
    timestamp = F.col("invoice_date")
    is_return_row = F.col("excess").isNotNull()
    overlaps = group_stats.scan(
        interval_ends,
        ["end", timestamp, is_return_row],
        start=running_max(F.col("end"), Span.BEFORE),
        sold_at=running_min(F.when(~is_return_row, timestamp), Span.FROM),
        cancelled_at=running_min(F.when(is_return_row, timestamp), Span.FROM),
    )
    matched = F.struct(
        "cancelled_at",
        "sold_at",
        (F.col("end") - F.coalesce("start", F.lit(0))).alias("units"),
    )
    unmatched = F.struct(
        timestamp.alias("cancelled_at"),
        F.lit(None).alias("sold_at"),
        F.col("excess").alias("units"),
    )
    allocations = overlaps.select(
        *CUSTOMER_PRODUCT_KEY, F.inline(F.array(matched, unmatched))
    )
    return allocations.filter(all_not_null("cancelled_at") & (F.col("units") > 0))


def _compute_cumulative_units(lines: DataFrame, group_stats: Groups) -> DataFrame:
    """Compute the last unit number of the purchases and the returns at each timestamp. Only returns have ``excess``."""
    quantity = F.col("quantity")
    unit_totals = lines.groupBy(*CUSTOMER_PRODUCT_KEY, "invoice_date").agg(
        total(F.when(quantity > 0, quantity)).alias("bought"),
        total(F.when(quantity < 0, -quantity)).alias("returned"),
    )
    unit_totals = group_stats.scan(
        unit_totals,
        ["invoice_date"],
        bought_so_far=running_sum(F.col("bought")),
        returned_so_far=running_sum(F.col("returned")),
        returned_ever=running_sum(F.col("returned"), Span.ALL),
    ).filter("returned_ever > 0")

    # Excess returns are written off permanently, so the cumulative excess is the running maximum of net returned units.
    net_returned = F.col("returned_so_far") - F.col("bought_so_far")
    unit_totals = group_stats.scan(
        unit_totals,
        ["invoice_date"],
        greatest_lead=running_max(net_returned, Span.BEFORE),
    )
    prior_excess = F.greatest(F.lit(0), "greatest_lead")
    cumulative_excess = F.greatest(prior_excess, net_returned)

    purchase_end = F.struct(
        F.col("bought_so_far").alias("end"), F.lit(None).cast("bigint").alias("excess")
    )
    return_end = F.struct(
        (F.col("returned_so_far") - cumulative_excess).alias("end"),
        (cumulative_excess - prior_excess).alias("excess"),
    )
    interval_ends = F.array(
        F.when(F.col("bought") > 0, purchase_end),
        F.when(F.col("returned") > 0, return_end),
    )
    return unit_totals.select(
        *CUSTOMER_PRODUCT_KEY, "invoice_date", F.inline(interval_ends)
    ).filter(all_not_null("end"))


def product_return_rates(raw: DataFrame) -> DataFrame:
    """Compute units sold and returned, return rate, revenue, cancelled amount and net amount per product."""
    products = (
        get_distinct_lines(raw.filter(all_not_null("stock_code")))
        .groupBy("stock_code")
        .agg(
            total(F.when(is_purchase(), F.col("quantity"))).alias("units_sold"),
            total(F.when(is_return(), -F.col("quantity"))).alias("units_returned"),
            revenue().alias("revenue"),
            cancelled_amount().alias("cancelled_amount"),
        )
    )
    return products.select(
        "stock_code",
        "units_sold",
        "units_returned",
        safe_divide("units_returned", "units_sold").alias("return_rate"),
        "revenue",
        "cancelled_amount",
        (F.col("revenue") + F.col("cancelled_amount"))
        .cast(MONEY_TYPE)
        .alias("total_amount"),
    )
