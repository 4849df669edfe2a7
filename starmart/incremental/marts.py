"""Materialized marts that are refreshed incrementally from the staging table.

Staging folders are immutable, and each mart records the folders it was built from. A refresh therefore only needs to
process the folders added or removed since then, and an interrupted refresh can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import timestamped_value
from starmart.functions.lines import customer_key
from starmart.operators import dimensions
from starmart.operators.calendar import dim_date
from starmart.operators.frames import null_safe_join, prefilter_by_keys, union_by_name
from starmart.operators.staging import fact_order_lines, stage_lines
from starmart.operators.star import FACT
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.tables import NULL_DATE_PARTITION, Table, partition_by_period


class StoredMart:
    """A mart that is fully rebuilt whenever the staging table changes. Subclasses may refresh incrementally."""

    def __init__(self, table: Table, staging: Table):
        self.table = table
        self.staging = staging
        self._sources = set().union(*staging.folders().values())
        self._notes = {"made_from": sorted(self._sources)}

    def read(self) -> DataFrame:
        return self.table.read()

    def is_current(self) -> bool:
        return self.table.notes() == self._notes

    def build(self) -> int:
        """Rebuild the mart and return its row count."""
        raise NotImplementedError

    def refresh(self) -> None:
        """Bring the mart up to date."""
        previous_sources = set(self.table.notes().get("made_from", ()))
        if self.is_current():
            return
        if previous_sources & self._sources:
            self._follow(
                self._sources - previous_sources, previous_sources - self._sources
            )
        else:
            self.build()

    def _follow(self, added: set[str], removed: set[str]) -> None:
        self.build()

    def _lines(self, folders: set[str]) -> DataFrame:
        """Read the lines in the given staging folders without normalizing them."""
        return self.staging.read_folders(sorted(folders))


class CalendarMart(StoredMart):
    """The date dimension, whose range depends only on the first and last periods of the staging table."""

    def build(self) -> int:
        periods = sorted(self.staging.partitions() - {NULL_DATE_PARTITION})
        lines = self.staging.read({NULL_DATE_PARTITION, *periods[:1], *periods[-1:]})
        return self.table.replace(dim_date(lines), notes=self._notes).n_rows


class FactMart(StoredMart):
    """The fact table. It keeps the staging table's partitioning and row order, so writing it needs no shuffle."""

    def __init__(self, table: Table, staging: Table):
        period = staging.period()
        super().__init__(
            table.with_layout(period and partition_by_period("invoice_date", period)),
            staging,
        )

    def read(self) -> DataFrame:
        return self.table.read_by_day("date_day")

    def build(self) -> int:
        return self.table.replace(
            self._facts(self._sources), clustered=True, notes=self._notes
        ).n_rows

    def _follow(self, added: set[str], removed: set[str]) -> None:
        rewritten = {folder.rpartition("=")[2] for folder in removed}
        folders = added.union(
            *(
                paths
                for period, paths in self.staging.folders().items()
                if period in rewritten
            )
        )
        self.table.revise(
            self._facts(folders), rewritten, clustered=True, notes=self._notes
        )

    def _facts(self, folders: set[str]) -> DataFrame:
        return fact_order_lines(stage_lines(self._lines(folders)))


@dataclass(frozen=True)
class _DimensionSpec:
    """How to aggregate a dimension. ``summaries`` takes the lines to aggregate and all remaining lines, if any."""

    key: str
    key_of_line: Callable[[], Column]
    latest: str
    count: str
    summaries: Callable[[DataFrame, DataFrame | None], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


class DimensionMart(StoredMart):
    """A dimension that merges new lines into its stored members. Rewritten folders are diffed by aggregate, not by row.

    Counts can be subtracted, so a member is recomputed only if its minimum or maximum value may have been removed.
    Each member's ``latest`` value is stored with its ``as_of`` timestamp.
    """

    members: _DimensionSpec

    def read(self) -> DataFrame:
        return self.table.read().drop("as_of")

    def build(self) -> int:
        return self._store(self.members.summaries(self._lines(self._sources), None))

    def _follow(self, added: set[str], removed: set[str]) -> None:
        if not all(map(self.staging.folder.exists, removed)):
            self.build()
            return
        spec = self.members
        unchanged = self._lines(self._sources - added)
        stored = self.table.read().withColumn(
            spec.latest, timestamped_value(F.col(spec.latest), F.col("as_of"))
        )
        stored = stored.drop("as_of")
        additions = spec.summaries(self._lines(added), unchanged)
        if not removed:
            self._store(union_by_name([stored, additions]))
            return
        with scratch_scope(self.table.spark):
            additions = materialize(spec.merge(additions))
            retractions = spec.summaries(self._lines(removed), unchanged).withColumn(
                spec.count, -F.col(spec.count)
            )
            delta = materialize(spec.merge(union_by_name([additions, retractions])))
            stale_keys = materialize(
                delta.drop(spec.count)
                .subtract(additions.drop(spec.count))
                .select(spec.key)
            )
            summaries = union_by_name([stored, delta])
            self._store(
                summaries
                if stale_keys.isEmpty()
                else self._with_losses(spec.merge(summaries), stale_keys)
            )

    def _with_losses(self, merged: DataFrame, keys: DataFrame) -> DataFrame:
        spec = self.members
        member_key = self.members.key_of_line().alias("member")
        lines = prefilter_by_keys(
            self._lines(self._sources).select("*", member_key),
            keys.toDF("member"),
            ["member"],
        )
        recomputed = null_safe_join(
            spec.merge(spec.summaries(lines, None)), keys, [spec.key], "left_semi"
        )
        return null_safe_join(merged, keys, [spec.key], "left_anti").unionByName(
            recomputed
        )

    def _store(self, summaries: DataFrame) -> int:
        latest = F.col(self.members.latest)
        df = self.members.merge(summaries).withColumns(
            {self.members.latest: latest["value"], "as_of": latest["at"]}
        )
        return self.table.replace(df, notes=self._notes).n_rows


def _summarize_customers(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
    orders = dimensions.get_customer_orders(lines)
    if earlier is not None:
        # An invoice's lines can have any date, so two columns of all earlier lines are scanned, but not shuffled.
        existing_orders = dimensions.get_customer_orders(
            prefilter_by_keys(earlier, orders, orders.columns)
        )
        orders = null_safe_join(orders, existing_orders, orders.columns, "left_anti")
    return dimensions.summarize_customers(lines, orders)


def _summarize_products(lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
    return dimensions.summarize_products(lines)


class CustomerMart(DimensionMart):
    members = _DimensionSpec(
        "customer_id",
        customer_key,
        "country",
        "n_orders",
        _summarize_customers,
        dimensions.merge_customer_summaries,
    )


class ProductMart(DimensionMart):
    members = _DimensionSpec(
        "stock_code",
        lambda: F.col("stock_code"),
        "description",
        "n_times_sold",
        _summarize_products,
        dimensions.merge_product_summaries,
    )


STORED_MARTS: dict[str, type[StoredMart]] = {
    "dim_customers": CustomerMart,
    "dim_products": ProductMart,
    "dim_date": CalendarMart,
    FACT: FactMart,
}
