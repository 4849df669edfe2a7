"""Recommend new products to each customer, using association rules mined from products invoiced together."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import total
from starmart.functions.dates import invoice_day
from starmart.functions.lines import all_not_null, is_purchase
from starmart.operators.baskets import Baskets, get_basket_items
from starmart.operators.frames import union_by_name
from starmart.operators.skew import Groups, running_count
from starmart.parallel import run_in_parallel
from starmart.sources.scratch import materialize

_HALF_LIFE_DAYS = 45

# Weights are fixed-point integers, so their sums, and hence the ranks, do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000

# A candidate row has four numeric columns, about a quarter of the width of an invoice line.
_OFFER_WIDTH = 0.25


@dataclass(frozen=True)
class RuleThresholds:
    """The minimum support count (``min_baskets``) and confidence (``min_confidence``) required to keep a rule."""

    min_baskets: int = 5
    min_confidence: float = 0.1


def mine_association_rules(
    baskets: Baskets, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return the ``weight`` of each rule with antecedent ``stock_code`` and consequent ``suggestion``.

    A product's confidences sum to the mean size of its baskets, so few of them can reach the threshold.
    """

    def build_rule(antecedent: str, consequent: str) -> Column:
        return F.struct(
            F.col(f"stock_code_{antecedent}").alias("stock_code"),
            F.col(f"stock_code_{consequent}").alias("suggestion"),
            F.col(f"n_{antecedent}").alias("n_given"),
        )

    min_baskets = thresholds.min_baskets
    min_confidence = thresholds.min_confidence
    pairs = baskets.pairs(min_baskets, min_confidence)
    rules = pairs.select(
        "n_both", F.inline(F.array(build_rule("a", "b"), build_rule("b", "a")))
    )
    # The weight is the confidence, damped for rare products.
    weight = F.floor(
        _FIXED_POINT_SCALE * F.col("n_both") / (F.col("n_given") + min_baskets)
    ).alias("weight")
    return rules.filter(F.col("n_both") >= min_confidence * F.col("n_given")).select(
        "stock_code", "suggestion", weight
    )


def recommend_products(
    lines: DataFrame,
    as_of: date,
    n_suggestions: int = 10,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return each customer's top products that only other customers have bought, using purchases before ``as_of``.

    Each purchase adds weighted votes to the consequents of its rules, and to recently popular products in proportion to
    their share of all baskets. This keeps a low-support rule from outranking a best seller and fills the list even when
    no rules apply. A product's score is its total votes times its ``freshness``, a measure of how recently it has sold.
    """
    purchases = lines.filter(
        is_purchase()
        & all_not_null("customer_id", "stock_code")
        & (invoice_day() < as_of)
    )
    (history, products), baskets = run_in_parallel(
        lines.sparkSession,
        lambda: _summarize_purchases(purchases, as_of),
        lambda: Baskets(get_basket_items(purchases)),
    )
    rules, product_sizes, popular = run_in_parallel(
        lines.sparkSession,
        lambda: _index_rules_by_rank(
            materialize(mine_association_rules(baskets, thresholds)), products
        ),
        lambda: Groups.measure(history, ["stock_code"]),
        lambda: _get_popular_candidates(
            history, products, n_suggestions, baskets.n_baskets
        ),
    )

    def generate_candidates(n_tasks: int | None = None) -> DataFrame:
        votes = (F.col("n_days") * F.col("weight")).alias("votes")
        rule_matches = product_sizes.lookup(history, rules, "inner", n_tasks=n_tasks)
        return union_by_name(
            [rule_matches.select("customer_id", "place", "freshness", votes), popular]
        )

    def select_top_candidates(df: DataFrame, _: Groups) -> DataFrame:
        candidates = df.groupBy("customer_id", "place").agg(
            (total("votes") * F.max("freshness")).alias("score"),
            F.bool_and(F.isnotnull("votes")).alias("is_new"),
        )
        # Spark applies the limit within each task first, so no task ranks all of a large customer's candidates.
        rank = F.row_number().over(
            Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
        )
        ranked = candidates.filter("is_new").select(
            "customer_id", rank.alias("suggestion_rank"), "place"
        )
        return ranked.filter(F.col("suggestion_rank") <= n_suggestions)

    # Candidates far outnumber purchases. They include every column needed for ranking, so they are shuffled only once.
    customer_sizes = Groups.measure(generate_candidates(), ["customer_id"])
    n_tasks = customer_sizes.n_tasks(lines.sparkSession, _OFFER_WIDTH)
    top_n = materialize(
        customer_sizes.apply(
            generate_candidates(n_tasks), select_top_candidates, width=_OFFER_WIDTH
        )
    )
    joined = Groups.measure(top_n, ["place"]).lookup(
        top_n, products.select("place", "stock_code"), "inner"
    )
    return joined.select("customer_id", "suggestion_rank", "stock_code")


def _index_rules_by_rank(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each rule's consequent with that product's popularity rank (``place``) and ``freshness``.

    Each product also maps to its own rank with a null weight, which marks it as already purchased for its buyers.
    """
    consequents = products.select(
        F.col("stock_code").alias("suggestion"), "place", "freshness"
    )
    indexed = (
        Groups.measure(rules, ["suggestion"])
        .lookup(rules, consequents, "inner")
        .drop("suggestion")
    )
    return materialize(union_by_name([indexed, products.select("stock_code", "place")]))


def _summarize_purchases(
    purchases: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return purchase day counts per customer and product, and each product's purchase count, freshness and rank."""
    purchase_days = purchases.select(
        "customer_id", "stock_code", invoice_day().alias("day")
    )
    recency = F.floor(
        _FIXED_POINT_SCALE
        * F.pow(0.5, F.datediff(F.lit(as_of), F.max("day")) / _HALF_LIFE_DAYS)
    )
    history = purchase_days.distinct().groupBy("customer_id", "stock_code")
    history = materialize(
        history.agg(F.count("*").alias("n_days"), recency.alias("recency"))
    )

    score = F.sum("recency")
    products = history.groupBy("stock_code").agg(
        F.sum("n_days").alias("n_purchases"),
        score.alias("favour"),
        (score / (F.count("*") + 1)).alias("freshness"),
    )
    products = Groups.measure(products, []).scan(
        products, [-F.col("favour"), "stock_code"], place=running_count()
    )
    return history.drop("recency"), materialize(products.drop("favour"))


def _get_popular_candidates(
    history: DataFrame, products: DataFrame, n_suggestions: int, n_baskets: int
) -> DataFrame:
    """Return the m + ``n_suggestions`` most popular products for each customer who has bought m products.

    At least ``n_suggestions`` of them are new to the customer, provided there are enough products.
    """
    customers = history.groupBy("customer_id").agg(
        (F.count("*") + n_suggestions).alias("last"), F.sum("n_days").alias("n_voters")
    )
    # Generate the ranks in chunks so that no single row holds all the ranks of a very large customer.
    chunk_size = 1000
    ranks = customers.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "last", F.lit(chunk_size)))
    )
    rank = F.explode(
        F.sequence("first", F.least("last", F.col("first") + chunk_size - 1))
    )
    ranks = ranks.select("customer_id", "n_voters", rank.alias("place"))
    candidates = Groups.measure(ranks, ["place"]).lookup(ranks, products, "inner")
    weight = F.floor(_FIXED_POINT_SCALE * F.col("n_purchases") / max(n_baskets, 1))
    return candidates.select(
        "customer_id", "place", "freshness", (F.col("n_voters") * weight).alias("votes")
    )
