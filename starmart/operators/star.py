"""Build the star schema's models, query them with SQL, and denormalize them into a wide table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.calendar import dim_date
from starmart.operators.cleaning import CLEAN_COLUMNS
from starmart.operators.dimensions import dim_customers, dim_products
from starmart.operators.skew import Groups
from starmart.operators.staging import fact_order_lines, stage_lines, staging_lines

Models = Mapping[str, DataFrame]

STAGING = "staging_lines"
STAGED = "stage_lines"
FACT = "fact_order_lines"

# Maps each mart to the function that builds it from the staged lines. Marts do not depend on each other.
MARTS = {
    "dim_customers": dim_customers,
    "dim_products": dim_products,
    "dim_date": dim_date,
    FACT: fact_order_lines,
}

MODEL_KEYS = {
    STAGED: "order_line_id",
    "dim_customers": "customer_id",
    "dim_products": "stock_code",
    "dim_date": "date_day",
    FACT: "order_line_id",
}


def build_staging_models(staging: DataFrame) -> dict[str, DataFrame]:
    """Build the two staging models: cleaned lines with lineage, and staged lines with keys and amounts."""
    return {STAGING: staging.select(*CLEAN_COLUMNS), STAGED: stage_lines(staging)}


def build_star_models(raw: DataFrame) -> dict[str, DataFrame]:
    """Build all models lazily from raw rows. Models unaffected by duplicates skip the deduplication shuffle."""
    models = build_staging_models(staging_lines(raw))
    sources = {"dim_customers": raw, "dim_date": raw}
    return models | {
        name: build(sources.get(name, models[STAGED])) for name, build in MARTS.items()
    }


def register_views(models: Models) -> None:
    """Register each model as a temporary view under its name."""
    for name, model in models.items():
        model.createOrReplaceTempView(name)


def run_sql(models: Models, query: str) -> DataFrame:
    """Run a SQL query against the models."""
    register_views(models)
    return models[STAGING].sparkSession.sql(query)


def join_fact_to_dimensions(models: Models) -> DataFrame:
    """Enrich every fact row with its customer, product and date attributes.

    Left joins are used because a product that only appears in cancellations has no dimension row. The customer and
    product dimensions grow with the data and have hot keys, especially the guest customer, so their joins are salted.
    One line with a wrong year can make even the date dimension large, so broadcasting is left to Spark's threshold.
    """
    facts = models[FACT]
    customers = models["dim_customers"].select(
        "customer_id", F.col("country").alias("customer_country"), "n_orders"
    )
    products = models["dim_products"].select(
        "stock_code", "description", "n_times_sold"
    )
    dates = models["dim_date"].select("date_day", "iso_week", "is_weekend")
    fact_columns = [
        "order_line_id",
        "invoice_no",
        "stock_code",
        "customer_id",
        "date_day",
        "line_amount",
        "is_cancellation",
    ]

    customer_stats, product_stats, date_stats = Groups.measure_each(
        facts, ["customer_id"], ["stock_code"], ["date_day"]
    )
    enriched = customer_stats.lookup(facts.select(*fact_columns), customers)
    enriched = product_stats.lookup(enriched, products)
    enriched = date_stats.lookup(enriched, dates)
    return enriched.select(
        *fact_columns,
        "customer_country",
        "n_orders",
        "description",
        "n_times_sold",
        "iso_week",
        "is_weekend"
    )
