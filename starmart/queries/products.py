"""Product queries: description history, stock code families and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import families, history
from starmart.operators.baskets import Baskets, get_basket_items
from starmart.queries.definitions import STAR_CTES
from starmart.sources.inputs import invoice_lines


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's description history (SCD Type 2) with validity periods and sales line counts."""
    return history.build_product_description_history(invoice_lines(spark, data_dir))


DESCRIPTION_HISTORY_SQL = f"""
WITH {STAR_CTES},
changes AS (
    SELECT * FROM (SELECT stock_code, invoice_date, max(description) AS description FROM sales
                   WHERE stock_code || invoice_date || description IS NOT NULL GROUP BY ALL)
    QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY stock_code ORDER BY invoice_date)),
versions AS (
    SELECT stock_code, (row_number() OVER product)::INT AS version_no, description, invoice_date AS valid_from,
           lead(invoice_date) OVER product AS valid_to
    FROM changes WINDOW product AS (PARTITION BY stock_code ORDER BY invoice_date))
SELECT v.*, count(*) AS n_lines
FROM versions v JOIN sales s
  ON s.stock_code = v.stock_code AND invoice_date >= valid_from AND invoice_date < coalesce(valid_to, 'infinity')
GROUP BY ALL"""


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the other descriptions each product was sold under, with their edit distance from the current one.

    A small ``edit_distance`` suggests a typo; a large one suggests a renamed product or a reused code.
    """
    return history.find_description_variants(invoice_lines(spark, data_dir))


# DuckDB's levenshtein compares bytes, so each pair of strings is first mapped to single-byte characters.
DESCRIPTION_VARIANTS_SQL = f"""
WITH {STAR_CTES},
variants AS (
    SELECT stock_code, s.description, p.description AS current_description, count(*) AS n_lines,
           max(invoice_date) AS last_used_at
    FROM sales s JOIN dim_products p USING (stock_code)
    WHERE s.description <> p.description AND invoice_date IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (letters, bytes),
       levenshtein(translate(description, letters, bytes), translate(current_description, letters, bytes))::INT
           AS edit_distance
FROM (SELECT *, array_to_string(list_distinct(string_split(description || current_description, '')), '') AS letters,
             array_to_string([chr(i::INT) FOR i IN range(1, 128)], '') AS bytes
      FROM variants)"""


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes into product families: connected components linked by shared descriptions.

    Grouping by ``family_code`` keeps a product's history together when it is relisted under a new code.
    """
    return families.find_product_code_families(invoice_lines(spark, data_dir))


CODE_FAMILIES_SQL = f"""
WITH RECURSIVE {STAR_CTES},
listings AS (SELECT DISTINCT stock_code, description FROM sales WHERE stock_code IS NOT NULL AND unit_price > 0),
reach AS (
    SELECT stock_code, stock_code AS relative FROM listings
    UNION SELECT reach.stock_code, b.stock_code
    FROM reach JOIN listings a ON a.stock_code = relative JOIN listings b USING (description) WHERE description <> '')
SELECT stock_code, min(relative) AS family_code, count(*) AS family_size FROM reach GROUP BY stock_code"""


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 5) -> DataFrame:
    """Find pairs of products that are bought together and compute their lift.

    A lift of 1 means that two products appear on the same invoice as often as expected by chance.
    """
    return Baskets(get_basket_items(invoice_lines(spark, data_dir))).pairs(min_baskets)


_ITEMS_CTES = f"""{STAR_CTES},
items AS (
    SELECT DISTINCT invoice_no, stock_code FROM sales WHERE quantity > 0 AND invoice_no || stock_code IS NOT NULL),
n_all AS (SELECT count(DISTINCT invoice_no) FROM items)"""

BASKET_PAIRS_SQL = f"""
WITH {_ITEMS_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM items)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (FROM n_all) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.n, b.n HAVING n_both >= 5"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as candidates for bundles.

    The minimum support is 0.5% of sales invoices or five invoices, whichever is greater.
    """
    return Baskets(get_basket_items(invoice_lines(spark, data_dir))).frequent_sets()


def _extend_itemsets_sql(itemsets_cte: str) -> str:
    return f"""
    SELECT invoice_no, list_append(stock_codes, stock_code) AS stock_codes
    FROM {itemsets_cte} s JOIN items USING (invoice_no)
    WHERE stock_code > s.stock_codes[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY s.stock_codes, stock_code) >= greatest(1000, (FROM n_all))"""


FREQUENT_SETS_SQL = f"""
WITH {_ITEMS_CTES},
ones AS (SELECT invoice_no, [stock_code] AS stock_codes FROM items),
twos AS ({_extend_itemsets_sql("ones")}), threes AS ({_extend_itemsets_sql("twos")}), fours AS ({_extend_itemsets_sql("threes")})
SELECT stock_codes, len(stock_codes)::INT AS set_size, count(*) AS n_baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY stock_codes"""
