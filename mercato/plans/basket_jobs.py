"""Basket-analysis jobs over a folder of retail tables.

Each function takes a SparkSession and the folder holding the tables, and
returns a lazy DataFrame (mining steps run their fits when called).
Analysed sales are the lines of store 102, category 'VAREJO' and quantity
above 3; item names come from the same store and category of the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import basket, filters
from mercato.plans import sql_parts
from mercato.sources.tables import read_table


def analysed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_sales(read_table(spark, data_dir, "invoice_lines"))


def naming_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_products(read_table(spark, data_dir, "catalog_items"))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct items of each analysed order."""
    return basket.baskets(analysed_sales(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = basket.DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Item sets in at least ceil(min_support * n) analysed baskets."""
    return basket.frequent_itemsets(analysed_sales(spark, data_dir), min_support)


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = basket.DEFAULT_MIN_SUPPORT,
    min_confidence: float = basket.DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Rules of any antecedent size mined from the analysed baskets."""
    return basket.association_rules(analysed_sales(spark, data_dir), min_support, min_confidence)


def cross_sell_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product pairs sell together more often than chance, with names."""
    return basket.cross_sell_kpis(analysed_sales(spark, data_dir), naming_products(spark, data_dir))


def cross_sell_kpis_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sell KPIs with the old dashboard's line arithmetic."""
    return basket.cross_sell_kpis_lines(analysed_sales(spark, data_dir), naming_products(spark, data_dir))


def cross_sell_kpis_recent(
    spark: SparkSession, data_dir: str, as_of: dt.date = filters.DEFAULT_AS_OF, days: int = filters.DEFAULT_DAYS
) -> DataFrame:
    """Cross-sell KPIs mined from the last ``days`` days of analysed sales."""
    recent = filters.filter_recent_sales(analysed_sales(spark, data_dir), as_of, days)
    return basket.cross_sell_kpis(recent, naming_products(spark, data_dir))


def cross_sell_kpis_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sell KPIs mined separately for every (store, category) segment in one job."""
    seg = ["store_id", "category"]
    sales = read_table(spark, data_dir, "invoice_lines").where(
        F.col("category").isNotNull() & (F.col("quantity") > filters.DEFAULT_MIN_QUANTITY)
    )
    products = read_table(spark, data_dir, "catalog_items").where(F.col("category").isNotNull())
    return basket.cross_sell_kpis(sales, products, segment_cols=seg)


def basket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product, companion, purchases, joint purchases and percentage for one-item rules."""
    return basket.basket_report(analysed_sales(spark, data_dir), naming_products(spark, data_dir))


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and line-based support of each analysed item."""
    return basket.item_support(analysed_sales(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-purchase counts of every ordered pair of analysed items."""
    return basket.pair_counts(analysed_sales(spark, data_dir))


# DuckDB SQL stating the results above, over the tables as views.

BASKETS_SQL = f"""
SELECT order_id, list_sort(list_distinct(list(item_id))) AS items
FROM {sql_parts.ANALYSED_SALES} WHERE item_id IS NOT NULL GROUP BY order_id
"""

ITEM_SUPPORT_SQL = f"""
SELECT item_id, COUNT(*) AS lines,
  COUNT(*)::DOUBLE / (SELECT COUNT(DISTINCT order_id) FROM {sql_parts.ANALYSED_SALES}) AS support
FROM {sql_parts.ANALYSED_SALES} WHERE item_id IS NOT NULL GROUP BY item_id
"""

PAIR_COUNTS_SQL = f"""
WITH ob AS (SELECT DISTINCT order_id, item_id FROM {sql_parts.ANALYSED_SALES} WHERE item_id IS NOT NULL),
io AS (SELECT item_id, COUNT(*) AS c FROM ob GROUP BY item_id)
SELECT a.item_id, b.item_id AS companion_id, COUNT(*) AS pair_orders, io.c AS item_orders,
  100.0::DOUBLE * COUNT(*) / io.c AS pct
FROM ob a JOIN ob b ON a.order_id = b.order_id AND a.item_id <> b.item_id
JOIN io ON io.item_id = a.item_id
GROUP BY a.item_id, b.item_id, io.c
"""


def _kpi_sql(sales: str) -> str:
    return f"""
WITH {sql_parts.one_item_rules(sales, sql_parts.NAMING_PRODUCTS)}
SELECT x AS item_id, y AS companion_id, item_name, companion_name, cx AS item_orders, p AS pair_orders,
  100.0::DOUBLE * p / cx AS confidence_pct, (p::DOUBLE / cx) / (cy::DOUBLE / n) AS lift
FROM rules
"""


CROSS_SELL_KPIS_SQL = _kpi_sql(sql_parts.ANALYSED_SALES)

CROSS_SELL_KPIS_RECENT_SQL = _kpi_sql(f"(SELECT * FROM {sql_parts.ANALYSED_SALES} WHERE invoice_date >= DATE '2025-04-01')")

BASKET_REPORT_SQL = f"""
WITH {sql_parts.one_item_rules(sql_parts.ANALYSED_SALES, sql_parts.NAMING_PRODUCTS)}
SELECT x AS item_id, y AS companion_id, item_name, companion_name, cx AS item_orders, p AS pair_orders,
  100.0::DOUBLE * p / cx AS pct
FROM rules
"""

CROSS_SELL_KPIS_LINES_SQL = f"""
WITH {sql_parts.one_item_rules(sql_parts.ANALYSED_SALES, sql_parts.NAMING_PRODUCTS)},
ln AS (SELECT item_id, COUNT(*) AS l FROM s WHERE item_id IS NOT NULL GROUP BY item_id),
od AS (SELECT COUNT(DISTINCT order_id) AS o FROM s)
SELECT x AS item_id, y AS companion_id, item_name, companion_name, la.l AS item_lines, la.l AS pair_lines,
  100.0::DOUBLE AS confidence_pct, od.o::DOUBLE / lb.l AS lift
FROM rules JOIN ln la ON la.item_id = x JOIN ln lb ON lb.item_id = y CROSS JOIN od
"""

CROSS_SELL_KPIS_BY_STORE_SQL = """
WITH s AS (SELECT * FROM invoice_lines WHERE category IS NOT NULL AND quantity > 3),
ob AS (SELECT DISTINCT store_id, category, order_id, item_id FROM s WHERE item_id IS NOT NULL),
n AS (SELECT store_id, category, COUNT(DISTINCT order_id) AS n FROM ob GROUP BY 1, 2),
io AS (SELECT store_id, category, item_id, COUNT(*) AS c FROM ob GROUP BY 1, 2, 3),
pr AS (SELECT a.store_id, a.category, a.item_id AS x, b.item_id AS y, COUNT(*) AS p FROM ob a JOIN ob b
       ON a.store_id = b.store_id AND a.category = b.category AND a.order_id = b.order_id AND a.item_id <> b.item_id
       GROUP BY 1, 2, 3, 4),
nm AS (SELECT store_id, category, item_id, arg_min(name, seq) AS name FROM catalog_items
       WHERE category IS NOT NULL GROUP BY 1, 2, 3)
SELECT pr.store_id, pr.category, pr.x AS item_id, pr.y AS companion_id, na.name AS item_name, nb.name AS companion_name,
  ia.c AS item_orders, pr.p AS pair_orders, 100.0::DOUBLE * pr.p / ia.c AS confidence_pct,
  (pr.p::DOUBLE / ia.c) / (ib.c::DOUBLE / n.n) AS lift
FROM pr
JOIN n ON n.store_id = pr.store_id AND n.category = pr.category
JOIN io ia ON ia.store_id = pr.store_id AND ia.category = pr.category AND ia.item_id = pr.x
JOIN io ib ON ib.store_id = pr.store_id AND ib.category = pr.category AND ib.item_id = pr.y
JOIN nm na ON na.store_id = pr.store_id AND na.category = pr.category AND na.item_id = pr.x
JOIN nm nb ON nb.store_id = pr.store_id AND nb.category = pr.category AND nb.item_id = pr.y
WHERE pr.p >= CEIL(0.001 * n.n) AND pr.p::DOUBLE / ia.c >= 0.05
"""
