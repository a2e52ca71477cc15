"""Catalog, data-quality and input-guard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from mercato.operators import catalog, filters, quality
from mercato.plans import sql_parts
from mercato.session import output_path, table_name
from mercato.sinks import writers
from mercato.sources.tables import REQUIRED_COLUMNS, column_report, read_table, read_tables, require_columns


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned catalog row per item id."""
    return catalog.clean_products(read_table(spark, data_dir, "catalog_items"))


def merge_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned product with its promotion prices, discount and flag."""
    return catalog.merge_promotions(clean_products(spark, data_dir), read_table(spark, data_dir, "promo_prices"))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the product master."""
    return catalog.product_metrics(read_table(spark, data_dir, "catalog_items"))


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, negative and empty-category counts of the product master."""
    return quality.validate_products(read_table(spark, data_dir, "catalog_items"))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, negative and missing-date counts of the invoice lines."""
    return quality.validate_transactions(read_table(spark, data_dir, "invoice_lines"))


def transaction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the invoice lines."""
    return quality.transaction_metrics(read_table(spark, data_dir, "invoice_lines"))


def check_columns(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """Which required columns each input table has; fails naming the missing ones."""
    tables = read_tables(spark, data_dir, REQUIRED_COLUMNS)
    report = column_report(spark, tables)
    if fail:
        require_columns(tables)
    return report


def filter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of the analysed store and category."""
    return filters.filter_products(read_table(spark, data_dir, "catalog_items"))


def filter_sellable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows that can be recommended: in stock and grouped."""
    return filters.filter_sellable(read_table(spark, data_dir, "catalog_items"))


def item_lists(sales: DataFrame) -> DataFrame:
    """Per order, its non-null item ids in line order (repeats kept) and its line count."""
    lines = F.array_sort(F.collect_list(F.struct("seq", "item_id")))
    return sales.groupBy("order_id").agg(lines.alias("_l"), F.count(F.lit(1)).alias("n_lines")).select(
        "order_id",
        F.transform(F.filter("_l", lambda x: x["item_id"].isNotNull()), lambda x: x["item_id"]).alias("items"),
        F.col("n_lines").cast("long"),
    )


def order_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids of each order in line order, repeats kept."""
    sales = read_table(spark, data_dir, "invoice_lines").where(F.col("order_id").isNotNull())
    return item_lists(sales).select("order_id", "items")


def prepare_training_data(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """Analysis inputs: order item lists (returned) and the cleaned catalog.

    Both are written under the output folder and published as the views
    ``order_item_lists`` and ``clean_products``.
    """
    orders = item_lists(read_table(spark, data_dir, "invoice_lines"))
    clean = clean_products(spark, data_dir)
    if not publish:
        return orders
    orders_path = writers.write_parquet(orders, output_path(spark, data_dir, "order_item_lists"))
    clean_path = writers.write_parquet(clean, output_path(spark, data_dir, "clean_products"))
    writers.publish_view(spark.read.parquet(clean_path), "clean_products")
    return writers.publish_view(spark.read.parquet(orders_path), "order_item_lists")


# DuckDB SQL stating the results above, over the tables as views.

CLEAN_PRODUCTS_SQL = f"SELECT * FROM {sql_parts.clean_products()}"

MERGE_PROMOTIONS_SQL = f"""
WITH c AS (SELECT * FROM {sql_parts.clean_products()}),
p AS (SELECT item_id, list_price, promo_price FROM promo_prices
      QUALIFY ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY promo_price IS NULL, promo_price, list_price NULLS FIRST) = 1)
SELECT c.item_id, c.name, c.price, p.list_price, p.promo_price,
  CASE WHEN p.list_price IS NULL OR p.promo_price IS NULL OR p.list_price = 0 THEN NULL
       ELSE LEAST(GREATEST((p.list_price - p.promo_price) / p.list_price * 100, 0.0), 100.0) END AS discount_pct,
  COALESCE(p.promo_price < c.price, false) AS on_promo
FROM c LEFT JOIN p ON p.item_id = c.item_id
"""

PRODUCT_METRICS_SQL = f"""
SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE on_promo) AS on_promo_rows,
  COUNT(DISTINCT category) + (CASE WHEN COUNT(*) FILTER (WHERE category IS NULL) > 0 THEN 1 ELSE 0 END) AS categories,
  AVG({sql_parts.plain('price')}) AS avg_price, MAX({sql_parts.plain('price')}) AS max_price,
  MIN({sql_parts.plain('price')}) AS min_price, SUM(stock)::BIGINT AS total_stock
FROM catalog_items
"""


def _profile_sql(table: str, columns: list[str], nan_columns: list[str], extra: list[tuple[str, str, str]]) -> str:
    checks = [("null", c, f"{c} IS NULL" + (f" OR isnan({c})" if c in nan_columns else "")) for c in columns] + extra
    counts = ", ".join(f"COUNT(*) FILTER (WHERE {cond}) AS c{i}" for i, (_, _, cond) in enumerate(checks))
    rows = " UNION ALL ".join(
        f"SELECT '{chk}' AS \"check\", '{col}' AS \"column\", c{i} AS n FROM t" for i, (chk, col, _) in enumerate(checks)
    )
    return f"WITH t AS (SELECT {counts} FROM {table}) {rows}"


VALIDATE_PRODUCTS_SQL = _profile_sql(
    "catalog_items",
    ["item_id", "seq", "name", "category", "merch_group", "price", "promo_price", "on_promo", "stock", "store_id", "updated_at"],
    ["promo_price"],
    [
        ("negative", "price", f"{sql_parts.plain('price')} < 0"),
        ("negative", "on_promo", "on_promo::INTEGER < 0"),
        ("negative", "stock", "stock < 0"),
        ("empty", "category", "category IS NULL OR category = ''"),
    ],
)

VALIDATE_TRANSACTIONS_SQL = _profile_sql(
    "invoice_lines",
    ["order_id", "seq", "item_id", "description", "customer_id", "store_id", "category", "quantity", "net_value",
     "invoice_date", "ingested_at"],
    ["quantity"],
    [
        ("negative", "quantity", "quantity < 0"),
        ("negative", "net_value", "net_value < 0"),
        ("null_date", "invoice_date", "invoice_date IS NULL"),
    ],
)

TRANSACTION_METRICS_SQL = """
SELECT COUNT(*) AS lines,
  COUNT(DISTINCT item_id) + (CASE WHEN COUNT(*) FILTER (WHERE item_id IS NULL) > 0 THEN 1 ELSE 0 END) AS items,
  SUM(quantity) AS total_quantity, SUM(net_value)::DECIMAL(28,2) AS total_value, AVG(net_value)::DOUBLE AS avg_value
FROM invoice_lines
"""

FILTER_PRODUCTS_SQL = f"SELECT * FROM {sql_parts.NAMING_PRODUCTS}"

FILTER_SELLABLE_SQL = f"SELECT * FROM {sql_parts.NAMING_PRODUCTS} WHERE stock > 4 AND merch_group IS NOT NULL"

PREPARE_TRAINING_DATA_SQL = """
SELECT order_id,
  COALESCE(list(item_id ORDER BY seq, item_id) FILTER (WHERE item_id IS NOT NULL), []::VARCHAR[]) AS items,
  COUNT(*) AS n_lines
FROM invoice_lines GROUP BY order_id
"""

CHECK_COLUMNS_SQL = "WITH req(table_name, column_name) AS (VALUES " + ", ".join(
    f"('{t}', '{c}')" for t, cols in REQUIRED_COLUMNS.items() for c in cols
) + """)
SELECT r.table_name, r.column_name,
  EXISTS (SELECT 1 FROM information_schema.columns c
          WHERE c.table_name = r.table_name AND c.column_name = r.column_name) AS present
FROM req r
"""


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads invoice lines: repeated rows once, good lines to one table and the others to a quarantine.

    Both tables are overwritten. Returns all lines as stored there, each with
    its list of problems.
    """
    sales = read_table(spark, data_dir, "invoice_lines")
    checked = quality.checked_sales(sales).persist(StorageLevel.MEMORY_AND_DISK)
    good = F.size("problems") == 0
    try:
        accepted = writers.write_parquet(checked.where(good).drop("problems"), output_path(spark, data_dir, "ingest_sales", "accepted"))
        rejected = writers.write_parquet(checked.where(~good), output_path(spark, data_dir, "ingest_sales", "quarantine"))
    finally:
        checked.unpersist()
    stored = spark.read.schema(sales.schema).parquet(accepted).withColumn("problems", F.array().cast("array<string>"))
    return stored.unionByName(spark.read.schema(checked.schema).parquet(rejected))


INGEST_SALES_SQL = """
SELECT DISTINCT *, list_sort(list_filter([
    CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
    CASE WHEN item_id IS NULL THEN 'missing_item_id' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN quantity IS NULL OR isnan(quantity) THEN 'missing_quantity' END,
    CASE WHEN net_value IS NULL THEN 'missing_net_value' END,
    CASE WHEN invoice_date IS NULL THEN 'missing_invoice_date' END,
    CASE WHEN quantity < 0 THEN 'negative_quantity' END,
    CASE WHEN net_value < 0 THEN 'negative_net_value' END
], lambda x: x IS NOT NULL)) AS problems
FROM invoice_lines
"""


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the product master: the newest good record of every item and store, bad records to a quarantine.

    Both are catalog tables that other jobs read by name: ``products_*`` and
    ``rejected_products_*``, with the tag of the folder. A rerun replaces them.
    Fails before writing if the master lacks a required column.
    """
    products = read_table(spark, data_dir, "catalog_items")
    require_columns({"catalog_items": products})
    checked, good = quality.checked_products(products), F.size("problems") == 0

    def write(rows: DataFrame, name: str) -> DataFrame:
        return writers.write_table(rows, table_name(data_dir, name), output_path(spark, data_dir, name))

    write(checked.where(~good), "rejected_products")
    return write(catalog.newest_products(quality.read_products(checked.where(good).drop("problems"))), "products")


INGEST_PRODUCTS_SQL = f"""
WITH p AS (SELECT * REPLACE ({sql_parts.trim_any('name')} AS name, {sql_parts.trim_any('category')} AS category, {sql_parts.brl('price')} AS price)
           FROM catalog_items)
SELECT item_id, store_id, seq, name, category, merch_group, price, promo_price, on_promo, stock, updated_at FROM p
WHERE name <> '' AND category <> '' AND price >= 0 AND on_promo IS NOT NULL AND stock >= 0
QUALIFY ROW_NUMBER() OVER (PARTITION BY item_id, store_id ORDER BY seq DESC) = 1
"""
"""Equal to ``ingest_products``: name and category trimmed, the price read, faulty records left out."""
