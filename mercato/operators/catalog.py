"""Product master: cleaning, promotions and summary metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.prices import discount_pct, parse_plain, strip_outer_space

CATALOG_COLUMNS = [
    "item_id", "seq", "name", "category", "merch_group", "price", "promo_price", "on_promo", "stock", "store_id", "updated_at",
]


def first_by_seq(df: DataFrame, key: str = "item_id", order: str = "seq") -> DataFrame:
    """The row with the lowest ``order`` value for each ``key``, all columns kept.

    One aggregate per key instead of a sorted window, so Spark combines rows
    map-side before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others])


def newest_products(products: DataFrame) -> DataFrame:
    """The row with the highest seq of each item and store, whatever its time of update.

    Rows that share it are told apart by their other columns, so a recomputed task picks the same one.
    """
    keys = ["item_id", "store_id"]
    others = [c for c in CATALOG_COLUMNS if c not in ("seq", *keys)]
    newest = products.groupBy(*keys).agg(F.max(F.struct("seq", *others)).alias("_row"))
    return newest.select(*keys, "_row.*")


def clean_products(products: DataFrame) -> DataFrame:
    """One row per item id (its lowest seq, whatever the store), text trimmed, price numeric.

    Leading and trailing white space of any kind leaves name and category; the
    price must be a plain number (sign, digits, at most one '.') or becomes null.
    """
    cols = [c for c in CATALOG_COLUMNS if c in products.columns]
    first = first_by_seq(products.select(*cols))
    return first.select(
        "item_id",
        "seq",
        strip_outer_space("name").alias("name"),
        strip_outer_space("category").alias("category"),
        "merch_group",
        parse_plain("price").alias("price"),
        "promo_price",
        "on_promo",
        "stock",
        "store_id",
        "updated_at",
    )


def best_promotion(promotions: DataFrame) -> DataFrame:
    """One promotion per item: the row with the lowest non-null promo price.

    Rows with a promo price come before rows without, then the lowest promo
    price, then the lowest list price, so ties and all-null items resolve the
    same way whenever the plan is recomputed.
    """
    row = F.struct(F.col("promo_price").isNull().alias("_none"), "promo_price", "list_price")
    best = promotions.groupBy("item_id").agg(F.min(row).alias("_p"))
    return best.select("item_id", F.col("_p.list_price").alias("list_price"), F.col("_p.promo_price").alias("promo_price"))


def merge_promotions(clean: DataFrame, promotions: DataFrame) -> DataFrame:
    """Every cleaned product with its promotion's prices, discount and promotion flag.

    on_promo is true only when a promo price exists below the product's price.
    """
    promo = best_promotion(promotions)
    merged = clean.select("item_id", "name", "price").join(promo, "item_id", "left")
    return merged.select(
        "item_id",
        "name",
        "price",
        "list_price",
        "promo_price",
        discount_pct("list_price", "promo_price").alias("discount_pct"),
        F.coalesce(F.col("promo_price") < F.col("price"), F.lit(False)).alias("on_promo"),
    )


def product_metrics(products: DataFrame) -> DataFrame:
    """One-row summary: rows, rows on promotion, categories (null is one), price range, stock."""
    price = parse_plain("price")
    return products.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("on_promo")).alias("on_promo_rows"),
        F.countDistinct(F.struct("category")).alias("categories"),
        F.avg(price).alias("avg_price"),
        F.max(price).alias("max_price"),
        F.min(price).alias("min_price"),
        F.sum("stock").cast("long").alias("total_stock"),
    )
