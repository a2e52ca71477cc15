"""Row filters over sales, catalog, customers, rules and feed prices.

Each filter is a plain predicate, so Spark pushes it into the Parquet scan
(equality and range tests appear under PushedFilters) and also runs it on
streaming DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.prices import parse_price

DEFAULT_STORE = 102
DEFAULT_CATEGORY = "VAREJO"
DEFAULT_MIN_QUANTITY = 3
DEFAULT_AS_OF = dt.date(2025, 6, 30)
DEFAULT_DAYS = 90
DEFAULT_MIN_STOCK = 4


def filter_sales(
    sales: DataFrame,
    store: int = DEFAULT_STORE,
    category: str = DEFAULT_CATEGORY,
    min_quantity: float = DEFAULT_MIN_QUANTITY,
) -> DataFrame:
    """Sales lines of one store and category (exact text) with quantity strictly above the minimum; NaN is no quantity."""
    return sales.where(
        (F.col("store_id") == store) & (F.col("category") == category)
        & (F.col("quantity") > min_quantity) & ~F.isnan("quantity")
    )


def filter_products(products: DataFrame, store: int = DEFAULT_STORE, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Catalog rows of one store and category (exact text)."""
    return products.where((F.col("store_id") == store) & (F.col("category") == category))


def filter_contactable(customers: DataFrame) -> DataFrame:
    """Customer records with a phone (an empty string counts) and a null opt-out."""
    return customers.where(
        (F.col("phone_1").isNotNull() | F.col("phone_2").isNotNull()) & F.col("opt_out").isNull()
    )


def recent_start(as_of: dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> dt.date:
    return as_of - dt.timedelta(days=days)


def filter_recent_sales(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Lines invoiced on or after ``as_of - days``, with no upper bound."""
    return sales.where(F.col("invoice_date") >= F.lit(recent_start(as_of, days)))


def filter_sellable(
    products: DataFrame,
    store: int = DEFAULT_STORE,
    category: str = DEFAULT_CATEGORY,
    min_stock: int = DEFAULT_MIN_STOCK,
) -> DataFrame:
    """Products of the store and category with stock above the minimum and a merchandise group."""
    return filter_products(products, store, category).where(
        (F.col("stock") > min_stock) & F.col("merch_group").isNotNull()
    )


def latest_rules(rules: DataFrame) -> DataFrame:
    """Every rule row of the newest snapshot.

    The newest date is a one-row aggregate, so the semi join broadcasts a
    single value whatever the size of the history.
    """
    newest = rules.agg(F.max("snapshot_date").alias("snapshot_date"))
    return rules.join(F.broadcast(newest), "snapshot_date", "left_semi").select(*rules.columns)


def filter_price_range(
    df: DataFrame,
    price_col: str = "price",
    min_price: float | None = None,
    max_price: float | None = None,
) -> DataFrame:
    """Rows whose price lies within optional inclusive bounds.

    A null price passes only when no bound is given.
    """
    out = df
    if min_price is not None:
        out = out.where(F.col(price_col) >= min_price)
    if max_price is not None:
        out = out.where(F.col(price_col) <= max_price)
    return out


def with_read_price(df: DataFrame, text_col: str = "price", out_col: str = "price", dialect: str = "brl") -> DataFrame:
    """Replaces or adds a numeric price read from a displayed price text."""
    return df.withColumn(out_col, parse_price(F.col(text_col), dialect, df.schema[text_col].dataType))
