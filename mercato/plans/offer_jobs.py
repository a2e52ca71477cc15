"""Offer and price jobs: reading displayed prices, cleaning names and links,
price gaps of promotions, feed price filters and normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import prices, text
from mercato.operators import filters
from mercato.operators.comparison import prepare_offers as prepare_offer_rows
from mercato.plans import sql_parts
from mercato.sources.tables import read_table

# Site bases of the two shops, used to make stored links absolute.
LEFT_BASE = "https://vitrine-rival.example"
RIGHT_BASE = "https://loja-propria.example"


def _both_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = read_table(spark, data_dir, "market_offers").select(
        F.lit("left").alias("marketplace"), F.col("offer_id").cast("long").alias("offer_id"), F.col("price").alias("price_text")
    )
    feed = read_table(spark, data_dir, "feed_items").select(
        F.lit("right").alias("marketplace"), F.col("feed_id").cast("long").alias("offer_id"), F.col("price").alias("price_text")
    )
    return offers.unionByName(feed)


def parse_prices_brl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every displayed price of both shops read by the corrected Brazilian rules."""
    return _both_shops(spark, data_dir).withColumn("price", prices.parse_brl("price_text"))


def parse_prices_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every displayed price of both shops read by each dialect, old defects included."""
    rows = _both_shops(spark, data_dir)
    return rows.select(
        "marketplace", "offer_id", "price_text",
        *[prices.parse_price("price_text", d).alias(f"price_{d}") for d in prices.DIALECTS],
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer titles lower-cased with punctuation runs turned into single spaces."""
    offers = read_table(spark, data_dir, "market_offers")
    return offers.select("offer_id", text.normalize_name("title").alias("name_clean"))


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer and feed titles folded, cleaned and stripped of Portuguese stop words."""
    stops = text.portuguese_stop_words()
    offers = read_table(spark, data_dir, "market_offers").select(
        F.lit("left").alias("marketplace"), F.col("offer_id").cast("long").alias("offer_id"), "title"
    )
    feed = read_table(spark, data_dir, "feed_items").select(
        F.lit("right").alias("marketplace"), F.col("feed_id").cast("long").alias("offer_id"), "title"
    )
    both = offers.unionByName(feed)
    return both.withColumn("title_clean", text.normalize_title("title", stops))


def offer_keys(spark: SparkSession, data_dir: str, prefix: str = "L") -> DataFrame:
    """Readable offer key from the clean name and the price digits."""
    offers = read_table(spark, data_dir, "market_offers")
    return offers.select(
        "offer_id", text.offer_key(prefix, text.normalize_name("title"), prices.parse_brl("price")).alias("offer_key")
    )


def absolute_urls(spark: SparkSession, data_dir: str, base: str = LEFT_BASE) -> DataFrame:
    """Competitor links made absolute under the three joining rules."""
    offers = read_table(spark, data_dir, "market_offers")
    return offers.select(
        "offer_id",
        text.absolute_url("url", base, "unless_http").alias("url_unless_http"),
        text.absolute_url("url", base, "if_slash").alias("url_if_slash"),
        text.absolute_url("url", base, "always").alias("url_always"),
    )


def promo_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List-versus-promotion gaps under the three percentage definitions."""
    promos = read_table(spark, data_dir, "promo_prices")
    return promos.select(
        "item_id",
        "list_price",
        "promo_price",
        prices.diff_signed("list_price", "promo_price").alias("diff_signed"),
        prices.diff_mean("list_price", "promo_price").alias("diff_mean"),
        prices.diff_min("list_price", "promo_price").alias("diff_min"),
        prices.format_percent(prices.diff_mean("list_price", "promo_price")).alias("diff_label"),
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed prices read as numbers, non-positive ones turned into null, no row dropped."""
    feed = read_table(spark, data_dir, "feed_items")
    return feed.select("feed_id", prices.positive_or_null(prices.parse_brl("price")).alias("price"))


def filter_price_range(spark: SparkSession, data_dir: str, min_price: float | None = 100.0, max_price: float | None = 1000.0) -> DataFrame:
    """Feed items whose read price lies within the optional inclusive bounds."""
    feed = read_table(spark, data_dir, "feed_items").select("feed_id", "title", prices.parse_brl("price").alias("price"))
    return filters.filter_price_range(feed, "price", min_price, max_price)


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed prices min-max scaled to [0, 1] over the whole feed."""
    from mercato.operators.recommend import min_max_scale

    feed = read_table(spark, data_dir, "feed_items").select("feed_id", prices.parse_brl("price").alias("price"))
    return min_max_scale(feed, "price", "price_norm")


def prepare_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitor offers tagged 'left', price read, rows without embedding dropped."""
    return prepare_offer_rows(read_table(spark, data_dir, "market_offers"))


# DuckDB SQL stating the results above, over the tables as views.

PARSE_PRICES_BRL_SQL = f"""
SELECT 'left' AS marketplace, offer_id, price AS price_text, {sql_parts.brl('price')} AS price FROM market_offers
UNION ALL
SELECT 'right' AS marketplace, feed_id AS offer_id, price AS price_text, {sql_parts.brl('price')} AS price FROM feed_items
"""

CLEAN_PRICES_SQL = f"""
SELECT feed_id, CASE WHEN {sql_parts.brl('price')} > 0 THEN {sql_parts.brl('price')} END AS price FROM feed_items
"""

FILTER_PRICE_RANGE_SQL = f"""
SELECT feed_id, title, p AS price FROM (SELECT feed_id, title, {sql_parts.brl('price')} AS p FROM feed_items)
WHERE p >= 100 AND p <= 1000
"""

NORMALIZE_PRICES_SQL = f"""
WITH f AS (SELECT feed_id, {sql_parts.brl('price')} AS price FROM feed_items),
b AS (SELECT MIN(price) AS lo, MAX(price) AS hi FROM f)
SELECT feed_id, price,
  CASE WHEN b.lo IS NULL OR b.lo = b.hi THEN 1.0 ELSE (price - b.lo) / (b.hi - b.lo) END AS price_norm
FROM f CROSS JOIN b
"""

_NAME_CLEAN = r"trim(regexp_replace(lower(title), '[^\p{L}\p{N}_]+', ' ', 'g'))"

NORMALIZE_NAMES_SQL = f"SELECT offer_id, {_NAME_CLEAN} AS name_clean FROM market_offers"

OFFER_KEYS_SQL = f"""
SELECT offer_id,
  CASE WHEN p IS NULL THEN NULL
       ELSE 'L_' || regexp_replace(name_clean, '[^A-Za-z0-9]', '', 'g') || '_' || regexp_replace(p::VARCHAR, '[^0-9]', '', 'g')
  END AS offer_key
FROM (SELECT offer_id, {_NAME_CLEAN} AS name_clean, {sql_parts.brl('price')} AS p FROM market_offers)
"""

ABSOLUTE_URLS_SQL = f"""
SELECT offer_id,
  CASE WHEN starts_with(url, 'http') THEN url ELSE '{LEFT_BASE}' || url END AS url_unless_http,
  CASE WHEN starts_with(url, '/') THEN '{LEFT_BASE}' || url ELSE url END AS url_if_slash,
  '{LEFT_BASE}' || url AS url_always
FROM market_offers
"""

_MEAN_GAP = (
    "CASE WHEN list_price IS NULL OR promo_price IS NULL OR (list_price + promo_price) / 2 = 0 THEN NULL "
    "ELSE abs(list_price - promo_price) / ((list_price + promo_price) / 2) * 100 END"
)

PROMO_PRICE_GAPS_SQL = f"""
SELECT item_id, list_price, promo_price,
  CASE WHEN list_price > 0 AND promo_price > 0 THEN (promo_price - list_price) / list_price * 100 END AS diff_signed,
  {_MEAN_GAP} AS diff_mean,
  CASE WHEN list_price IS NULL OR promo_price IS NULL OR list_price = 0 OR promo_price = 0 THEN 0.0
       ELSE abs((list_price - promo_price) / least(list_price, promo_price)) * 100 END AS diff_min,
  CASE WHEN ({_MEAN_GAP}) IS NULL THEN NULL ELSE printf('%.2f%%', round({_MEAN_GAP}, 2)) END AS diff_label
FROM promo_prices
"""

PREPARE_OFFERS_SQL = f"""
SELECT offer_id, title, 'left' AS marketplace, {sql_parts.brl('price')} AS price, url, category, embedding
FROM market_offers WHERE embedding IS NOT NULL
"""
