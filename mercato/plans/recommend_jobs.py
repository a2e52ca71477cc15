"""Recommendation and repeat-buyer model jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import catalog, propensity, recommend
from mercato.operators.customers import current_customers, repeat_buyer_label
from mercato.plans import sql_parts
from mercato.scratch import Scratch
from mercato.session import output_path, path_exists
from mercato.sinks import writers
from mercato.sources.tables import read_table

STORE, CATEGORY = 102, "VAREJO"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.clean_products(read_table(spark, data_dir, "catalog_items"))


def product_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products with similar category and price (score >= 0.7)."""
    return recommend.product_similarity(_clean(spark, data_dir))


def recommend_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five most similar other products per product."""
    with Scratch(spark) as scratch:
        similar = recommend.recommend_similar(_clean(spark, data_dir), scratch)
        path = writers.write_parquet(similar, output_path(spark, data_dir, "similar_products"))
    return spark.read.parquet(path)


def recommend_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five cross-sell suggestions per product, from rules over all orders."""
    return recommend.recommend_cross_sell(read_table(spark, data_dir, "invoice_lines"))


def recommend_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best current promotions."""
    merged = catalog.merge_promotions(_clean(spark, data_dir), read_table(spark, data_dir, "promo_prices"))
    return recommend.recommend_promotions(merged)


def recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar, cross-sell and promotion suggestions for every analysed product; written."""
    with Scratch(spark) as scratch:
        clean = scratch.keep(_clean(spark, data_dir))
        products = clean.where((F.col("store_id") == STORE) & (F.col("category") == CATEGORY))
        similar = recommend.recommend_similar(clean, scratch)
        cross = recommend.recommend_cross_sell(read_table(spark, data_dir, "invoice_lines"), min_score=0.5)
        merged = catalog.merge_promotions(clean, read_table(spark, data_dir, "promo_prices"))
        promos = recommend.recommend_promotions(merged)
        table = recommend.recommend_all(products, similar, cross, promos)
        path = writers.write_parquet(table, output_path(spark, data_dir, "recommendations"))
    return spark.read.parquet(path)


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return propensity.examples(read_table(spark, data_dir, "invoice_lines"), read_table(spark, data_dir, "customer_profiles"))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and state one-hot features of each repeat-buyer example."""
    return propensity.one_hot_features(_examples(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded test flag per labelled customer, keeping each label's share."""
    labels = repeat_buyer_label(read_table(spark, data_dir, "invoice_lines")).select("customer_id", "label")
    return propensity.stratified_split(labels).select("customer_id", "label", "is_test")


def train_repeat_buyer(spark: SparkSession, data_dir: str, num_trees: int = 100) -> DataFrame:
    """Trains and saves the repeat-buyer forest; returns scored test customers.

    The fitted pipeline, encoding steps included, is saved under the output
    folder, and the test AUC is written beside it as a one-row table.
    """
    # Every stage fit and the scoring pass read the examples, an aggregate
    # over all sales; they are kept for the run instead of recomputed.
    examples = _examples(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, scored = propensity.train_repeat_buyer(examples, num_trees=num_trees)
        model.write().overwrite().save(output_path(spark, data_dir, "repeat_buyer_model"))
        path = writers.write_parquet(scored, output_path(spark, data_dir, "repeat_buyer_scores"))
    finally:
        examples.unpersist()
    stored = spark.read.parquet(path)
    auc = propensity.roc_auc(stored)
    metrics = spark.createDataFrame([(auc, stored.count())], "test_auc double, test_rows long")
    writers.write_parquet(metrics, output_path(spark, data_dir, "repeat_buyer_metrics"), single_file=True)
    return stored


def score_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's score for every known customer, by the newest profile; written.

    Trains and saves the model only if none is saved yet.
    """
    model_path = output_path(spark, data_dir, "repeat_buyer_model")
    if not path_exists(spark, model_path):
        train_repeat_buyer(spark, data_dir)
    profiles = read_table(spark, data_dir, "customer_profiles").select("customer_id", "city", "state", "updated_at")
    scored = propensity.score_customers(PipelineModel.load(model_path), current_customers(profiles).drop("updated_at"))
    path = writers.write_parquet(scored, output_path(spark, data_dir, "customer_scores"))
    return spark.read.parquet(path)


# DuckDB SQL stating the results above, over the tables as views.

_FEATURES = f"""
c AS (SELECT * FROM {sql_parts.clean_products()}),
b AS (SELECT MIN(price) AS lo, MAX(price) AS hi FROM c),
f AS (SELECT item_id, upper(category) AS lvl,
        COALESCE(CASE WHEN b.lo IS NULL OR b.lo = b.hi THEN 1.0 ELSE (price - b.lo) / (b.hi - b.lo) END, 0.0) AS p
      FROM c CROSS JOIN b),
sim AS (SELECT x.item_id, y.item_id AS candidate_id,
          (1 + x.p * y.p) / (sqrt(1 + x.p * x.p) * sqrt(1 + y.p * y.p)) AS score
        FROM f x JOIN f y ON x.lvl IS NOT DISTINCT FROM y.lvl AND x.item_id <> y.item_id),
top_similar AS (SELECT item_id, candidate_id, score FROM sim WHERE score >= 0.7
            QUALIFY ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY score DESC, candidate_id) <= 5)"""

PRODUCT_SIMILARITY_SQL = f"WITH {_FEATURES} SELECT item_id, candidate_id, score FROM sim WHERE score >= 0.7"

RECOMMEND_SIMILAR_SQL = f"""
WITH {_FEATURES}
SELECT item_id, (ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY score DESC, candidate_id))::INTEGER AS rank,
  candidate_id, score
FROM top_similar
"""

_CROSS = f"""
{sql_parts.one_item_rules("invoice_lines", None, "0.01", "0.5")},
cross_sell AS (SELECT x AS item_id, y AS candidate_id, p::DOUBLE / cx AS score FROM rules
               QUALIFY ROW_NUMBER() OVER (PARTITION BY x ORDER BY p::DOUBLE / cx DESC, y) <= 5)"""

RECOMMEND_CROSS_SELL_SQL = f"""
WITH {_CROSS}
SELECT item_id, (ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY score DESC, candidate_id))::INTEGER AS rank,
  candidate_id, score
FROM cross_sell
"""

_PROMOS = f"""
pc AS (SELECT * FROM {sql_parts.clean_products()}),
pp AS (SELECT item_id, list_price, promo_price FROM promo_prices
       QUALIFY ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY promo_price IS NULL, promo_price, list_price NULLS FIRST) = 1),
merged AS (SELECT pc.item_id,
             CASE WHEN pp.list_price IS NULL OR pp.promo_price IS NULL OR pp.list_price = 0 THEN NULL
                  ELSE LEAST(GREATEST((pp.list_price - pp.promo_price) / pp.list_price * 100, 0.0), 100.0) END AS d,
             COALESCE(pp.promo_price < pc.price, false) AS on_promo
           FROM pc LEFT JOIN pp ON pp.item_id = pc.item_id),
cand AS (SELECT item_id, COALESCE(d, 0.0) AS d FROM merged WHERE on_promo),
top AS (SELECT MAX(d) AS m FROM cand),
promos AS (SELECT item_id, CASE WHEN top.m IS NULL OR top.m = 0 THEN 0.0 ELSE d / top.m END AS score
           FROM cand CROSS JOIN top
           QUALIFY ROW_NUMBER() OVER (ORDER BY score DESC, item_id) <= 5)"""

RECOMMEND_PROMOTIONS_SQL = f"""
WITH {_PROMOS}
SELECT (ROW_NUMBER() OVER (ORDER BY score DESC, item_id))::INTEGER AS rank, item_id, score FROM promos
"""

RECOMMEND_ALL_SQL = f"""
WITH {_FEATURES}, {_CROSS}, {_PROMOS},
products AS (SELECT DISTINCT item_id FROM c WHERE store_id = 102 AND category = 'VAREJO'),
every AS (
  SELECT item_id, 'similar' AS kind, candidate_id, score FROM top_similar WHERE item_id IN (SELECT item_id FROM products)
  UNION ALL
  SELECT item_id, 'cross_sell', candidate_id, score FROM cross_sell WHERE item_id IN (SELECT item_id FROM products)
  UNION ALL
  SELECT products.item_id, 'promotion', promos.item_id, promos.score FROM products CROSS JOIN promos
)
SELECT item_id, kind, rn::INTEGER AS rank, candidate_id, score FROM (
  SELECT item_id, kind, candidate_id, COALESCE(score, 0.0) AS score,
    ROW_NUMBER() OVER (PARTITION BY item_id, kind ORDER BY COALESCE(score, 0.0) DESC, candidate_id) AS rn
  FROM every WHERE COALESCE(score, 0.0) >= 0.5)
WHERE rn <= 5
"""
