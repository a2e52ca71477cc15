"""Matching and price-comparison jobs between the competitor (left, market
offers) and the own shop (right, feed items)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.prices import diff_mean
from mercato.functions.vectors import similarity_band
from mercato.operators import comparison as cmp
from mercato.operators.duplicates import duplicate_groups
from mercato.operators.medians import group_medians
from mercato.operators.similarity import one_to_one, similarity_pairs
from mercato.plans import sql_parts
from mercato.plans.offer_jobs import LEFT_BASE, RIGHT_BASE
from mercato.scratch import Scratch
from mercato.session import output_path
from mercato.sinks import writers
from mercato.sources.tables import MissingColumnsError, read_table

THRESHOLD = 0.7
BEST_THRESHOLD = 0.75
NEAR_IDENTICAL = 0.9


def shops(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both shops in the common offer shape (prices read by the brl rules)."""
    left = cmp.side(read_table(spark, data_dir, "market_offers"), "offer_id", "url")
    right = cmp.side(read_table(spark, data_dir, "feed_items"), "feed_id", "link")
    return left, right


def threshold_pairs(left: DataFrame, right: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return similarity_pairs(left, right, "offer_id", "offer_id", threshold, mode="all")


def best_pairs(left: DataFrame, right: DataFrame, threshold: float = BEST_THRESHOLD) -> DataFrame:
    return similarity_pairs(left, right, "offer_id", "offer_id", threshold, mode="best")


def match_threshold(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every offer/feed pair with cosine >= threshold, with both sides' details."""
    left, right = shops(spark, data_dir)
    return cmp.pair_details(threshold_pairs(left, right, threshold), left, right)


def match_best(spark: SparkSession, data_dir: str, threshold: float = BEST_THRESHOLD) -> DataFrame:
    """Each offer's most similar feed item, when similar enough."""
    left, right = shops(spark, data_dir)
    return best_pairs(left, right, threshold)


def match_one_to_one(spark: SparkSession, data_dir: str, threshold: float = BEST_THRESHOLD) -> DataFrame:
    """Best matches with each feed item kept only for the earliest offer choosing it."""
    left, right = shops(spark, data_dir)
    return one_to_one(best_pairs(left, right, threshold))


def match_self_pairs(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Near-duplicate competitor offers: pairs with cosine strictly above the threshold."""
    left, _ = shops(spark, data_dir)
    pairs = similarity_pairs(left, None, "offer_id", threshold=threshold, mode="self")
    prices = left.select("offer_id", "price")
    return (
        pairs.join(prices.select(F.col("offer_id").alias("left_id"), F.col("price").alias("left_price")), "left_id")
        .join(prices.select(F.col("offer_id").alias("right_id"), F.col("price").alias("right_price")), "right_id")
        .select("left_id", "right_id", "left_price", "right_price", "score")
    )


def group_duplicate_offers(spark: SparkSession, data_dir: str, threshold: float = NEAR_IDENTICAL) -> DataFrame:
    """Competitor offers grouped into products: offers linked by a chain of similar embeddings are one."""
    with Scratch(spark) as scratch:
        groups = duplicate_groups(read_table(spark, data_dir, "market_offers"), scratch, threshold)
        path = writers.write_parquet(groups, output_path(spark, data_dir, "duplicate_offers"))
    return spark.read.parquet(path)


def exclusive_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers of either shop whose title appears in no best-match pair."""
    left, right = shops(spark, data_dir)
    out = cmp.exclusive_offers(best_pairs(left, right), left, right)
    return out.select("marketplace", "offer_id", "title", "price", "score", "band")


def pair_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-match pairs with both prices and the gap over their mean, in percent."""
    left, right = shops(spark, data_dir)
    pairs = best_pairs(left, right)
    return (
        pairs.join(left.select(F.col("offer_id").alias("left_id"), F.col("price").alias("left_price")), "left_id")
        .join(right.select(F.col("offer_id").alias("right_id"), F.col("price").alias("right_price")), "right_id")
        .select("left_id", "right_id", "score", "left_price", "right_price", diff_mean("left_price", "right_price").alias("gap_pct"))
    )


def price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, matched products that the own shop sells cheaper or dearer, and the median gap."""
    pairs = pair_price_gap(spark, data_dir).where("left_price > 0 and right_price > 0")
    departments = read_table(spark, data_dir, "feed_items").select(F.col("feed_id").alias("right_id"), "category")
    with Scratch(spark) as scratch:
        gap = (F.col("right_price") - F.col("left_price")) / F.col("left_price") * 100
        gaps = scratch.keep(pairs.join(departments, "right_id").select("category", "left_price", "right_price", gap.alias("gap")))
        counts = gaps.groupBy("category").agg(
            F.count("*").alias("pairs"),
            F.count_if(F.col("right_price") < F.col("left_price")).alias("own_cheaper"),
            F.count_if(F.col("right_price") > F.col("left_price")).alias("own_dearer"),
        )
        medians = group_medians(gaps, "category", "gap").select(F.col("category").alias("_c"), F.col("median").alias("median_gap_pct"))
        position = counts.join(medians, F.col("category").eqNullSafe(F.col("_c"))).drop("_c")
        path = writers.write_parquet(position, output_path(spark, data_dir, "price_position"))
    return spark.read.parquet(path)


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold matches labelled under the three report band schemes."""
    left, right = shops(spark, data_dir)
    pairs = threshold_pairs(left, right)
    return pairs.select(
        "left_id", "right_id", "score",
        similarity_band("score", "broad").alias("band_broad"),
        similarity_band("score", "strict").alias("band_strict"),
        similarity_band("score", "graded").alias("band_graded"),
    )


def comparison_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows: two per best-match pair and one per exclusive offer."""
    left, right = shops(spark, data_dir)
    rows = cmp.comparison_rows(best_pairs(left, right), left, right, LEFT_BASE, RIGHT_BASE)
    return rows.drop("_p1", "_p2")


def compare_prices_best(spark: SparkSession, data_dir: str, view: str = "price_comparison_best") -> DataFrame:
    """Price report with many-to-one best matches and a numeric gap; published and written."""
    left, right = shops(spark, data_dir)
    rows = cmp.comparison_rows(best_pairs(left, right), left, right, LEFT_BASE, RIGHT_BASE)
    report = cmp.price_report(rows, "broad")
    path = writers.write_parquet(report, output_path(spark, data_dir, "price_comparison_best"))
    stored = spark.read.parquet(path)
    return writers.publish_view(stored, view)


def compare_prices_one_to_one(spark: SparkSession, data_dir: str, view: str = "price_comparison_one_to_one") -> DataFrame:
    """Price report with one-to-one matches and a formatted gap for near-identical pairs."""
    left, right = shops(spark, data_dir)
    rows = cmp.comparison_rows(one_to_one(best_pairs(left, right)), left, right, LEFT_BASE, RIGHT_BASE)
    report = cmp.price_report(rows, "strict", gap_min_score=NEAR_IDENTICAL, gap_as_text=True)
    stored = writers.write_csv_copy(report, output_path(spark, data_dir, "price_comparison_one_to_one"))
    return writers.publish_view(stored, view)


def sort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price report in display order, numbered from 1.

    Pairs come first, best score first, then offers without a counterpart. The
    report is sorted by range; a row's number is its place in its partition plus
    the rows of the partitions before it.
    """
    report = compare_prices_best(spark, data_dir)
    ordered = report.withColumn("_score", F.round("score", 12)).orderBy(
        "is_exclusive", F.desc("_score"), F.when(~F.col("is_exclusive"), F.col("pair_id")), "marketplace", "offer_id"
    )
    path = output_path(spark, data_dir, "price_comparison_sorted")
    numbered = ordered.drop("_score").withColumn("_row", F.monotonically_increasing_id())
    stored = spark.read.schema(numbered.schema).parquet(writers.write_parquet(numbered, path))
    part = F.shiftright("_row", 33)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))  # a row for each partition
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    place = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_first") + 1
    rows = stored.withColumn("_part", part).join(F.broadcast(firsts), "_part")
    return rows.select(place.alias("position"), *report.columns).orderBy("position")


EXPORT_COLUMNS = ["left_id", "left_title", "left_price", "right_id", "right_title", "right_price", "score"]


def export_pairs(pairs: DataFrame, path: str) -> DataFrame:
    """Writes matched pairs for business users as CSV and returns them: seven columns, header line.

    Fails, writing no CSV, when the input lacks a column or has no rows.
    """
    lost = [c for c in EXPORT_COLUMNS if c not in pairs.columns]
    if lost:
        raise MissingColumnsError(f"matched pairs lack columns: {', '.join(lost)}")
    out = pairs.select(*EXPORT_COLUMNS)
    if out.isEmpty():
        raise ValueError("no matched pairs to export")
    return writers.write_csv_copy(out, path)


def export_matches(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Threshold matches exported as a seven-column CSV."""
    pairs = match_threshold(spark, data_dir, threshold)
    path = output_path(spark, data_dir, "matched_pairs_export")
    return export_pairs(pairs, path)


RUN_ID_SHAPE = re.compile(r"^\d{8}_\d{6}$")


def snapshot_match_run(
    spark: SparkSession, data_dir: str, run_id: str | None = None, threshold: float = THRESHOLD, view: str = "similar_offer_pairs"
) -> DataFrame:
    """Stores this run's threshold pairs under ``run_id`` and returns them.

    Only the run's own partition is replaced, so other runs stay readable and
    a rerun, also after a stop part-way, leaves one copy of its pairs.
    """
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    if not RUN_ID_SHAPE.match(run_id):
        raise ValueError(f"run_id must look like yyyyMMdd_HHmmss, got {run_id!r}")
    left, right = shops(spark, data_dir)
    pairs = threshold_pairs(left, right, threshold).select("left_id", "right_id", "score")
    path = output_path(spark, data_dir, "similar_offer_pairs")
    writers.write_run(pairs, path, "run_id", run_id)
    stored = spark.read.schema("left_id long, right_id long, score double, run_id string").parquet(path)
    mine = stored.where(F.col("run_id") == run_id).select("run_id", "left_id", "right_id", "score")
    return writers.publish_view(mine, view)


def match_threshold_approx(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    bits_per_band: int = 8,
    recall_at_threshold: float = 0.95,
    seed: int = 7,
) -> DataFrame:
    """Threshold matches found through random-hyperplane banding, scores exact."""
    from mercato.operators.lsh import approx_similarity_pairs

    left, right = shops(spark, data_dir)
    return approx_similarity_pairs(
        left, right, "offer_id", "offer_id", threshold, bits_per_band, recall_at_threshold, seed
    )


def match_self_pairs_approx(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    bits_per_band: int = 8,
    recall_at_threshold: float = 0.95,
    seed: int = 7,
) -> DataFrame:
    """Near-duplicate competitor offers found through random-hyperplane banding, scores exact.

    Every returned pair has left_id < right_id and cosine strictly above the
    threshold, as in the exact self match; some pairs may be missed.
    """
    from mercato.operators.lsh import approx_similarity_pairs

    left, _ = shops(spark, data_dir)
    return approx_similarity_pairs(
        left, None, "offer_id", None, threshold, bits_per_band, recall_at_threshold, seed
    )


# DuckDB SQL stating the results above, over the tables as views.

_SCORED = f"""
l AS (SELECT offer_id, title, {sql_parts.brl('price')} AS price, url, category, extracted_at, embedding
      FROM market_offers WHERE embedding IS NOT NULL),
r AS (SELECT feed_id, title, {sql_parts.brl('price')} AS price, link AS url, category, extracted_at, embedding
      FROM feed_items WHERE embedding IS NOT NULL),
sc AS (SELECT l.offer_id AS left_id, r.feed_id AS right_id, {sql_parts.cosine('l.embedding', 'r.embedding')} AS score
       FROM l CROSS JOIN r),
best AS (SELECT left_id, right_id, score FROM sc
         QUALIFY ROW_NUMBER() OVER (PARTITION BY left_id ORDER BY score DESC, right_id) = 1),
best_ok AS (SELECT * FROM best WHERE score >= 0.75),
one AS (SELECT * FROM best_ok QUALIFY ROW_NUMBER() OVER (PARTITION BY right_id ORDER BY left_id) = 1)"""

MATCH_THRESHOLD_SQL = f"""
WITH {_SCORED}
SELECT sc.left_id, sc.right_id, l.title AS left_title, r.title AS right_title, l.price AS left_price,
  r.price AS right_price, l.url AS left_url, r.url AS right_url, l.category AS left_category,
  r.category AS right_category, l.extracted_at AS left_extracted_at, r.extracted_at AS right_extracted_at, sc.score
FROM sc JOIN l ON l.offer_id = sc.left_id JOIN r ON r.feed_id = sc.right_id
WHERE sc.score >= 0.7
"""

MATCH_BEST_SQL = f"WITH {_SCORED} SELECT left_id, right_id, score FROM best_ok"

MATCH_ONE_TO_ONE_SQL = f"WITH {_SCORED} SELECT left_id, right_id, score FROM one"

MATCH_SELF_PAIRS_SQL = f"""
WITH {_SCORED}
SELECT a.offer_id AS left_id, b.offer_id AS right_id, a.price AS left_price, b.price AS right_price,
  {sql_parts.cosine('a.embedding', 'b.embedding')} AS score
FROM l a JOIN l b ON a.offer_id < b.offer_id
WHERE {sql_parts.cosine('a.embedding', 'b.embedding')} > 0.7
"""

SCORE_BANDS_SQL = f"""
WITH {_SCORED}
SELECT left_id, right_id, score,
  CASE WHEN score = -1 THEN 'exclusivo' WHEN score >= 0.85 THEN 'muito similar'
       WHEN score >= 0.5 THEN 'moderadamente similar' ELSE 'pouco similar' END AS band_broad,
  CASE WHEN score = -1 THEN 'exclusivo' WHEN score >= 0.95 THEN 'alta'
       WHEN score >= 0.85 THEN 'moderada' ELSE 'baixa' END AS band_strict,
  CASE WHEN score >= 0.9 THEN 'Muito Similar' WHEN score >= 0.8 THEN 'Similar'
       WHEN score >= 0.7 THEN 'Moderadamente Similar' ELSE 'Pouco Similar' END AS band_graded
FROM sc WHERE score >= 0.7
"""

PAIR_PRICE_GAP_SQL = f"""
WITH {_SCORED}
SELECT b.left_id, b.right_id, b.score, l.price AS left_price, r.price AS right_price,
  CASE WHEN l.price IS NULL OR r.price IS NULL OR (l.price + r.price) / 2 = 0 THEN NULL
       ELSE abs(l.price - r.price) / ((l.price + r.price) / 2) * 100 END AS gap_pct
FROM best_ok b JOIN l ON l.offer_id = b.left_id JOIN r ON r.feed_id = b.right_id
"""


def _report_sql(pairs: str) -> str:
    """CTEs ending in ``rows``: report rows of the pairs CTE ``pairs`` plus exclusive offers."""
    return f"""
WITH {_SCORED},
m AS (SELECT * FROM {pairs}),
titles AS (SELECT l.title FROM m JOIN l ON l.offer_id = m.left_id UNION SELECT r.title FROM m JOIN r ON r.feed_id = m.right_id),
rows AS (
  SELECT m.left_id AS pair_id, 'left' AS marketplace, l.offer_id, l.title, l.price,
    CASE WHEN starts_with(l.url, 'http') THEN l.url ELSE '{LEFT_BASE}' || l.url END AS url,
    false AS is_exclusive, m.score, l.price AS p1, r.price AS p2
  FROM m JOIN l ON l.offer_id = m.left_id JOIN r ON r.feed_id = m.right_id
  UNION ALL
  SELECT m.left_id, 'right', r.feed_id, r.title, r.price,
    CASE WHEN starts_with(r.url, 'http') THEN r.url ELSE '{RIGHT_BASE}' || r.url END,
    false, m.score, l.price, r.price
  FROM m JOIN l ON l.offer_id = m.left_id JOIN r ON r.feed_id = m.right_id
  UNION ALL
  SELECT NULL, 'left', offer_id, title, price,
    CASE WHEN starts_with(url, 'http') THEN url ELSE '{LEFT_BASE}' || url END, true, -1.0, NULL, NULL
  FROM l WHERE title NOT IN (SELECT title FROM titles)
  UNION ALL
  SELECT NULL, 'right', feed_id, title, price,
    CASE WHEN starts_with(url, 'http') THEN url ELSE '{RIGHT_BASE}' || url END, true, -1.0, NULL, NULL
  FROM r WHERE title NOT IN (SELECT title FROM titles)
)"""


_GAP = "CASE WHEN p1 IS NULL OR p2 IS NULL OR (p1 + p2) / 2 = 0 THEN NULL ELSE abs(p1 - p2) / ((p1 + p2) / 2) * 100 END"

COMPARISON_ROWS_SQL = _report_sql("best_ok") + """
SELECT pair_id, marketplace, offer_id, title, price, url, is_exclusive, score FROM rows
"""

EXCLUSIVE_OFFERS_SQL = _report_sql("best_ok") + """
SELECT marketplace, offer_id, title, price, score, 'exclusivo' AS band FROM rows WHERE is_exclusive
"""

COMPARE_PRICES_BEST_SQL = _report_sql("best_ok") + f"""
SELECT pair_id, marketplace, offer_id, title, price, url, is_exclusive, score,
  CASE WHEN score = -1 THEN 'exclusivo' WHEN score >= 0.85 THEN 'muito similar'
       WHEN score >= 0.5 THEN 'moderadamente similar' ELSE 'pouco similar' END AS band,
  CASE WHEN is_exclusive THEN NULL ELSE {_GAP} END AS gap_pct
FROM rows
"""

COMPARE_PRICES_ONE_TO_ONE_SQL = _report_sql("one") + f"""
SELECT pair_id, marketplace, offer_id, title, price, url, is_exclusive, score,
  CASE WHEN score = -1 THEN 'exclusivo' WHEN score >= 0.95 THEN 'alta'
       WHEN score >= 0.85 THEN 'moderada' ELSE 'baixa' END AS band,
  CASE WHEN is_exclusive OR score < 0.9 OR ({_GAP}) IS NULL THEN NULL
       ELSE printf('%.2f%%', round({_GAP}, 2)) END AS gap_pct
FROM rows
"""

EXPORT_MATCHES_SQL = f"""
WITH {_SCORED}
SELECT sc.left_id, l.title AS left_title, l.price AS left_price, sc.right_id, r.title AS right_title,
  r.price AS right_price, sc.score
FROM sc JOIN l ON l.offer_id = sc.left_id JOIN r ON r.feed_id = sc.right_id
WHERE sc.score >= 0.7
"""


GROUP_DUPLICATE_OFFERS_SQL = f"""
WITH RECURSIVE o AS (SELECT offer_id, embedding FROM market_offers WHERE embedding IS NOT NULL),
link AS (SELECT a.offer_id AS a, b.offer_id AS b FROM o a JOIN o b ON a.offer_id <> b.offer_id
         WHERE {sql_parts.cosine('a.embedding', 'b.embedding')} >= 0.9),
reach AS (SELECT offer_id, offer_id AS other FROM o
          UNION SELECT r.offer_id, l.b FROM reach r JOIN link l ON l.a = r.other),
named AS (SELECT offer_id, MIN(other) AS group_id FROM reach GROUP BY offer_id)
SELECT offer_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM named
"""
"""Equal to ``group_duplicate_offers``, by following links from every offer."""

PRICE_POSITION_SQL = f"""
WITH p AS ({PAIR_PRICE_GAP_SQL})
SELECT f.category, COUNT(*) AS pairs, COUNT(*) FILTER (WHERE right_price < left_price) AS own_cheaper,
  COUNT(*) FILTER (WHERE right_price > left_price) AS own_dearer,
  MEDIAN((right_price - left_price) / left_price * 100) AS median_gap_pct
FROM p JOIN feed_items f ON f.feed_id = p.right_id WHERE left_price > 0 AND right_price > 0 GROUP BY f.category
"""
"""Equal to ``price_position``, by the median of SQL."""
