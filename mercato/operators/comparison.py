"""Price comparison between a competitor (left) and the own shop (right).

Offers of both shops are prepared into one shape, matched by embedding
similarity, and turned into report rows: two rows per matched pair and one
row per offer without counterpart, with price gaps and similarity bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.prices import diff_mean, format_percent, parse_price
from mercato.functions.text import absolute_url
from mercato.functions.vectors import similarity_band

LEFT, RIGHT = "left", "right"
SIDE_COLUMNS = ["offer_id", "title", "price", "url", "category", "extracted_at"]


def prepare_offers(offers: DataFrame, marketplace: str = LEFT, dialect: str = "brl") -> DataFrame:
    """Competitor offers ready for matching: side tag, price read, rows without embedding dropped.

    Row-wise only, so it also runs on a streaming DataFrame.
    """
    return offers.where(F.col("embedding").isNotNull()).select(
        "offer_id",
        "title",
        F.lit(marketplace).alias("marketplace"),
        parse_price(F.col("price"), dialect, offers.schema["price"].dataType).alias("price"),
        "url",
        "category",
        "embedding",
    )


def side(df: DataFrame, id_col: str, url_col: str, dialect: str = "brl") -> DataFrame:
    """One shop's offers in the common shape: offer_id, title, price, url, category,
    extracted_at and embedding (prices read, nothing dropped)."""
    return df.select(
        F.col(id_col).cast("long").alias("offer_id"),
        "title",
        parse_price(F.col("price"), dialect, df.schema["price"].dataType).alias("price"),
        F.col(url_col).alias("url"),
        "category",
        "extracted_at",
        "embedding",
    )


def pair_details(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Adds both sides' title, price, url, category and extraction time to (left_id, right_id, score)."""
    ls = left.select(*[F.col(c).alias(f"left_{c}" if c != "offer_id" else "left_id") for c in SIDE_COLUMNS])
    rs = right.select(*[F.col(c).alias(f"right_{c}" if c != "offer_id" else "right_id") for c in SIDE_COLUMNS])
    out = pairs.join(ls, "left_id").join(rs, "right_id")
    return out.select(
        "left_id", "right_id", "left_title", "right_title", "left_price", "right_price", "left_url", "right_url",
        "left_category", "right_category", "left_extracted_at", "right_extracted_at", "score",
    )


def matched_titles(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct titles of both sides of matched pairs."""
    lt = pairs.join(left.select(F.col("offer_id").alias("left_id"), "title"), "left_id").select("title")
    rt = pairs.join(right.select(F.col("offer_id").alias("right_id"), "title"), "right_id").select("title")
    return lt.unionByName(rt).distinct()


def exclusive_offers(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Offers of either shop, with an embedding, whose title equals no matched title.

    Titles compare as exact text, so an unmatched offer sharing a matched
    title is not exclusive.
    """
    titles = matched_titles(pairs, left, right)
    both = left.where(F.col("embedding").isNotNull()).select(F.lit(LEFT).alias("marketplace"), "offer_id", "title", "price", "url").unionByName(
        right.where(F.col("embedding").isNotNull()).select(F.lit(RIGHT).alias("marketplace"), "offer_id", "title", "price", "url")
    )
    return both.join(titles, both.title.eqNullSafe(titles.title), "left_anti").select(
        "marketplace", "offer_id", "title", "price", "url", F.lit(-1.0).alias("score"), F.lit("exclusivo").alias("band")
    )


def comparison_rows(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    left_base: str,
    right_base: str,
) -> DataFrame:
    """Two rows per matched pair ('left' then 'right', pair_id = left offer id) and one
    row per exclusive offer (pair_id null, score -1), links made absolute."""
    lsel = left.select(F.col("offer_id").alias("left_id"), F.col("title").alias("l_title"), F.col("price").alias("l_price"), F.col("url").alias("l_url"))
    rsel = right.select(F.col("offer_id").alias("right_id"), F.col("title").alias("r_title"), F.col("price").alias("r_price"), F.col("url").alias("r_url"))
    wide = pairs.join(lsel, "left_id").join(rsel, "right_id")
    two = F.array(
        F.struct(
            F.lit(LEFT).alias("marketplace"), F.col("left_id").alias("offer_id"), F.col("l_title").alias("title"),
            F.col("l_price").alias("price"), absolute_url("l_url", left_base).alias("url"),
        ),
        F.struct(
            F.lit(RIGHT).alias("marketplace"), F.col("right_id").alias("offer_id"), F.col("r_title").alias("title"),
            F.col("r_price").alias("price"), absolute_url("r_url", right_base).alias("url"),
        ),
    )
    matched = wide.select(
        F.col("left_id").alias("pair_id"), F.inline(two), F.lit(False).alias("is_exclusive"), "score",
        F.col("l_price").alias("_p1"), F.col("r_price").alias("_p2"),
    )
    excl = exclusive_offers(pairs, left, right)
    lone = excl.select(
        F.lit(None).cast("long").alias("pair_id"),
        "marketplace",
        "offer_id",
        "title",
        "price",
        F.when(F.col("marketplace") == LEFT, absolute_url("url", left_base)).otherwise(absolute_url("url", right_base)).alias("url"),
        F.lit(True).alias("is_exclusive"),
        F.lit(-1.0).alias("score"),
        F.lit(None).cast("double").alias("_p1"),
        F.lit(None).cast("double").alias("_p2"),
    )
    return matched.unionByName(lone)


def price_report(rows: DataFrame, scheme: str = "broad", gap_min_score: float | None = None, gap_as_text: bool = False) -> DataFrame:
    """Adds the band and the price gap of each pair to comparison rows.

    The gap is |p1 - p2| / mean(p1, p2) * 100, computed once on the pair and
    placed on both of its rows; exclusive rows have none. With
    ``gap_min_score`` only pairs scoring at least that get a gap; with
    ``gap_as_text`` it is written like '12.50%'.
    """
    gap = diff_mean("_p1", "_p2")
    if gap_min_score is not None:
        gap = F.when(F.col("score") >= gap_min_score, gap)
    gap = F.when(~F.col("is_exclusive"), gap)
    if gap_as_text:
        gap = format_percent(gap)
    return rows.select(
        "pair_id", "marketplace", "offer_id", "title", "price", "url", "is_exclusive", "score",
        similarity_band("score", scheme).alias("band"), gap.alias("gap_pct"),
    )
