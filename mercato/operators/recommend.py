"""Recommendations: similar products, cross-sell suggestions and promotions.

Product similarity uses a one-hot category followed by the min-max scaled
price p. For two products of the same category the cosine is
(1 + p1 p2) / sqrt((1 + p1^2)(1 + p2^2)) = cos(atan p1 - atan p2), and across
categories it is at most 0.5. A product's most similar products are
therefore those of its category whose price is nearest, and
``recommend_similar`` finds them from neighbouring price groups without
forming every pair of a category. Where prices lie so close that scores tie
after rounding, it looks as far as the ties reach.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators import basket
from mercato.operators.rules import rank_candidates
from mercato.scratch import Scratch


def min_max_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds ``out`` = (x - lo) / (hi - lo) over the whole table.

    lo and hi are the smallest and largest non-null values, found by one
    aggregate. When lo equals hi, or every value is null, every row gets 1.0;
    otherwise a null stays null.
    """
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None or lo == hi:
        return df.withColumn(out, F.lit(1.0))
    return df.withColumn(out, (F.col(col) - F.lit(lo)) / F.lit(hi - lo))


def product_features(clean: DataFrame) -> DataFrame:
    """(item_id, level, p): upper-case cleaned category and scaled price, null price as 0."""
    scaled = min_max_scale(clean.select("item_id", "category", "price"), "price", "_p")
    return scaled.select(
        "item_id", F.upper("category").alias("level"), F.coalesce(F.col("_p"), F.lit(0.0)).alias("p")
    )


def _score(p1, p2):
    return (1.0 + p1 * p2) / (F.sqrt(1.0 + p1 * p1) * F.sqrt(1.0 + p2 * p2))


def _check_threshold(threshold: float) -> None:
    if threshold <= 0.5:
        raise ValueError(
            "similarity thresholds of 0.5 or less would pair products across categories, "
            "which means scoring every pair of products; use a threshold above 0.5"
        )


def product_similarity(clean: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Every ordered pair of distinct products with score >= threshold.

    Products of different categories score at most 0.5, so for thresholds
    above 0.5 only pairs within a category (null being its own) are formed.
    With p in [0, 1] every pair of one category scores above 0.7, so the
    result holds every ordered pair of each category by definition.
    """
    f = product_features(clean)
    a = f.select(F.col("item_id"), F.col("level"), F.col("p").alias("p1"))
    b = f.select(F.col("item_id").alias("candidate_id"), F.col("level").alias("level_b"), F.col("p").alias("p2"))
    _check_threshold(threshold)
    pairs = a.join(b, a.level.eqNullSafe(b.level_b)).withColumn("score", _score(F.col("p1"), F.col("p2")))
    return pairs.where((F.col("item_id") != F.col("candidate_id")) & (F.col("score") >= threshold)).select(
        "item_id", "candidate_id", "score"
    )


PRICE_BUCKETS = 1024
ROUNDING = 2e-15
"""Bound on how much rounding can lift the score of a farther price over that of a nearer one."""
FAN = 64
"""Blocks of neighbouring prices that make up one block of the next height."""
HEIGHT = 3


def _price_group_numbers(heads: DataFrame) -> DataFrame:
    """Adds g, the 1-based position of each distinct price within its category.

    Prices are first cut into buckets at their quantiles; a category's
    position offset per bucket comes from a running sum over at most
    PRICE_BUCKETS bucket counts, and prices are ranked only inside their
    bucket. No task ranks a whole category, however uneven the prices are.
    """
    shares = [k / PRICE_BUCKETS for k in range(1, PRICE_BUCKETS)]
    cuts = heads.agg(F.percentile_approx("p", shares, 10 * PRICE_BUCKETS)).first()[0] or [0.0]
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    keyed = Bucketizer(splits=splits, inputCol="p", outputCol="_b").transform(heads)
    counts = keyed.groupBy("level", "_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.partitionBy("level").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("level", "_b", F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("level", "_b").orderBy("p")
    return keyed.join(offsets, ["level", "_b"]).withColumn("g", F.col("_off") + F.row_number().over(within)).drop("_b", "_off")


def _best_of_group(scored: DataFrame, k: int) -> DataFrame:
    """(level, p, edge, best): the k + 1 best candidates of each price group, from rows with ids and their score."""
    order = Window.partitionBy("level", "p").orderBy(F.desc("score"), "candidate_id")
    rows = scored.select("level", "p", "edge", "score", F.explode("ids").alias("candidate_id"))
    first = rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k + 1)
    return first.groupBy("level", "p").agg(
        F.first("edge").alias("edge"), F.min("score").alias("least"), F.collect_list(F.struct("candidate_id", "score")).alias("best")
    )


def _tied_candidates(asking: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """(level, p, edge, ids, score): for each price group in ``asking``, all that can reach its score ``least``.

    Neighbouring price groups form blocks, and blocks form larger ones. A block
    whose prices all score the same offers its k + 1 lowest ids; others are
    opened. For a fixed rounded length of the candidate's vector, the rounded
    score never falls as its price grows, so the two ends of a block tell
    whether all of it ties.
    """
    heights = [groups.select("level", F.col("g").alias("block"), F.col("p").alias("lo"), F.col("p").alias("hi"), "ids")]
    for _ in range(HEIGHT):
        heights.append(
            heights[-1].groupBy("level", F.floor(F.col("block") / FAN).alias("block")).agg(
                F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"),
            )
        )
    p, lo, hi = F.col("p"), F.col("lo"), F.col("hi")
    tied = (F.sqrt(1.0 + lo * lo) == F.sqrt(1.0 + hi * hi)) & (_score(p, lo) == _score(p, hi))
    found, open_blocks = None, asking.select("level", "p", "edge", "least")
    for height, blocks in reversed(list(enumerate(heights))):
        if height < HEIGHT:
            blocks = blocks.withColumn("parent", F.floor(F.col("block") / FAN))
        met = open_blocks.join(blocks, ["level"] if height == HEIGHT else ["level", "parent"])
        met = met.where(_score(p, F.least(F.greatest(p, lo), hi)) + ROUNDING >= F.col("least"))
        done = met.where(tied).select("level", "p", "edge", "ids", _score(p, lo).alias("score"))
        found = done if found is None else found.union(done)
        open_blocks = met.where(~tied).select("level", "p", "edge", "least", F.col("block").alias("parent"))
    return found


def recommend_similar(clean: DataFrame, scratch: Scratch, k: int = 5, threshold: float = 0.7) -> DataFrame:
    """Up to k most similar other products per product (score desc, lower id on ties).

    Exact without forming all pairs of a category: products with equal price
    share a score towards anyone, so each (category, price) group offers only
    its k + 1 lowest ids, and the k nearest price groups on each side of a
    product hold its top k, unless the scores of farther ones tie with them
    after rounding. Those groups are searched as far as the ties reach. The
    result reads tables in ``scratch``, so it is to be stored before they go.
    """
    _check_threshold(threshold)
    level = F.coalesce(F.concat(F.lit("="), "level"), F.lit(""))  # products without a category are one of their own
    f = product_features(clean).withColumn("level", level)
    in_group = Window.partitionBy("level", "p").orderBy("item_id")
    heads = (
        f.withColumn("_r", F.row_number().over(in_group))
        .where(F.col("_r") <= k + 1)
        .groupBy("level", "p")
        .agg(F.collect_list("item_id").alias("ids"))
    )
    groups = scratch.keep(_price_group_numbers(scratch.keep(heads)))
    near = groups.select("level", "p", "g", F.explode(F.sequence(F.col("g") - k - 1, F.col("g") + k + 1)).alias("ng"))
    cand = near.join(groups.select("level", F.col("g").alias("ng"), F.col("p").alias("p2"), "ids"), ["level", "ng"])
    scored = cand.withColumn("score", _score(F.col("p"), F.col("p2")))
    outermost = F.when(F.abs(F.col("ng") - F.col("g")) == k + 1, F.col("score"))
    gathered = scored.groupBy("level", "p").agg(F.max(outermost).alias("edge"), F.collect_list(F.struct("ids", "score")).alias("near"))
    best = scratch.keep(_best_of_group(gathered.select("level", "p", "edge", F.inline("near")), k))
    farther = F.coalesce(F.col("edge") + ROUNDING >= F.col("least"), F.lit(False))
    asking = best.where(farther)
    if not asking.isEmpty():
        best = best.where(~farther).union(_best_of_group(_tied_candidates(asking, groups, k), k))
    pairs = (
        f.join(best, ["level", "p"])
        .select("item_id", F.inline("best"))
        .where((F.col("item_id") != F.col("candidate_id")) & (F.col("score") >= threshold))
    )
    ranked = rank_candidates(pairs, "item_id", "candidate_id", k=k, min_score=None)
    return ranked.select("item_id", F.col("rank").cast("int"), "candidate_id", "score")


def recommend_cross_sell(sales: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5, k: int = 5, min_score: float = 0.5) -> DataFrame:
    """Up to k companions per item from one-item rules mined over the given sales; score = confidence."""
    rules = basket.pair_rules(sales, min_support, min_confidence)
    cands = rules.select("item_id", F.col("companion_id").alias("candidate_id"), F.col("confidence").alias("score"))
    ranked = rank_candidates(cands, "item_id", "candidate_id", k=k, min_score=min_score)
    return ranked.select("item_id", F.col("rank").cast("int"), "candidate_id", "score")


def recommend_promotions(merged: DataFrame, k: int = 5) -> DataFrame:
    """The k best promotions: discount over the largest discount, ties by lower item id."""
    cands = merged.where(F.col("on_promo")).select("item_id", F.coalesce("discount_pct", F.lit(0.0)).alias("d"))
    top = cands.agg(F.max("d")).first()[0]
    score = F.lit(0.0) if not top else F.col("d") / F.lit(float(top))
    scored = cands.select("item_id", score.alias("score"))
    best = scored.orderBy(F.desc("score"), F.asc("item_id")).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc("item_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "score")


def recommend_all(
    products: DataFrame,
    similar: DataFrame,
    cross_sell: DataFrame,
    promotions: DataFrame,
    k: int = 5,
    min_score: float = 0.5,
) -> DataFrame:
    """One table of up to k similar, cross-sell and promotion suggestions per product.

    ``products`` holds item_id; ``similar`` and ``cross_sell`` hold item_id,
    candidate_id and score; ``promotions`` is the short promotion list
    (item_id, score), the same for every product. It has at most k rows by
    construction, so it is attached to each product as a literal array rather
    than through a join.
    """
    ids = products.select("item_id").distinct()
    sim = similar.join(ids, "item_id", "left_semi").select("item_id", F.lit("similar").alias("kind"), "candidate_id", "score")
    xs = cross_sell.join(ids, "item_id", "left_semi").select("item_id", F.lit("cross_sell").alias("kind"), "candidate_id", "score")
    promo_rows = promotions.orderBy(F.desc("score"), "item_id").limit(k).collect()
    promo_list = F.array(
        *[F.struct(F.lit(r["item_id"]).alias("candidate_id"), F.lit(r["score"]).cast("double").alias("score")) for r in promo_rows]
    ) if promo_rows else F.array().cast("array<struct<candidate_id:string,score:double>>")
    promo = ids.select("item_id", F.lit("promotion").alias("kind"), F.inline(promo_list))
    every = sim.unionByName(xs).unionByName(promo)
    ranked = rank_candidates(every, "item_id", "candidate_id", k=k, min_score=min_score, partition_cols=("kind",))
    return ranked.select("item_id", "kind", F.col("rank").cast("int"), "candidate_id", "score")
