"""Basket analysis: baskets, frequent item sets, association rules and the
cross-sell reports built on them.

Two mining paths share one set of definitions. A basket is the set of
non-null items of one order, and ``n`` is the number of baskets. A set is
frequent when at least ``ceil(min_support * n)`` baskets contain it:

* ``fit_fp_growth`` runs Spark MLlib's parallel FP-Growth and yields item
  sets and rules of any size.
* ``pair_rules`` finds one-item rules a -> b directly. Items below the
  minimum count cannot be in a frequent pair, so they are removed before
  pairing. A basket then yields pairs of frequent items only, which bounds
  the work of even a very large order. The pairs come from an equi-join of
  (order, item) rows on the order, never from an array built per basket, so
  adaptive skew handling can split a hot order across tasks. Counts are
  combined map-side before the shuffle. Segment columns mine many store and
  category segments in the same job.

Mining reads some tables several times. Spark shuffles them once if the sales
come from files, but anew for each use if the sales are cached. Callers with
cached sales therefore pass ``keep``, which stores a table until they are done.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SUPPORT = 0.001
DEFAULT_MIN_CONFIDENCE = 0.05

Keep = Callable[[DataFrame], DataFrame]


def not_kept(df: DataFrame) -> DataFrame:
    """The table as it is, for callers that store nothing."""
    return df


def order_items(sales: DataFrame, segment_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct (segment, order, item) rows with a non-null item: baskets in long form."""
    return sales.where(F.col("item_id").isNotNull()).select(*segment_cols, "order_id", "item_id").distinct()


def baskets(sales: DataFrame) -> DataFrame:
    """One row per order with a non-null item: its sorted, duplicate-free items."""
    return (
        sales.where(F.col("item_id").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )


def distinct_orders(sales: DataFrame) -> int:
    """Number of distinct order ids, as one scalar computed by Spark."""
    return int(sales.agg(F.countDistinct("order_id")).first()[0])


def min_count(min_support: float, n: int) -> int:
    """Smallest basket count a frequent set needs: ceil(min_support * n), in exact decimal."""
    return int(math.ceil(Decimal(str(min_support)) * n))


def fit_fp_growth(
    basket_df: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    keep: Keep = not_kept,
):
    """Fits MLlib FP-Growth to a DataFrame with an ``items`` array column.

    MLlib takes ceil(min_support * n) in floating point, which can land one
    above the exact count (0.07 * 100 gives 7.000000000000001). The support
    handed to it is therefore (exact count - 0.5) / n, whose ceiling is the
    exact count.
    """
    from pyspark.ml.fpm import FPGrowth

    items = keep(basket_df.select("items"))
    n = items.count()
    support = (min_count(min_support, n) - 0.5) / n if n else min_support
    fp = FPGrowth(itemsCol="items", minSupport=max(support, 0.0), minConfidence=min_confidence)
    return fp.fit(items)


def frequent_itemsets(sales: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Every item set in at least ceil(min_support * n) baskets, sorted, with its basket count."""
    model = fit_fp_growth(baskets(sales), min_support)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def association_rules(
    sales: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    keep: Keep = not_kept,
) -> DataFrame:
    """Rules Z \\ {y} -> {y} over the frequent sets Z, with confidence, lift and support."""
    model = fit_fp_growth(baskets(sales), min_support, min_confidence, keep)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.array_sort("consequent").alias("consequent"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
        F.col("support").cast("double").alias("support"),
    )


def _segment_thresholds(ob: DataFrame, segment_cols: Sequence[str], min_support: float) -> DataFrame:
    return (
        ob.groupBy(*segment_cols)
        .agg(F.countDistinct("order_id").alias("n"))
        .withColumn("min_count", F.ceil(F.lit(Decimal(str(min_support))) * F.col("n")).cast("long"))
    )


def pair_rules(
    sales: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    segment_cols: Sequence[str] = (),
    keep: Keep = not_kept,
) -> DataFrame:
    """One-item rules a -> b with their basket counts, per segment.

    Columns: segment columns, item_id, companion_id, item_orders (baskets
    holding a), companion_orders, pair_orders (baskets holding both), n,
    confidence and lift = confidence / (companion_orders / n). A pair is kept
    when pair_orders >= ceil(min_support * n) and confidence >= min_confidence.
    """
    seg = list(segment_cols)
    ob = keep(order_items(sales, seg))
    if seg:
        thresholds = _segment_thresholds(ob, seg, min_support)
    else:
        # One segment: the basket count is a single number.
        n = ob.select("order_id").distinct().count()
        thresholds = None
        global_min = max(min_count(min_support, n), 1)

    item_orders = ob.groupBy(*seg, "item_id").agg(F.count(F.lit(1)).alias("item_orders"))
    if thresholds is not None:
        item_orders = item_orders.join(thresholds, seg).where(F.col("item_orders") >= F.col("min_count"))
    else:
        item_orders = item_orders.where(F.col("item_orders") >= global_min).withColumns(
            {"n": F.lit(n).cast("long"), "min_count": F.lit(global_min).cast("long")}
        )

    item_orders = keep(item_orders)
    frequent = ob.join(item_orders.select(*seg, "item_id"), [*seg, "item_id"], "left_semi")
    a = frequent.select(*seg, "order_id", F.col("item_id").alias("x"))
    b = frequent.select(*seg, "order_id", F.col("item_id").alias("y"))
    pairs = (
        a.join(b, [*seg, "order_id"])
        .where(F.col("x") < F.col("y"))
        .groupBy(*seg, "x", "y")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
    )
    both_ways = pairs.select(*seg, F.stack(F.lit(2), "x", "y", "y", "x").alias("item_id", "companion_id"), "pair_orders")
    counts = item_orders.select(*seg, "item_id", "item_orders", "n", "min_count")
    companions = item_orders.select(*seg, F.col("item_id").alias("companion_id"), F.col("item_orders").alias("companion_orders"))
    rules = (
        both_ways.join(counts, [*seg, "item_id"])
        .join(companions, [*seg, "companion_id"])
        .where(F.col("pair_orders") >= F.col("min_count"))
        .withColumn("confidence", F.col("pair_orders") / F.col("item_orders"))
        .where(F.col("confidence") >= min_confidence)
        .withColumn("lift", F.col("confidence") / (F.col("companion_orders") / F.col("n")))
    )
    return rules.select(
        *seg, "item_id", "companion_id", "item_orders", "companion_orders", "pair_orders", "n", "confidence", "lift"
    )


def item_names(products: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Name of each item: the name of its lowest-seq catalog row, as stored."""
    return products.groupBy(*key_cols, "item_id").agg(F.min_by("name", "seq").alias("name"))


def name_rules(rules: DataFrame, names: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Adds item_name and companion_name; rules with an unnamed item drop out."""
    keys = list(key_cols)
    first = names.select(*keys, "item_id", F.col("name").alias("item_name"))
    second = names.select(*keys, F.col("item_id").alias("companion_id"), F.col("name").alias("companion_name"))
    return rules.join(first, [*keys, "item_id"]).join(second, [*keys, "companion_id"])


KPI_COLUMNS = ["item_id", "companion_id", "item_name", "companion_name", "item_orders", "pair_orders", "confidence_pct", "lift"]


def cross_sell_kpis(
    sales: DataFrame,
    products: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    segment_cols: Sequence[str] = (),
    keep: Keep = not_kept,
) -> DataFrame:
    """Cross-sell KPIs of one-item rules: counts, confidence in percent and lift, named.

    ``sales`` are the analysed lines and ``products`` the catalog rows that
    name items. With segment columns, rules and names are per segment.
    """
    seg = list(segment_cols)
    rules = pair_rules(sales, min_support, min_confidence, seg, keep)
    named = name_rules(rules, item_names(products, seg), seg)
    return named.select(
        *seg,
        "item_id",
        "companion_id",
        "item_name",
        "companion_name",
        F.col("item_orders").cast("long"),
        F.col("pair_orders").cast("long"),
        (F.col("confidence") * 100.0).alias("confidence_pct"),
        F.col("lift").cast("double"),
    )


def cross_sell_kpis_lines(
    sales: DataFrame,
    products: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Cross-sell KPIs with the old dashboard's line-count arithmetic.

    The rules and names are those of ``cross_sell_kpis``. item_lines counts
    the sales lines of the item and pair_lines repeats it, because the old
    report counted only the antecedent's lines; confidence is therefore 100%
    and lift is distinct orders over the companion's lines.
    """
    rules = name_rules(pair_rules(sales, min_support, min_confidence), item_names(products))
    lines = sales.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"))
    orders = distinct_orders(sales)
    out = rules.join(lines.select("item_id", F.col("lines").alias("item_lines")), "item_id").join(
        lines.select(F.col("item_id").alias("companion_id"), F.col("lines").alias("companion_lines")), "companion_id"
    )
    return out.select(
        "item_id",
        "companion_id",
        "item_name",
        "companion_name",
        F.col("item_lines").cast("long"),
        F.col("item_lines").cast("long").alias("pair_lines"),
        F.lit(100.0).alias("confidence_pct"),
        (F.lit(orders) / F.col("companion_lines")).alias("lift"),
    )


def basket_report(
    sales: DataFrame,
    products: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Product, companion, their names, purchases of the product, joint purchases and percentage."""
    k = cross_sell_kpis(sales, products, min_support, min_confidence)
    return k.select(
        "item_id", "companion_id", "item_name", "companion_name", "item_orders", "pair_orders",
        F.col("confidence_pct").alias("pct"),
    )


def item_support(sales: DataFrame) -> DataFrame:
    """Lines of each item and lines over distinct orders, as the old dashboard defines support."""
    lines = sales.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"))
    orders = distinct_orders(sales)
    return lines.select(
        "item_id", F.col("lines").cast("long"), F.try_divide(F.col("lines"), F.lit(orders).cast("double")).alias("support")
    )


def pair_counts(sales: DataFrame) -> DataFrame:
    """Every ordered pair of distinct items bought in the same basket, with counts.

    pair_orders counts baskets holding both, item_orders baskets holding the
    first item, and pct = 100 * pair_orders / item_orders.
    """
    ob = order_items(sales)
    a = ob.select("order_id", F.col("item_id").alias("x"))
    b = ob.select("order_id", F.col("item_id").alias("y"))
    upper = a.join(b, "order_id").where(F.col("x") < F.col("y")).groupBy("x", "y").agg(F.count(F.lit(1)).alias("pair_orders"))
    both = upper.select(F.col("x").alias("item_id"), F.col("y").alias("companion_id"), "pair_orders").unionByName(
        upper.select(F.col("y").alias("item_id"), F.col("x").alias("companion_id"), "pair_orders")
    )
    item_orders = ob.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_orders"))
    return both.join(item_orders, "item_id").select(
        "item_id",
        "companion_id",
        F.col("pair_orders").cast("long"),
        F.col("item_orders").cast("long"),
        (F.lit(100.0) * F.col("pair_orders") / F.col("item_orders")).alias("pct"),
    )
