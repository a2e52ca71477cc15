"""Rule history: describing, relating to sales, tracing to customers,
comparing snapshots and ranking companion items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.basket import item_names, order_items, pair_rules
from mercato.operators.customers import one_item_rules

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "snapshot_date"]


def describe_rules(rules: DataFrame, products: DataFrame) -> DataFrame:
    """One-item rules with the names of both items; rules with an unnamed item drop out."""
    names = item_names(products)
    single = rules.where((F.size("antecedent") == 1) & (F.size("consequent") == 1)).select(
        F.col("antecedent")[0].alias("item_id"), F.col("consequent")[0].alias("companion_id"), "confidence"
    )
    return (
        single.join(names.select("item_id", F.col("name").alias("item_name")), "item_id")
        .join(names.select(F.col("item_id").alias("companion_id"), F.col("name").alias("companion_name")), "companion_id")
        .select("item_id", "companion_id", "item_name", "companion_name", "confidence")
    )


def rules_with_sales(rules: DataFrame, sales: DataFrame) -> DataFrame:
    """Each rule row with every sales line of its first stored antecedent item."""
    keyed = rules.select("antecedent", "consequent", "confidence", F.get("antecedent", 0).alias("_a"))
    lines = sales.select("order_id", "seq", "item_id", "customer_id")
    return keyed.join(lines, keyed._a == lines.item_id).select(
        "antecedent", "consequent", "confidence", "order_id", "seq", "item_id", "customer_id"
    )


def rule_line_counts(rules: DataFrame, sales: DataFrame) -> DataFrame:
    """Lines of each rule's first antecedent item and that count's share among rules sharing the item.

    Lines are counted per item before the join, so sales lines are never
    multiplied by rules.
    """
    keyed = rules.select("antecedent", "consequent", "confidence", F.get("antecedent", 0).alias("_a"))
    lines = sales.where(F.col("item_id").isNotNull()).groupBy(F.col("item_id").alias("_a")).agg(
        F.count(F.lit(1)).alias("rule_lines")
    )
    per_item = keyed.groupBy("_a").agg(F.count(F.lit(1)).alias("_rules"))
    out = (
        keyed.join(lines, "_a", "left")
        .join(per_item, "_a", "left")
        .withColumn("rule_lines", F.coalesce("rule_lines", F.lit(0)).cast("long"))
        .withColumn("item_lines", (F.col("rule_lines") * F.col("_rules")).cast("long"))
    )
    return out.select(
        "antecedent",
        "consequent",
        "confidence",
        "rule_lines",
        "item_lines",
        F.try_divide(F.col("rule_lines") * 100.0, F.col("item_lines")).alias("pct"),
    )


def rule_customer_trace(rules: DataFrame, sales: DataFrame) -> DataFrame:
    """For each distinct rule, the orders holding all its items and each order's customer.

    A rule first meets the orders of its rarest item, and only these are looked
    up for the others. A popular item is thus never joined to every rule that
    names it.
    """
    items = F.array_distinct(F.concat("antecedent", "consequent"))
    keys = ["antecedent", "consequent"]
    distinct_rules = rules.select(F.array_sort("antecedent").alias("antecedent"), F.array_sort("consequent").alias("consequent")).distinct()
    order_items = sales.where(F.col("item_id").isNotNull()).select("order_id", "item_id").distinct()
    popularity = order_items.groupBy("item_id").agg(F.count("*").alias("orders"))
    named = distinct_rules.select(*keys, items.alias("items"), F.explode(items).alias("item_id")).join(popularity, "item_id")
    rarest = named.groupBy(*keys, "items").agg(F.min_by("item_id", F.struct("orders", "item_id")).alias("item_id"), F.count("*").alias("sold"))
    candidates = rarest.where(F.col("sold") == F.size("items")).join(order_items, "item_id")
    matched = (
        candidates.select(*keys, "order_id", "sold", F.explode("items").alias("item_id"))
        .join(order_items, ["order_id", "item_id"])
        .groupBy(*keys, "order_id", "sold")
        .agg(F.count("*").alias("hits"))
        .where("hits = sold")
    )
    buyers = sales.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    return matched.join(buyers, "order_id").select(*keys, "order_id", "customer_id")


def backtest_rules(past: DataFrame, later: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """One-item rules mined from ``past`` sales, with how often they came true in ``later`` ones.

    Later baskets are only counted for pairs that are rules. Each pair starts
    from its item in fewer later baskets, so a popular item is looked up in the
    baskets of the other one, not the other way round.
    """
    rules = pair_rules(past, min_support, min_confidence).select("item_id", "companion_id", F.col("confidence").alias("past_confidence"))
    baskets = order_items(later)
    bought = baskets.groupBy("item_id").agg(F.count("*").alias("later_item_orders"))
    ends = F.least("item_id", "companion_id").alias("x"), F.greatest("item_id", "companion_id").alias("y")
    pairs = rules.select(*ends).distinct()
    pairs = pairs.join(bought.toDF("x", "n_x"), "x").join(bought.toDF("y", "n_y"), "y")
    swap = F.col("n_y") < F.col("n_x")
    pairs = pairs.select("x", "y", F.when(swap, F.col("y")).otherwise(F.col("x")).alias("rare"), F.when(swap, F.col("x")).otherwise(F.col("y")).alias("common"))
    both = baskets.join(pairs, F.col("item_id") == F.col("rare")).select("order_id", "x", "y", F.col("common").alias("item_id"))
    joint = both.join(baskets, ["order_id", "item_id"]).groupBy("x", "y").agg(F.count("*").alias("n"))
    found = rules.select("*", *ends).join(joint, ["x", "y"], "left").join(bought, "item_id", "left")
    pair_orders, item_orders = F.coalesce("n", F.lit(0)).cast("long"), F.coalesce("later_item_orders", F.lit(0)).cast("long")
    return found.select(
        "item_id", "companion_id", "past_confidence", item_orders.alias("later_item_orders"), pair_orders.alias("later_pair_orders"),
        F.try_divide(pair_orders, item_orders).alias("later_confidence"),
    )


def _normalized(rules: DataFrame) -> DataFrame:
    return rules.select(
        F.array_sort(F.array_distinct("antecedent")).alias("antecedent"),
        F.array_sort("consequent").alias("consequent"),
        "confidence",
        "snapshot_date",
    )


def rule_snapshot_changes(rules: DataFrame) -> DataFrame:
    """Rules added, removed or kept between the two newest snapshots, with both confidences."""
    newest = rules.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(2).collect()
    new_date = newest[0][0] if newest else None
    old_date = newest[1][0] if len(newest) > 1 else None
    norm = _normalized(rules)

    def snapshot(day, name):
        if day is None:
            return norm.where(F.lit(False)).groupBy("antecedent", "consequent").agg(F.max("confidence").alias(name))
        return norm.where(F.col("snapshot_date") == F.lit(day)).groupBy("antecedent", "consequent").agg(
            F.max("confidence").alias(name)
        )

    old = snapshot(old_date, "old_confidence")
    new = snapshot(new_date, "new_confidence")
    both = old.join(new, ["antecedent", "consequent"], "full_outer")
    status = (
        F.when(F.col("old_confidence").isNull(), F.lit("added"))
        .when(F.col("new_confidence").isNull(), F.lit("removed"))
        .otherwise(F.lit("kept"))
    )
    return both.select("antecedent", "consequent", status.alias("status"), "old_confidence", "new_confidence")


def rank_candidates(
    candidates: DataFrame,
    key: str,
    candidate: str,
    score: str = "score",
    k: int = 5,
    min_score: float | None = 0.5,
    partition_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Best ``k`` candidates per key by score descending, ties by lower candidate; rank 1..k.

    A null score counts as 0. Spark turns the rank filter into a group limit
    that keeps only k rows per key before the shuffle.
    """
    scored = candidates.withColumn(score, F.coalesce(F.col(score).cast("double"), F.lit(0.0)))
    if min_score is not None:
        scored = scored.where(F.col(score) >= min_score)
    w = Window.partitionBy(*partition_cols, key).orderBy(F.desc(score), F.asc(candidate))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_recommendations(rules: DataFrame, k: int = 5, min_score: float = 0.5, allowed: DataFrame | None = None) -> DataFrame:
    """Top companions per item from one-item rules (greatest confidence per pair).

    With ``allowed`` (a DataFrame of item_id) only those companions are ranked.
    """
    pairs = one_item_rules(rules)
    if allowed is not None:
        pairs = pairs.join(allowed.select(F.col("item_id").alias("b")).distinct(), "b", "left_semi")
    ranked = rank_candidates(
        pairs.select(F.col("a").alias("item_id"), F.col("b").alias("companion_id"), F.col("confidence").alias("score")),
        "item_id",
        "companion_id",
        k=k,
        min_score=min_score,
    )
    return ranked.select("item_id", F.col("rank").cast("int"), "companion_id", "score")
