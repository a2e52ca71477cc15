"""Exact medians of groups of any size, without a group ever lying in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_BUCKETS = 1024


def group_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, median)``: the middle value of each group, or the mean of the two middle ones; null is a group.

    Equal values are counted together. The distinct ones are dealt to buckets of
    ascending values; counts of whole buckets tell in which the middle lies, and
    only there are values put in order. Null and NaN values are left out.
    """
    counted = rows.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(group, F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    shares = [k / VALUE_BUCKETS for k in range(1, VALUE_BUCKETS)]
    cuts = counted.agg(F.percentile_approx("_v", shares, 10 * VALUE_BUCKETS)).first()[0] or [0.0]
    splits = [float("-inf"), *sorted(set(cuts) - {float("-inf"), float("inf")}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(counted)
    sizes = dealt.groupBy(group, "_b").agg(F.sum("_n").alias("_size"))  # at most one row for each bucket of a group
    own = Window.partitionBy(group)
    before = F.coalesce(F.sum("_size").over(own.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select(group, "_b", "_size", before.alias("_before"), F.sum("_size").over(own).alias("_total"))
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor((F.col("_total") + 2) / 2)
    middle = sizes.where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low))
    middle = middle.select(F.col(group).alias("_g"), F.col("_b").alias("_mb"), "_before", low.alias("_low"), high.alias("_high"))
    near = dealt.join(middle, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_b") == F.col("_mb")))
    up_to = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    placed = near.select(group, "_v", "_low", "_high", (up_to - F.col("_n") + 1).alias("_first"), up_to.alias("_last"))
    holds = [F.when(F.col(place).between(F.col("_first"), F.col("_last")), F.col("_v")) for place in ("_low", "_high")]
    return placed.groupBy(group).agg(((F.max(holds[0]) + F.max(holds[1])) / 2).alias("median"))
