"""Groups of rows whose embeddings are alike, directly or over a chain of others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.vectors import norm
from mercato.operators.components import connected_components
from mercato.operators.similarity import similarity_pairs
from mercato.scratch import Scratch


def duplicate_groups(offers: DataFrame, scratch: Scratch, threshold: float = 0.9) -> DataFrame:
    """``(offer_id, group_id, group_size)`` for every offer with an embedding; ids are unique.

    Offers are linked when the cosine of their embeddings is at least
    ``threshold``. All that a chain of links joins are one group, named by its
    lowest id. Equal embeddings are compared once, and of a large group of alike
    ones only a few links for each leave a task, never all pairs. An embedding of
    zeros, or with missing or infinite entries, is alike to nothing.
    """
    vector = F.col("embedding")
    rows = offers.where(vector.isNotNull()).select(
        F.col("offer_id").cast("long").alias("offer_id"), "embedding",
        *[F.xxhash64(F.lit(salt), vector).alias(f"same_{salt}") for salt in (1, 2)],
        F.coalesce((norm(vector) > 0) & (norm(vector) < float("inf")), F.lit(False)).alias("usable"),
    )
    same = ["same_1", "same_2"]
    usable = rows.where("usable")
    firsts = scratch.keep(usable.groupBy(*same).agg(F.min("offer_id").alias("first_id"), F.any_value("embedding").alias("embedding")))
    links = similarity_pairs(firsts, None, "first_id", threshold=threshold, mode="links")
    names = connected_components(links.select(F.col("left_id").alias("a"), F.col("right_id").alias("b")), scratch)
    named = firsts.join(names, F.col("first_id") == F.col("id"), "left").select(*same, F.coalesce("component", "first_id").alias("group_id"))
    grouped = usable.join(named, same).select("offer_id", "group_id").union(
        rows.where("not usable").select("offer_id", F.col("offer_id").alias("group_id"))
    )
    grouped = scratch.keep(grouped)
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("offer_id", "group_id", "group_size")
