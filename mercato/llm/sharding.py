"""Placement of documents in a tree of regions, racks and shards.

A document descends the tree; at each node it draws a hash-based number for
every child, scaled by the child's weight, and takes the smallest. A change of
weight moves only documents into or out of the subtree where it happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import keep

Tree = dict[str, dict[str, dict[int, float]]]
"""Region to rack to shard to its weight."""

SLOT_GROUPS = 1024


def even_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> Tree:
    """Shards 0, 1, 2, ... of equal weight."""
    return {
        f"region-{r}": {f"rack-{r}-{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)}
        for r in range(regions)
    }


def grown(tree: Tree) -> Tree:
    """``tree`` with one more shard, in a region of its own, so that documents move only into that shard."""
    number = sum(len(shards) for racks in tree.values() for shards in racks.values())
    return tree | {f"region-of-{number}": {f"rack-of-{number}": {number: 1.0}}}


def _child(key: Column, parent: Column | None, children: dict[str | None, dict[str, float]]) -> Column:
    """The child of ``parent`` with the smallest draw."""
    options = {p: F.array(*[F.struct(F.lit(c).alias("name"), F.lit(float(w)).alias("weight")) for c, w in own.items()]) for p, own in children.items()}
    own = options[None] if parent is None else F.create_map(*[x for p, o in options.items() for x in (F.lit(p), o)])[parent]

    def draw(child: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(share) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(own, draw))["name"]


def place(documents: DataFrame, tree: Tree, key: str, prefix: str = "") -> DataFrame:
    """``documents`` with the columns region, rack and shard for the hashed ``key``."""
    racks = {region: {rack: sum(shards.values()) for rack, shards in own.items()} for region, own in tree.items()}
    regions = {region: sum(own.values()) for region, own in racks.items()}
    shards = {rack: {str(s): w for s, w in own.items()} for own in tree.values() for rack, own in own.items()}
    region, rack, shard = (prefix + name for name in ("region", "rack", "shard"))
    documents = documents.withColumn(region, _child(F.col(key), None, {None: regions}))
    documents = documents.withColumn(rack, _child(F.col(key), F.col(region), racks))
    return documents.withColumn(shard, _child(F.col(key), F.col(rack), shards).cast("int"))


def shard_documents(documents: DataFrame, tree: Tree | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: size and checksum of its text, where it lies, its slot there, and its shard after growth.

    Only the id decides the place; a row without one is placed by its text. Null
    texts count as empty. Repeated rows share a shard and get a slot each. Slots
    of a shard are numbered from 0 without gaps; texts are not shuffled. Other
    columns play no part, whatever their names.
    """
    tree = tree or even_tree()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = documents.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("key", F.xxhash64("id", F.when(F.col("id").isNull(), F.struct("text_crc32", "size"))))
    rows = place(place(rows, tree, "key"), grown(tree), "key", "grown_")
    rows = keep(rows.withColumn("part", F.pmod("key", F.lit(SLOT_GROUPS))), "placed")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    firsts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")) - 1
    return (
        rows.withColumn("within", within)
        .join(F.broadcast(firsts), ["shard", "part"])  # SLOT_GROUPS rows for each shard
        .select(F.col("id").alias(id_col), "size", "text_crc32", "region", "rack", "shard", (F.col("first") + F.col("within")).alias("slot"), "grown_shard")
    )
