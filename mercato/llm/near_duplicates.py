"""Near-duplicate documents: MinHash signatures searched as an LSH forest.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches the threshold. The forest sorts the signatures in several orders (its
trees); documents that share a prefix of an order lie in one region of that
tree and are candidates for each other. The depth of the prefix adapts to the
region: two values are enough where few documents meet, and crowded regions,
such as documents that quote the same passage, are searched with longer
prefixes until few are left. Longer prefixes miss some pairs, so the members of
crowded regions are also joined on their rarest shingles, of which two similar
sets always share one.

Groups of near copies can hold much of a corpus, so their pairs are never
listed. Documents with equal sets are one candidate. Each candidate is first
checked against the most central member of its regions, which joins nearly all
of such a group in as many checks as it has members. Only documents that are
still apart after that are paired. Every link is confirmed on the full shingle
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import keep
from mercato.llm.words import mix, shingle_sets, text_slices
from mercato.operators.components import connected_components
from mercato.scratch import Scratch

TREES = 16
FIRST_DEPTH = 2
DEPTHS = (2, 3, 4, 6, 8, 12)
SIGNATURE = 64
CROWDED = 2048
"""Candidates a document may have on average in a region before its prefix grows."""
MEMBERS_PER_TASK = 512
ROWS_PER_SHARE = 4096
"""Rows with one shingle that a task joins with the others that have it."""
RARITY_SAMPLE = 8192
"""Documents whose shingles are counted to tell common ones from rare ones."""
COMMON_SHINGLES = 1 << 17
"""Bound on the common shingles that every task knows."""
PARITY_BITS = 1024
ID_BUCKETS = 1 << 18
"""Bound on the rows of the table of wanted id hashes that is broadcast."""


def _signatures(length: int):
    seeds = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64))
    factors = mix(seeds) | np.uint64(1)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                part = batch.slice(start, stop - start)
                sets = shingle_sets(part["text"], length)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                lowest = np.zeros((len(sets), SIGNATURE), np.uint64)
                sums = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    values = np.concatenate(sets)
                    at = (np.cumsum(sizes) - sizes)[full]
                    sums[0, full] = np.add.reduceat(values, at)
                    sums[1, full] = np.add.reduceat(mix(values), at)
                    for k in range(SIGNATURE):
                        lowest[full, k] = np.minimum.reduceat((values ^ seeds[k]) * factors[k], at)
                lowest = mix(lowest)
                planes = (lowest[:, None, :] >> np.arange(4, dtype=np.uint64)[:, None] & np.uint64(1)).astype(np.uint8)
                sketch = np.packbits(planes, axis=2).view(np.int64)  # bit k of four numbers: the low bits of value k
                cells = np.repeat(np.arange(len(sets)) * PARITY_BITS, sizes)
                if len(full):
                    cells += (values & np.uint64(PARITY_BITS - 1)).view(np.int64)
                odd = np.bincount(cells, minlength=len(sets) * PARITY_BITS).astype(np.uint8) & 1
                parity = pa.array(np.packbits(odd).view(np.int64))
                flat = pa.array((lowest >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.FixedSizeListArray.from_arrays(flat, SIGNATURE).cast(pa.list_(pa.int32())),
                     pa.FixedSizeListArray.from_arrays(pa.array(sketch.ravel()), 4).cast(pa.list_(pa.int64())),
                     pa.FixedSizeListArray.from_arrays(parity, PARITY_BITS // 64).cast(pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "set_a", "set_b", "signature", "sketch", "parity"],
                )

    return signatures


def _agreement(sketch: Column, other: Column) -> Column:
    """The estimated similarity of two sets.

    It is the share of signature values that agree in their low four bits,
    corrected for agreement by chance.
    """
    differing = sketch[0].bitwiseXOR(other[0])
    for k in range(1, 4):
        differing = differing.bitwiseOR(sketch[k].bitwiseXOR(other[k]))
    return 1 - F.bit_count(differing) * (16 / 15 / SIGNATURE)


def _prefix(tree: int, depth: int) -> Column:
    """Hash of the first ``depth`` values in the order of ``tree``; orders start with values of their own."""
    order = [(tree * FIRST_DEPTH + k) % SIGNATURE if k < FIRST_DEPTH else (tree * 7 + k * 5 + 32) % SIGNATURE for k in range(depth)]
    return F.xxhash64(F.lit(tree), *[F.col("signature")[k] for k in order])


def _shared_regions(members: DataFrame) -> DataFrame:
    """A row for each candidate and tree whose region of the first depth it shares: ``id, tree, region, rank, sketch``.

    The rank of a candidate is high if many others share its regions.
    """
    keys = F.array(*[_prefix(tree, FIRST_DEPTH) for tree in range(TREES)])
    rows = members.select("id", F.posexplode(keys).alias("tree", "region"))
    sizes = rows.groupBy("region").agg(F.count("*").alias("size")).where("size > 1")
    rank = F.sum("size").over(Window.partitionBy("id"))  # at most a row for each tree
    return rows.join(sizes, "region").join(members.select("id", "sketch"), "id").select("id", "tree", "region", rank.alias("rank"), "sketch")


def _texts_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """``(id, text)`` of the documents with these distinct ids.

    Texts whose id cannot be among them are dropped before the shuffle, by a
    broadcast table of id hashes that never has more than ``ID_BUCKETS`` rows.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).alias("bucket")
    near = documents.withColumn("bucket", bucket).join(F.broadcast(ids.select(bucket).distinct()), "bucket", "left_semi")
    return near.select("id", "text").join(ids, "id")


def _confirm(pairs: DataFrame, documents: DataFrame, length: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough.

    The texts of many ``b`` stream past the set of their ``a``. An ``a`` with
    many partners is repeated over several tasks.
    """
    pairs = scratch.keep(pairs)
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).alias("shares"))
    dealt = pairs.join(shares, "a").withColumn("share", F.pmod(F.xxhash64("b"), "shares"))
    wanted = dealt.select("a", "share", F.lit(1).alias("role"), F.col("b").alias("id")).union(
        shares.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.lit(0), F.col("a"))
    )
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), documents)
    rows = wanted.join(texts, "id").select("a", "share", "role", "id", "text")
    rows = rows.repartition("a", "share").sortWithinPartitions("a", "share", "role")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, anchors = None, []
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                part = batch.slice(start, stop - start)
                found: tuple[list, list] = ([], [])
                keys = zip(part["a"].to_pylist(), part["role"].to_pylist(), part["id"].to_pylist(), strict=True)
                for (a, role, b), own in zip(keys, shingle_sets(part["text"], length), strict=True):
                    if a != current:
                        current, anchors = a, []
                    if role == 0:
                        anchors.append(own)
                        continue
                    for anchor in anchors:
                        small, large = sorted((own, anchor), key=len)
                        if not len(small) or 100 * len(small) < percent * len(large):
                            continue
                        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                        common = int(np.count_nonzero(large[at] == small))
                        if 100 * common >= percent * (len(own) + len(anchor) - common):
                            found[0].append(a)
                            found[1].append(b)
                            break
                yield pa.RecordBatch.from_arrays([pa.array(x, part["a"].type) for x in found], names=["a", "b"])

    kind = pairs.schema["a"].dataType.simpleString()
    return rows.mapInArrow(confirm, f"a {kind}, b {kind}")


def _central_pairs(regions: DataFrame) -> DataFrame:
    """Each candidate with the member of its regions that it resembles most, among their most central ones."""
    centre = F.max_by(F.struct("id", "sketch"), F.struct("rank", "id")).alias("centre")
    pairs = regions.join(regions.groupBy("region").agg(centre), "region").where("id != centre.id")
    agreement = _agreement(F.col("sketch"), F.col("centre.sketch"))
    best = F.max_by("centre.id", F.struct(agreement.alias("agreement"), "centre.id"))
    return pairs.groupBy("id").agg(best.alias("a")).select("a", F.col("id").alias("b"))


def _rows_apart(regions: DataFrame, names: DataFrame, members: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """A row for each candidate and tree whose region holds other components, at the depth the region needs.

    Also ``(region, id)`` of the regions that are crowded at the first depth. What
    is crowded even at the last depth is left to the exact join of these.
    """
    # Nearly all regions hold a single component, so signatures join only the rows that are left.
    own = members.select("id", "n_shingles", "signature", "parity", "sketch")
    ready, rows = None, _with_components(regions.select("id", "tree", "region"), names)
    for depth in DEPTHS:
        if depth > FIRST_DEPTH:
            rows = rows.withColumn("region", F.array(*[_prefix(tree, depth) for tree in range(TREES)])[F.col("tree")])
        parts = rows.groupBy("region", "component").agg(F.count("*").alias("n"))
        sizes = parts.groupBy("region").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("joined"))
        crowded = F.col("n") * F.col("n") - F.col("joined") > CROWDED * F.col("n")
        rows = rows.join(sizes.where("n * n > joined").select("region", crowded.alias("crowded")), "region")
        rows = scratch.keep(rows if depth > FIRST_DEPTH else rows.join(own, "id"))
        found = rows.where("not crowded").select("region", "component", "id", "n_shingles", "parity", "sketch")
        ready = found if ready is None else ready.union(found)
        rows = rows.where("crowded").drop("crowded")
        if depth == FIRST_DEPTH:
            dense = rows.select("region", "id")
        if rows.isEmpty():
            break
    return ready, dense


def _differing(rows: str, other: str) -> Column:
    """Bits in which two parities differ, held in columns with these prefixes."""
    return sum((F.bit_count(F.col(f"{rows}{k}").bitwiseXOR(F.col(f"{other}{k}"))) for k in range(PARITY_BITS // 64)), F.lit(0))


def _may_link(total: Column, differing: Column, percent: int) -> Column:
    """Whether sets with ``total`` shingles together can be similar enough if they differ in so many."""
    return (100 + percent) * (total - differing) >= 2 * percent * total


def _pairs_apart(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in one region but not yet in one component that may be similar enough.

    Where thousands of texts derive from one, many are close to each other but
    not close enough. The parities rule most of these pairs out: two sets differ
    in at least as many shingles as their parities differ in bits.
    """
    words = [F.col("parity")[k].alias(f"parity_{k}") for k in range(PARITY_BITS // 64)]
    rows = rows.select("region", "component", "id", "n_shingles", "sketch", *words)
    other = rows.select("region", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c != "region"])
    total = F.col("n_shingles") + F.col("other_n_shingles")
    return (
        rows.join(other, "region")
        .where(F.col("component") < F.col("other_component"))
        .where(_may_link(total, _differing("parity_", "other_parity_"), percent))
        # Five standard errors below the threshold, so that no link is lost.
        .where(_agreement(F.col("sketch"), F.col("other_sketch")) >= percent / 100 - 0.3)
        .select(F.col("id").alias("a"), F.col("other_id").alias("b"))
        .distinct()
    )


def _common_shingles(texts: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of ``texts(id, text)`` have, ascending, and how many have each."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                sets = shingle_sets(batch["text"].slice(start, stop - start), length)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], names=["shingle"])

    counts = texts.select("text").mapInArrow(shingles, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).where("n > 2")
    found = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow()
    values = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], found["n"].to_numpy()[order]


def _rarest_shingles(texts: DataFrame, common: tuple[np.ndarray, np.ndarray], length: int, percent: int) -> DataFrame:
    """``(id, n, place, shingle)``: the first shingles of each text, from rare to common.

    All texts follow one order. Two sets that are similar enough share at least
    ``percent`` of the larger one, so the first shingle they share is among
    those listed for both. How well the order tells rare from common matters
    only for the number of pairs to look at.
    """
    known, counts = common

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                part = batch.slice(start, stop - start)
                firsts = []
                sets = shingle_sets(part["text"], length)
                for own in sets:
                    weight = np.zeros(len(own), np.int64)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                        weight = np.where(known[at] == own, counts[at], 0)
                    firsts.append(own[np.argsort(weight, kind="stable")][: len(own) + 1 + -percent * len(own) // 100])
                sizes = np.array([len(first) for first in firsts], np.int64)
                row = np.repeat(np.arange(len(firsts)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(row)), pa.array(np.array([len(own) for own in sets], np.int64)[row]),
                     pa.array(np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]), pa.array(np.concatenate(firsts).view(np.int64))],
                    names=["id", "n", "place", "shingle"],
                )

    return texts.select("id", "text").mapInArrow(rarest, f"id {texts.schema['id'].dataType.simpleString()}, n long, place long, shingle long")


def _pairs_in_crowds(dense: DataFrame, members: DataFrame, documents: DataFrame, length: int, percent: int, scratch: Scratch) -> DataFrame:
    """All pairs of members of crowded regions that may be similar enough and are not yet in one component.

    Most members of a crowd can be in one component. Of the rows with a shingle,
    those outside its largest component are therefore dealt to shares, and each
    share meets all rows with the shingle.
    """
    names = members.select("id", "component").distinct()
    split = dense.join(names, "id").groupBy("region").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    ids = scratch.keep(dense.join(split.where("least < most"), "region").select("id").distinct())
    texts = scratch.keep(_texts_of(ids, documents))
    sampled = ids.orderBy(F.xxhash64("id"), "id").limit(RARITY_SAMPLE)
    common = _common_shingles(texts.join(F.broadcast(sampled), "id"), length)
    rows = scratch.keep(_rarest_shingles(texts, common, length, percent).join(names, "id"))
    parts = rows.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("shingle").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("outside")
    )
    shares = sizes.where("outside > 0").select("shingle", "main", F.ceil(F.col("outside") / ROWS_PER_SHARE).alias("shares"))
    rows = scratch.keep(rows.join(shares, "shingle"))
    dealt = rows.where("component != main").withColumn("share", F.pmod(F.xxhash64("id"), "shares"))
    every = rows.select(
        "shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"),
        *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "place", "component")],
    )
    # The sets share nothing before the first common shingle, which bounds what they share in all.
    most = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    pairs = (
        dealt.join(every, ["shingle", "share"])
        .where((F.col("other_component") == F.col("main")) | (F.col("component") < F.col("other_component")))
        .where((100 + percent) * most >= percent * (F.col("n") + F.col("other_n")))
        .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))
        .distinct()
    )
    words = [F.col("parity")[k] for k in range(PARITY_BITS // 64)]
    of_a = members.select(F.col("id").alias("a"), F.col("n_shingles").alias("n"), *[w.alias(f"parity_{k}") for k, w in enumerate(words)])
    of_b = members.select(F.col("id").alias("b"), F.col("n_shingles").alias("other_n"), *[w.alias(f"other_parity_{k}") for k, w in enumerate(words)])
    near = _may_link(F.col("n") + F.col("other_n"), _differing("parity_", "other_parity_"), percent)
    return pairs.join(of_a, "a").join(of_b, "b").where(near).select("a", "b").distinct()


def _with_components(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Each row with the component of its id so far, which is the id itself if it has no link."""
    return rows.join(names, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _joined(names: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``names`` after more links: only the components that these touch are searched again."""
    ends = {end: names.select(F.col("id").alias(end), F.col("component").alias(f"{end}_name")) for end in ("a", "b")}
    between = links.join(ends["a"], "a", "left").join(ends["b"], "b", "left")
    joined = connected_components(between.select(F.coalesce("a_name", "a").alias("a"), F.coalesce("b_name", "b").alias("b")), scratch)
    moved = joined.select(F.col("id").alias("component"), F.col("component").alias("joined"))
    new = joined.join(names.select("id"), "id", "left_anti")
    return scratch.keep(names.join(moved, "component", "left").select("id", F.coalesce("joined", "component").alias("component")).union(new))


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when 100 * intersection >= ``percent`` * union of their
    shingle sets; ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the document that has it. A text with fewer words than a
    shingle is one shingle; a null or empty text has none and is linked with
    nothing. Rows that repeat an id are judged by their own texts each, but may
    share a component as versions of one document. A row without an id is never
    linked: its component is null and it is kept.
    Other columns play no part, whatever their names.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    with Scratch(documents.sparkSession) as scratch:
        signed = scratch.keep(
            source.mapInArrow(
                _signatures(shingle_words),
                f"id {kind}, n_shingles long, set_a long, set_b long, signature array<int>, sketch array<long>, parity array<long>",
            )
        )
        same_set = ["n_shingles", "set_a", "set_b"]
        classes = (
            signed.where("n_shingles > 0 and id is not null")
            .groupBy(*same_set)
            .agg(F.min_by(F.struct("signature", "sketch", "parity"), "id").alias("own"), F.min("id").alias("first_id"))
        )
        classes = scratch.keep(classes.select(F.col("first_id").alias("id"), *same_set, "own.*"))
        texts = source.where("id is not null")
        regions = scratch.keep(_shared_regions(classes))
        links = _confirm(_central_pairs(regions), texts, shingle_words, percent, scratch)
        names = scratch.keep(connected_components(links, scratch))
        rows, dense = _rows_apart(regions, names, classes, scratch)
        names = _joined(names, _confirm(_pairs_apart(rows, percent), texts, shingle_words, percent, scratch), scratch)
        if not dense.isEmpty():
            missing = _pairs_in_crowds(dense, _with_components(classes, names), texts, shingle_words, percent, scratch)
            names = _joined(names, _confirm(missing, texts, shingle_words, percent, scratch), scratch)
        named = _with_components(classes, names).select(*same_set, "component")
        component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
        result = (
            signed.select("id", *same_set)
            .join(named, same_set, "left")
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .select(
                F.col("id").alias(id_col), "n_shingles", "component_id",
                F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
            )
        )
        return keep(result, "components")


def without_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents``, with all their columns, that stay: one of each group of near duplicates.

    Rows that repeat an id are documents of their own if their texts differ, and
    go only as copies; rows without an id all stay.
    """
    key = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    rows = documents.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    stay = near_duplicates(rows, "key", "text").where("kept").select("key").distinct()
    named = rows.where("key is not null").join(stay, "key", "left_semi")
    again = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    one_each = named.select("row", again.alias("again")).where("again = 1").select("row.*")
    return one_each.unionByName(documents.where(F.col(id_col).isNull()))
