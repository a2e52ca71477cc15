"""Fingerprints of texts under edits: a randomised embedding of edit distance.

A pointer walks over the bytes of a text. At every step a random bit, drawn for
the step and the byte under the pointer and shared by all texts, says whether it
moves on. Two texts that differ by a few edits soon walk in step again, so
their embeddings differ in few places. A fingerprint keeps the embedding at
randomly sampled steps, the same for all texts of about one length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 128
BANDS = 16
_STEPS = 2048
_random = np.random.Generator(np.random.PCG64(11))
_MOVES = _random.integers(0, 2, (_STEPS, 256), dtype=np.uint8)
_MOVES[:, 0] = 0  # a zero byte closes each text
_GRAM = _random.integers(0, 256, (3, 256), dtype=np.uint8)


def _sampled_steps(most: int) -> dict[int, list[int]]:
    """Step to the slots that take their value there.

    A slot takes step ``j`` with probability 1 / (j + 1) and keeps the last one
    taken, which is then uniform over the steps of a text of any length.
    """
    random = np.random.Generator(np.random.PCG64(13))
    taken: dict[int, list[int]] = {}
    for slot in range(SLOTS):
        own, step = np.random.Generator(np.random.PCG64(random.integers(1 << 62))), 0
        while step < most:
            taken.setdefault(step, []).append(slot)
            step = int((step + 1) / (1 - own.random())) + 1  # the next smallest draw
    return taken


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of ``SLOTS`` bytes for each text; all walks advance together."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    sizes = np.array([len(texts[k]) for k in order], np.int64)
    data = np.frombuffer(b"".join(texts[k].replace(b"\0", b"\1") + b"\0\0\0" for k in order), np.uint8)
    bounds = np.cumsum(sizes + 3)
    at = bounds - sizes - 3
    steps = np.where(sizes > 0, sizes * 9 // 4 + 64, 0)  # on average two steps for each byte
    slots = np.zeros((SLOTS, len(texts)), np.uint8)
    taken = _sampled_steps(int(steps.max(initial=0)))
    for step in range(int(steps.max(initial=0))):
        if not step % 16 or step in taken:
            active = int(np.searchsorted(-steps, -step))  # texts with more steps than this
            here = at[:active]
        if step in taken:
            slots[taken[step], :active] = _GRAM[0][data[here]] ^ _GRAM[1][data[here + 1]] ^ _GRAM[2][data[here + 2]]
        here += _MOVES[step % _STEPS].take(data.take(here))
    result = np.empty((len(texts), SLOTS), np.uint8)
    result[order] = slots.T
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots, row by row, corrected for those that agree by chance."""
    return np.clip((np.mean(a == b, axis=1) - 1 / 256) * (256 / 255), 0.0, 1.0)


def with_next_text(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows ``(id, text, ahead)`` in ascending id within each partition, for streaming over neighbours.

    The text that follows a partition's last one is repeated at its end with
    ``ahead`` set; after the last document comes the first. Each text is
    shuffled once.
    """
    source = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(parts)]
    bounds = source.agg(F.min("id").alias("least"), F.percentile_approx("id", shares, 10_000).alias("ids")).first()
    firsts = sorted({bounds.least, *(bounds.ids or [])} - {None})  # one id for each partition
    if not firsts:
        return source.select("id", "text", F.lit(0).alias("ahead"))
    ids = F.lit(firsts)
    part = F.greatest(F.size(F.filter(ids, lambda first: first <= F.col("id"))), F.lit(1)) - 1
    own = F.struct(part.alias("part"), F.lit(0).alias("ahead"))
    before = F.struct(F.pmod(part - 1, F.lit(len(firsts))).alias("part"), F.lit(1).alias("ahead"))
    copies = F.when(F.array_contains(ids, F.col("id")), F.array(own, before)).otherwise(F.array(own))
    rows = source.select("id", "text", F.inline(copies))
    return rows.repartitionById(len(firsts), F.col("part")).sortWithinPartitions("part", "ahead", "id", "text").select("id", "text", "ahead")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple[int | None, str]] = []

    def compared(rows: list[tuple[int | None, str]], following: str) -> pa.RecordBatch:
        texts = [text for _, text in rows]
        nexts = [*texts[1:], following]
        halves = [len(text) // 2 for text in texts]
        edited = [(t[: len(t) - half] + n[:half]).encode() for t, n, half in zip(texts, nexts, halves, strict=True)]
        prints = fingerprints([t.encode() for t in texts] + [following.encode()] + edited)
        own, after, changed = prints[: len(rows)], prints[1 : len(rows) + 1], prints[len(rows) + 1 :]
        return pa.RecordBatch.from_pydict({
            "id": pa.array([row[0] for row in rows], pa.int64()),
            "n_chars": pa.array(list(map(len, texts)), pa.int64()),
            "edited_sha256": [hashlib.sha256(text).hexdigest() for text in edited],
            "fingerprint": [row.tobytes().hex() for row in own],
            "edited_fingerprint": [row.tobytes().hex() for row in changed],
            "near_edited": likeness(own, changed),
            "near_next": likeness(own, after),
        })

    done = False
    for batch in batches:
        for row_id, text, ahead in zip(*(batch[c].to_pylist() for c in ("id", "text", "ahead")), strict=True):
            if not ahead:
                waiting.append((row_id, text))
                done = False
            elif not done:
                yield compared(waiting, text)
                waiting, done = [], True
        if len(waiting) > 1:
            yield compared(waiting[:-1], waiting[-1][1])
            waiting = waiting[-1:]
    if waiting:
        yield compared(waiting, waiting[0][1])


def edit_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint, and how it changes when the second half is replaced.

    The last half of a text is replaced by the start of the next document's, in
    ascending id; ``near_edited`` compares the fingerprint with that of the
    edited text and ``near_next`` with the next document's, from 0 to 1. Null
    texts count as empty; equal texts have equal fingerprints. Rows without an
    id stand before all others, and repeated rows follow each other.
    """
    rows = with_next_text(documents.withColumn(id_col, F.col(id_col).cast("long")), id_col, text_col)
    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInArrow(_compare, schema).withColumnRenamed("id", id_col)


def _bands() -> list[Column]:
    """Hash of each band: some slots of the fingerprint, sampled anew for every band."""
    random = np.random.Generator(np.random.PCG64(17))
    width = SLOTS // BANDS // 2
    samples = [sorted(random.choice(SLOTS, width, replace=False).tolist()) for _ in range(BANDS)]
    return [F.xxhash64(F.lit(band), *[F.substring("fingerprint", 2 * slot + 1, 2) for slot in slots]) for band, slots in enumerate(samples)]


def similar_by_fingerprint(prints: DataFrame, id_col: str = "doc_id", least: float = 0.5) -> DataFrame:
    """``(id, match_id)``: for each document with one, the smallest id that shares a band and is alike.

    Every document is compared with the first one of each of its bands, so a
    large group of copies costs as many comparisons as it has members.
    """
    rows = prints.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), "fingerprint")
    banded = rows.select("id", F.explode(F.array(*_bands())).alias("band"))
    firsts = banded.groupBy("band").agg(F.min("id").alias("match_id"), F.count("*").alias("n")).where("n > 1")
    pairs = banded.join(firsts, "band").where("id != match_id").select("id", "match_id").distinct()
    both = pairs.join(rows, "id").join(rows.select(F.col("id").alias("match_id"), F.col("fingerprint").alias("other")), "match_id")
    equal = F.lit(0)
    for slot in range(SLOTS):
        equal = equal + (F.substring("fingerprint", 2 * slot + 1, 2) == F.substring("other", 2 * slot + 1, 2)).cast("int")
    return both.where(equal >= least * SLOTS).groupBy("id").agg(F.min("match_id").alias("match_id")).withColumnRenamed("id", id_col)
