"""Packing of tokenised documents into training sequences of one length.

Documents longer than a sequence are first cut into full ones. What is left is
packed best-fit decreasing: the longest remainder first, each into the open
sequence with the least room that still holds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.tokens import byte_tokenizer
from mercato.llm.words import text_slices

END_ID = 0
SEQUENCE_TOKENS = 1024
ENCODED_BYTES = 500_000
"""Text encoded at a time; a worker process keeps about 60 MB less than with the usual slices."""
BLOCK_TOKENS = 4 << 20
"""Tokens packed together; more would need more memory without saving padding."""
SPARE_SHARE = 64
"""Sequences with more than this fraction (1 / 64) unused are taken apart and refilled."""


class OpenSequences:
    """Open sequences by the room left in them: a segment tree that counts them by room."""

    def __init__(self, most: int) -> None:
        self._leaves = 1 << most.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._counts[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self._by_room[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``size``, and its room."""
        node = size + self._leaves
        while not self._counts[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        room = node - self._leaves
        self._add(room, -1)
        return self._by_room[room].pop(), room


def pack(lengths: list[int], most: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(document, start, length)``; every token of every document lies in exactly one.

    Only sequences that are nearly full, or whose length is a power of two and
    so needs no padding, leave this function: the others are joined and cut anew.
    """
    sequences = [[(doc, start, most)] for doc, length in enumerate(lengths) for start in range(0, length - most + 1, most)]
    rests = sorted(((length % most, doc) for doc, length in enumerate(lengths) if length % most), key=lambda x: (-x[0], x[1]))
    opened, used, packed = OpenSequences(most), [], []
    for size, doc in rests:
        best = opened.take_tightest(size)
        if best is None:
            best = len(packed), most
            packed.append([])
            used.append(0)
        sequence, room = best
        packed[sequence].append((doc, lengths[doc] - size, size))
        used[sequence] += size
        if room > size:
            opened.put(sequence, room - size)
    loose = []
    for pieces, total in zip(packed, used, strict=True):
        if most - total <= most // SPARE_SHARE:
            sequences.append(pieces)
        else:
            loose += pieces
    left = sum(size for _, _, size in loose)
    current: list[tuple[int, int, int]] = []
    room = goal = most if left >= most else 1 << max(left.bit_length() - 1, 0)
    for doc, start, size in loose:
        while size:
            part = min(size, room)
            current.append((doc, start, part))
            start, size, room = start + part, size - part, room - part
            if not room:
                sequences.append(current)
                left -= goal
                current, room = [], most if left >= most else 1 << max(left.bit_length() - 1, 0)
                goal = room
    return sequences


def pack_documents(
    documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of a document: where it starts, its token ids and its place in a sequence.

    Each document is its ids and an end id; ``token_ids`` holds those of the
    piece as little-endian 32-bit integers. A sequence is the pieces with one
    ``sequence_id`` in the order of ``offset``. Every partition is packed by
    itself in bounded blocks, so nothing is shuffled and a rerun of a task gives
    the same sequences. Null and empty texts are a single end id. Repeated rows,
    and rows without an id, are packed each as a document of its own. Other
    columns play no part, whatever their names.
    """
    names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_file)
        end = np.array([END_ID], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40
        ids: list[pa.Array] = []
        texts: list[bytes] = []
        held = 0

        def block() -> pa.RecordBatch:
            nonlocal next_id
            lengths = [len(t) // 4 for t in texts]
            rows = []
            for pieces in pack(lengths, sequence_tokens):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((doc, start, length, texts[doc][4 * start : 4 * (start + length)], lengths[doc], next_id, offset))
                    offset += length
                next_id += 1
            doc, *columns = zip(*rows, strict=True)
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            own = pa.concat_arrays(ids).take(pa.array(doc))
            return pa.RecordBatch.from_arrays([own, *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], names=names)

        for batch in batches:
            for first, stop in text_slices(batch["text"], ENCODED_BYTES):
                part = batch.slice(first, stop - first)
                new = [t + end for t in tokenizer.encode(part["text"])]
                ids.append(part["id"])
                texts += new
                held += sum(map(len, new)) // 4
                if held >= BLOCK_TOKENS:
                    yield block()
                    ids, texts, held = [], [], 0
        if texts:
            yield block()

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return source.mapInArrow(packed, schema).withColumnRenamed("id", id_col)


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
