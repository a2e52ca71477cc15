"""Token counts of all prefixes of a text, by dynamic programming over its pieces.

Merging subwords has a useful property: a sequence of tokens is the encoding of
its text exactly if each two neighbours are the encoding of theirs. The last
token of a prefix is therefore the one vocabulary piece that ends there and gets
along with the last token of the shorter prefix before it, and the count is one
more than that prefix has. So a single pass gives the exact count at every place,
and questions of truncation and budget need no further encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mercato.llm.words import mix, text_slices

SLICE_BYTES = 1_000_000
"""Text handled at a time; temporary arrays take about 100 bytes for each character."""
CACHED_RUNS = 200_000
"""Runs of characters whose counts a process remembers; then it forgets the older half."""
PAIR_BITS = 20
"""Logarithm of the number of token pairs that a process remembers."""

SPACE = "▁"
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_JOINT_BITS = 22


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _powers(base: int, length: int) -> np.ndarray:
    table = np.full(max(length, 1), base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)[:length]


def _joints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for two neighbouring characters."""
    return mix(left.astype(np.uint64) << np.uint64(32) | right) >> np.uint64(64 - _JOINT_BITS)


class PrefixCounter:
    """Counts the tokens of all prefixes for one model with merged pieces and bytes for unknown characters."""

    def __init__(self, model_file: str) -> None:
        self._model = SentencePieceProcessor(model_file=model_file)
        ids = [
            i for i in range(self._model.get_piece_size())
            if not (self._model.is_byte(i) or self._model.is_control(i) or self._model.is_unknown(i) or self._model.is_unused(i))
        ]
        self._pieces = {i: self._model.id_to_piece(i) for i in ids}
        self._by_length = {}
        self._joined = np.zeros(1 << _JOINT_BITS, bool)
        for length in sorted({len(p) for p in self._pieces.values()}):
            own = np.array([i for i, p in self._pieces.items() if len(p) == length])
            points = _points("".join(self._pieces[i] for i in own.tolist())).reshape(-1, length)
            for k in range(length - 1):
                self._joined[_joints(points[:, k], points[:, k + 1])] = True
            keys = mix((mix(points.astype(np.uint64)) * _powers(_BASE, length)).sum(axis=1, dtype=np.uint64))
            order = np.argsort(keys)
            self._by_length[length] = keys[order], own[order]
        self._marker = self._model.encode("\n")
        self._pair_keys = np.full(1 << PAIR_BITS, -1, np.int64)
        self._pair_holds = np.zeros(1 << PAIR_BITS, bool)
        self._known: dict[int, bytes] = {}

    def _get_along(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the text of two tokens is encoded as just these; a byte (-1) never merges."""
        keys = left << 32 | right
        slots = (mix(keys.view(np.uint64)) >> np.uint64(64 - PAIR_BITS)).view(np.int64)
        holds = self._pair_holds[slots]
        certain = (left < 0) | (right < 0)
        missing = np.flatnonzero((self._pair_keys[slots] != keys) & ~certain)
        if len(missing):
            new, inverse = np.unique(keys[missing], return_inverse=True)
            pairs = [(key >> 32, key & 0xFFFFFFFF) for key in new.tolist()]
            encoded = self._model.encode(["\n" + self._pieces[a] + self._pieces[b] for a, b in pairs], num_threads=1)
            found = np.array([ids[len(self._marker):] == [a, b] for ids, (a, b) in zip(encoded, pairs, strict=True)])
            holds[missing] = found[inverse]
            self._pair_keys[slots[missing]], self._pair_holds[slots[missing]] = keys[missing], holds[missing]
        return holds | certain

    def _edges(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and id of every vocabulary piece in the runs, and of every character without one (-1)."""
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(points))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(points.astype(np.uint64)) * _powers(_BASE, len(points)), dtype=np.uint64)))
        back = _powers(_BASE_INVERSE, len(points))
        found = []
        for length, (keys, ids) in self._by_length.items():
            at = np.flatnonzero(left >= length)
            own = mix((sums[at + length] - sums[at]) * back[at])
            hit = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            same = keys[hit] == own
            if length == 1:
                found.append((at, at + 1, np.where(same, ids[hit], -1)))
            else:
                found.append((at[same], at[same] + length, ids[hit[same]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _count_runs(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of each prefix of each run, from its first character on."""
        begin, end, ids = self._edges(points, bounds)
        start = np.repeat(bounds[:-1], np.diff(bounds))
        depth = end - start[begin]
        order = np.argsort(depth, kind="stable")
        begin, end, ids = begin[order], end[order], ids[order]
        steps = np.concatenate(([0], np.cumsum(np.bincount(depth)[1:])))
        first = begin == start[begin]
        cost = np.where(ids >= 0, 1, 1 + (points[begin] > 0x7F) + (points[begin] > 0x7FF) + (points[begin] > 0xFFFF))
        counts, last = np.zeros(len(points), np.int32), np.full(len(points), -1, np.int64)
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            came = begin[a:b] - 1  # the character before the piece holds what its prefix ended with
            holds = first[a:b] | self._get_along(last[came], ids[a:b])
            at = end[a:b][holds] - 1
            last[at] = ids[a:b][holds]
            counts[at] = np.where(first[a:b], 0, counts[came])[holds] + cost[a:b][holds]
        return counts

    def count(self, texts: pa.Array) -> pa.ListArray:
        """For each text the tokens of its first 0, 1, 2, ... characters; a null text is an empty one."""
        held = [SPACE + (text or "") for text in texts.to_pylist()]  # the model puts a space before each text
        points = _points("".join(held)).copy()
        points[points == 32] = ord(SPACE)
        bounds = np.concatenate(([0], np.cumsum([len(text) for text in held])))
        # No piece holds these two neighbours, so nothing merges across.
        cuts = np.concatenate(([True], ~self._joined[_joints(points[:-1], points[1:])]))
        cuts[bounds[:-1]] = True
        starts = np.flatnonzero(cuts)
        values = mix(points.astype(np.uint64)) * _powers(_BASE, len(points))
        keys, first, inverse = np.unique(
            mix(np.add.reduceat(values, starts) * _powers(_BASE_INVERSE, len(points))[starts]), return_index=True, return_inverse=True
        )
        names = keys.tolist()
        if len(self._known) > CACHED_RUNS:
            self._known = dict(list(self._known.items())[CACHED_RUNS // 2 :])
        sizes = np.diff(np.append(starts, len(points)))
        new = np.array([k for k, name in enumerate(names) if name not in self._known], np.int64)
        if len(new):
            own = sizes[first[new]]
            ends = np.cumsum(own)
            counts = self._count_runs(points[np.repeat(starts[first[new]] - ends + own, own) + np.arange(ends[-1])], np.append(0, ends))
            packed, cut = counts.tobytes(), (4 * np.append(0, ends)).tolist()
            self._known.update((names[k], packed[a:b]) for k, a, b in zip(new.tolist(), cut[:-1], cut[1:], strict=True))
        flat = np.frombuffer(b"".join([self._known[name] for name in names]), np.int32)
        stops = np.cumsum(sizes[first])
        within = flat[np.repeat((stops - sizes[first])[inverse] - starts, sizes) + np.arange(len(points))]
        before = np.cumsum(flat[stops - 1][inverse]) - flat[stops - 1][inverse]
        before -= np.repeat(before[np.searchsorted(starts, bounds[:-1])], np.diff(np.searchsorted(starts, bounds)))
        result = within + np.repeat(before, sizes).astype(np.int32)
        result[bounds[:-1]] = 0
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(result))


@cache
def prefix_counter(model_file: str) -> PrefixCounter:
    """One for each process, so that all tasks of an executor share what it has met."""
    return PrefixCounter(model_file)


def prefix_token_counts(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its text and ``prefix_tokens``.

    ``prefix_tokens[k]`` is the exact number of tokens of the first ``k``
    characters, from 0 to all of them. Null and empty texts have the one entry 0.
    Strings of special tokens in a text are ordinary text. Repeated rows and rows
    without an id are counted like others, and other columns play no part.
    One text is held by one task, with about 100 bytes for each character.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model_file)
        for batch in batches:
            for start, stop in text_slices(batch["text"], SLICE_BYTES):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_pydict({"id": part["id"], "text": part["text"], "prefix_tokens": counter.count(part["text"])})

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(counted, f"id {kind}, text string, prefix_tokens array<int>").withColumnsRenamed({"id": id_col, "text": text_col})


def token_count(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1)


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    fitting = F.transform(prefix_tokens, lambda tokens, place: F.when(tokens <= budget, place))
    return F.array_max(fitting)
