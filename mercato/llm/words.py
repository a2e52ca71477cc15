"""Words, windows and their 64-bit hashes for a whole Arrow batch at once.

A word is a run of bytes other than space and tab to carriage return; words of
different texts never join. All hashes are the same in every process, so rows
hashed on different executors can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
"""Text handled at a time; temporary arrays take about 40 bytes for each byte."""

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES_FOLDED = _BYTE_VALUES.copy()
_BYTE_VALUES_FOLDED[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64, kept for the next batch.

    The table is no longer than needed, since Spark sends what the driver's
    process holds of it along with every function.
    """
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(1 << length.bit_length(), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table, out=table)
    return table[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with at most ``max_bytes`` and ``max_rows`` each; one long text stands alone."""
    return row_slices(pc.binary_length(texts), max_bytes, max_rows)


def row_slices(sizes: pa.Array, most: int, max_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Row ranges whose ``sizes`` add up to at most ``most``; one larger row stands alone."""
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and (total + size > most or row - start == max_rows):
            yield start, row
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


@dataclass
class TextBytes:
    """The UTF-8 bytes of some texts end to end; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        """A null text counts as an empty one."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8)[bounds[0] : bounds[-1]] if held is not None else np.zeros(0, np.uint8)
        return cls(data, bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def in_words(self) -> np.ndarray:
        return ~_SPACES[self.data]


def counts_between(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``marks`` are set from each bound to the next."""
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])


def hash_runs(data: np.ndarray, starts: np.ndarray, fold_case: bool = False, skip: np.ndarray | None = None) -> np.ndarray:
    """Hash of the bytes from each start to the next; a byte's place in its run counts.

    ``fold_case`` treats A-Z as a-z; bytes marked in ``skip`` count for nothing.
    """
    values = (_BYTE_VALUES_FOLDED if fold_case else _BYTE_VALUES)[data]
    values *= _power_table(_BASE, len(data))
    if skip is not None:
        values *= ~skip
    return mix(np.add.reduceat(values, starts) * _power_table(_BASE_INVERSE, len(data))[starts])


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """For ``hash_spans``: what the bytes before each place add to a hash."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), dtype=np.uint64)))


def hash_spans(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` bytes from each start, equal to that of ``hash_runs``."""
    return mix((sums[starts + length] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts])


def byte_runs(texts: TextBytes, separator: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of bytes that a separator or the end of its text closes."""
    data = texts.data
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    edges = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    starts = np.union1d(edges, np.flatnonzero(data[:-1] == separator) + 1)
    values = _BYTE_VALUES[data]
    values *= _power_table(_BASE, len(data))
    values *= data != separator
    return starts, mix(np.add.reduceat(values, starts) * _power_table(_BASE_INVERSE, len(data))[starts])


@dataclass
class Words:
    """Words of some texts in order: text i has the words ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBytes, fold_case: bool) -> Words:
        """``fold_case`` treats A-Z as a-z."""
        data, none = texts.data, np.zeros(0, np.int64)
        if not len(data):
            return cls(none.astype(np.uint64), none, np.zeros(len(texts) + 1, np.int64))
        solid = texts.in_words()
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        edges = texts.bounds[:-1][texts.bounds[:-1] < len(data)]
        first[edges] = solid[edges]
        starts = np.flatnonzero(first)
        if not len(starts):
            return cls(none.astype(np.uint64), none, np.zeros(len(texts) + 1, np.int64))
        values = (_BYTE_VALUES_FOLDED if fold_case else _BYTE_VALUES)[data]
        values *= _power_table(_BASE, len(data))
        values *= solid
        hashes = np.add.reduceat(values, starts) * _power_table(_BASE_INVERSE, len(data))[starts]
        return cls(mix(hashes), starts, np.searchsorted(starts, texts.bounds))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``length`` words within one text, and the index of its first word."""
        count = len(self.hashes) - length + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(count, np.uint64)
        for k in range(length):
            total = total * np.uint64(0xD6E8FEB86659FD93) + self.hashes[k : k + count]
        left = np.repeat(self.bounds[1:], np.diff(self.bounds))[:count] - np.arange(count)
        whole = left >= length
        return mix(total[whole]), np.flatnonzero(whole)


def shingle_sets(texts: pa.Array, length: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``length``-word shingles of each text, A-Z folded.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words = Words.of(TextBytes.of(texts), fold_case=True)
    hashes, at = words.windows(length)
    cuts = np.searchsorted(at, words.bounds)
    sets = []
    for row in range(len(words.bounds) - 1):
        first, last = words.bounds[row], words.bounds[row + 1]
        if last - first >= length:
            found = np.sort(hashes[cuts[row] : cuts[row + 1]])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif last > first:
            total = np.full(1, last - first, np.uint64)
            for value in words.hashes[first:last]:
                total = total * np.uint64(0xD6E8FEB86659FD93) + value
            sets.append(mix(total))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
