"""Token ids of many texts, with each distinct piece encoded once.

Neither vocabulary used here joins text across certain places, so a text can be
cut there. The pieces of a whole batch are hashed and sorted at once, and a
process encodes only those it has not met before. That gives the same ids as
encoding whole texts, at a fraction of the time. A text that holds the string of
a special token is encoded whole, and that string becomes the token.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from mercato.llm.words import TextBytes, hash_runs

CACHED_PIECES = 300_000
"""Pieces a process remembers; beyond that it forgets the older half, which bounds its memory."""

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters whose class is the same in every Unicode version and library.
_LATIN = re.compile("[\t\n\r -~\u00a1-\u00ac\u00ae-\u012f\u0131-\u024f]*")
_WORD_PARTS = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


_SPACE, _LETTER, _SIGN, _OTHER = 0, 5, 6, 20
#: Letters and signs have these kinds only within ASCII; an apostrophe can belong to either side.
_KINDS = np.array(
    [_SPACE if c == " " else _LETTER if c.isascii() and c.isalpha() else _SIGN if c in r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~""" else _OTHER
     for c in map(chr, range(256))], np.uint8,
)


def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for each Spark task
    return Tokenizer.from_file(path)


def _packed(ids: Sequence[int] | np.ndarray) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def _byte_spelling() -> dict[int, str]:
    """The printable character by which vocabulary files spell each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class PieceTokenizer:
    """Encodes texts by their pieces; subclasses say where to cut and how to encode a piece."""

    def __init__(self, path: str) -> None:
        self._whole = load_tokenizer(path)
        self._special = "|".join(re.escape(token.content) for token in self._whole.get_added_tokens_decoder().values())
        self._known: dict[int, bytes] = {}

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Marks the bytes that start a piece."""
        raise NotImplementedError

    def _names(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes that are equal for pieces with the same ids."""
        return hash_runs(data, starts)

    def _encode_new(self, pieces: list[str]) -> Iterable[bytes]:
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null text has none."""
        ids = self._encode_pieces(texts)
        for row in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, self._special), False)).to_pylist():
            ids[row] = _packed(self._whole.encode(texts[row].as_py(), add_special_tokens=False).ids)
        return ids

    def _encode_pieces(self, texts: pa.Array) -> list[bytes]:
        held = TextBytes.of(texts)
        data = held.data
        if not len(data):
            return [b""] * len(held)
        cuts = self._cuts(data)
        cuts[held.bounds[:-1][np.diff(held.bounds) > 0]] = True
        starts = np.flatnonzero(cuts)
        keys, first, inverse = np.unique(self._names(data, starts), return_index=True, return_inverse=True)
        if len(self._known) > CACHED_PIECES:
            self._known = dict(list(self._known.items())[len(self._known) // 2 :])
        names = keys.tolist()
        new = [k for k, name in enumerate(names) if name not in self._known]
        ends, raw = np.append(starts[1:], len(data)), data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
        self._known.update(zip((names[k] for k in new), self._encode_new(pieces), strict=True))
        found = [self._known[name] for name in names]
        flat, sizes = np.frombuffer(b"".join(found), "<u4"), np.array([len(f) // 4 for f in found], np.int64)
        counts, begins = sizes[inverse], (np.cumsum(sizes) - sizes)[inverse]
        stops = np.cumsum(counts)
        packed = flat[np.repeat(begins - stops + counts, counts) + np.arange(stops[-1])].tobytes()
        bounds = (4 * np.concatenate(([0], stops))[np.searchsorted(starts, held.bounds)]).tolist()
        return [packed[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


class ByteTokenizer(PieceTokenizer):
    """Byte-level BPE: no token reaches back across a space that follows a visible character."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        spelled = {character: byte for byte, character in _byte_spelling().items()}
        special = {token.content for token in self._whole.get_added_tokens_decoder().values()}
        ranks = {bytes(spelled[c] for c in token): rank for token, rank in vocabulary.items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        cuts = data == 32
        visible = (data > 32) & (data < 127)
        visible[1:] |= (data[1:] >= 0x80) & (data[1:] < 0xC0) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xC9)
        cuts[1:] &= visible[:-1]
        return cuts

    def _encode_new(self, pieces: list[str]) -> Iterable[bytes]:
        """Most pieces are encoded in one call and told apart by their lengths."""
        latin = [_LATIN.fullmatch(p) is not None for p in pieces]
        plain = [ok and p[0] == " " and not p[-1].isspace() for p, ok in zip(pieces, latin, strict=True)]
        joined = [p for p, ok in zip(pieces, plain, strict=True) if ok]
        ids = np.array(self._encoding.encode_ordinary("".join(joined)), np.int64)
        lengths = np.array([len(p.encode()) for p in joined], np.int64)
        ends = iter((4 * np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum(lengths)) + 4).tolist())
        packed, start = _packed(ids), 0
        for piece, ok, is_latin in zip(pieces, plain, latin, strict=True):
            if ok:
                end = next(ends)
                yield packed[start:end]
                start = end
            elif is_latin:
                yield _packed(self._encoding.encode_ordinary(piece))
            else:
                yield _packed(self._whole.encode(piece, add_special_tokens=False).ids)


class WordTokenizer(PieceTokenizer):
    """Lower-cased BPE with word ends: no token reaches across a space, or from a letter to a sign."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self._spelling = _byte_spelling()
        self._words = Tokenizer(self._whole.model)
        self._words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self._whole.get_vocab()
        self._is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_end[[rank for token, rank in vocabulary.items() if token.endswith("</w>")]] = True

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        kinds = _KINDS[data]
        cuts = np.zeros(len(data), bool)
        before, after = kinds[:-1], kinds[1:]
        cuts[1:] = ((before == _SPACE) & (after != _SPACE)) | (before + after == _LETTER + _SIGN)
        return cuts

    def _names(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return hash_runs(data, starts, fold_case=True, skip=data == 32)

    def _encode_parts(self, parts: list[str]) -> Iterable[bytes]:
        """Parts are single words of the model, so each ends with the only token that closes a word."""
        spelled = " ".join(parts).encode().decode("latin-1").translate(self._spelling | {32: " "})
        ids = np.array(self._words.encode(spelled, add_special_tokens=False).ids, np.int64)
        ends = (4 * np.flatnonzero(self._is_end[ids]) + 4).tolist() if len(ids) else []
        packed = _packed(ids)
        return (packed[a:b] for a, b in zip([0, *ends], ends, strict=False))

    def _encode_new(self, pieces: list[str]) -> Iterable[bytes]:
        """Most pieces are one word; the parts of the others are found first."""
        words = [p.strip(" ").lower() for p in pieces]
        cut = [None if w.isascii() and w.isalpha() else _WORD_PARTS.findall(w) if _LATIN.fullmatch(w) else [] for w in words]
        strange = [_LATIN.fullmatch(p) is None for p in pieces]
        parts = list({w for w, c in zip(words, cut, strict=True) if c is None}.union(*filter(None, cut)))
        known = dict(zip(parts, self._encode_parts(parts), strict=True))
        for piece, word, own, whole in zip(pieces, words, cut, strange, strict=True):
            if whole:
                yield _packed(self._whole.encode(piece, add_special_tokens=False).ids)
            else:
                yield known[word] if own is None else b"".join([known[part] for part in own])


@cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One for each process, so that all tasks of an executor share what it has met."""
    return ByteTokenizer(path)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each process, so that all tasks of an executor share what it has met."""
    return WordTokenizer(path)
