"""Sampled segmentations of texts into subword pieces, and their exact reversal.

All ways to cut a text into pieces of the vocabulary form a lattice. A forward
pass sums the probability of all paths to each place; sampling then walks
backwards from the end, so every segmentation comes up with its own probability.
The draws depend only on the row's key and the place in the text, so a rerun
gives the same pieces. Every byte is a piece as well, as a last resort, so any
text can be cut and restored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from mercato.llm.words import TextBytes, hash_runs, hash_spans, mix, prefix_sums, row_slices, text_slices

SMOOTHNESS = 0.5
"""Exponent on piece probabilities: 0 makes all segmentations equally likely, larger values prefer common pieces."""
BYTE_WEIGHT = -40.0
LATTICE_BYTES = 500_000
"""Text cut at a time; the edges of its lattice take about 150 bytes for each byte."""
KNOWN_BITS = 17
"""Leading hash bits by which most byte runs that are no piece are ruled out before the search."""


class PieceLattice:
    """The pieces of a model as bytes, found by hash."""

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        pieces: dict[bytes, tuple[int, float]] = {}
        self.bytes_of = [b""] * model.get_piece_size()
        self.byte_ids = np.zeros(256, np.int64)
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = piece_id
                self.bytes_of[piece_id] = bytes([value])
            elif not model.is_control(piece_id) and not model.is_unknown(piece_id):
                self.bytes_of[piece_id] = piece.replace("▁", " ").encode()
                # Scores are ranks by frequency; Zipf's law turns them into probabilities.
                pieces[self.bytes_of[piece_id]] = piece_id, -SMOOTHNESS * float(np.log(3.0 - model.get_score(piece_id)))
        self.lengths = np.array([len(p) for p in self.bytes_of], np.int64)
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.by_length, self.known = {}, {}
        for length in sorted({len(p) for p in pieces}):
            own = [p for p in pieces if len(p) == length]
            data = np.frombuffer(b"".join(own), np.uint8)
            keys = hash_runs(data, np.arange(0, len(data), length))
            order = np.argsort(keys)
            ids, weights = zip(*(pieces[own[k]] for k in order), strict=True)
            self.by_length[length] = keys[order], np.array(ids, np.int64), np.array(weights)
            self.known[length] = np.zeros(1 << KNOWN_BITS, bool)
            self.known[length][keys >> np.uint64(64 - KNOWN_BITS)] = True

    def _edges(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, weight and id of every piece found in the runs of ``data``.

        Places are numbered with one more for the end of each run.
        """
        run = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
        place = np.arange(len(data)) + run
        found = [(place, place + 1, np.full(len(data), BYTE_WEIGHT), self.byte_ids[data])]
        sums = prefix_sums(data)
        for length, (keys, ids, weights) in self.by_length.items():
            at = np.flatnonzero(left >= length)
            own = hash_spans(sums, at, length)
            likely = self.known[length][own >> np.uint64(64 - KNOWN_BITS)]
            at, own = at[likely], own[likely]
            if len(at):
                hit = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                same = keys[hit] == own
                at, hit = at[same], hit[same]
                found.append((place[at], place[at] + length, weights[hit], ids[hit]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Piece ids of each text, drawn by the seed of its row."""
        held = TextBytes.of(texts)
        data = held.data
        if not len(data):
            return pa.array([[]] * len(held), pa.list_(pa.int32()))
        # No piece reaches across a space that follows another character, so distinct runs are looked at once.
        cuts = data == 32
        cuts[1:] &= data[:-1] != 32
        cuts[held.bounds[:-1][np.diff(held.bounds) > 0]] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))
        _, first, which = np.unique(hash_runs(data, starts), return_index=True, return_inverse=True)
        sizes = ends[first] - starts[first]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        own = data[np.repeat(starts[first] - bounds[:-1], sizes) + np.arange(bounds[-1])]
        begin, end, weight, ids = self._edges(own, bounds)

        run_start = bounds[:-1] + np.arange(len(sizes))
        order = np.argsort(end, kind="stable")
        begin, end, weight, ids = (x[order] for x in (begin, end, weight, ids))
        depth = end - np.repeat(run_start, sizes + 1)[end]
        deepest = int(depth.max())
        order = np.argsort(depth.astype(np.uint16) if deepest < 1 << 16 else depth, kind="stable")
        total = np.zeros(bounds[-1] + len(sizes))
        into, came, cost = end[order], begin[order], weight[order]
        groups = np.flatnonzero(np.concatenate(([True], into[1:] != into[:-1])))
        steps = np.concatenate(([0], np.cumsum(np.bincount(depth)[1:])))
        group_steps = np.searchsorted(groups, steps)
        for k in range(deepest):
            a, b = steps[k], steps[k + 1]
            heads = groups[group_steps[k] : group_steps[k + 1]]
            total[into[heads]] = np.logaddexp.reduceat(total[came[a:b]] + cost[a:b], heads - a)
        chance = np.cumsum(np.exp(total[begin] + weight - total[end]))
        heads = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))
        counts = np.diff(np.append(heads, len(end)))
        chance -= np.repeat(np.concatenate(([0.0], chance))[heads], counts)
        chance[heads + counts - 1] = 1.0
        chance += end

        text = np.searchsorted(held.bounds, starts, side="right") - 1
        draws = mix(seeds[text] + (starts - held.bounds[text]).astype(np.uint64))
        active = np.argsort(which, kind="stable")  # equal runs together, so that their edges stay at hand
        place, goal = (run_start + sizes)[which[active]], run_start[which[active]]
        draws, taken = draws[active], []
        while len(active):
            draws = mix(draws + np.uint64(0x9E3779B97F4A7C15))
            edge = np.searchsorted(chance, place + (draws >> np.uint64(24)) / float(1 << 40), side="right")
            taken.append((active, ids[edge]))
            place = begin[edge]
            on = place > goal
            active, place, goal, draws = active[on], place[on], goal[on], draws[on]
        pieces = np.zeros(len(starts), np.int64)
        for runs, _ in taken:
            pieces[runs] += 1
        stops = np.cumsum(pieces)
        result = np.empty(stops[-1], np.int32)
        for step, (runs, found) in enumerate(taken):
            result[stops[runs] - 1 - step] = found
        offsets = np.concatenate(([0], stops))[np.searchsorted(starts, held.bounds)]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(result))

    def restore(self, pieces: pa.ListArray) -> pa.Array:
        """The texts whose pieces these are."""
        ids = pieces.values.to_numpy()[pieces.offsets[0].as_py() : pieces.offsets[-1].as_py()] if len(pieces) else np.zeros(0, np.int64)
        sizes = self.lengths[ids]
        stops = np.concatenate(([0], np.cumsum(sizes)))
        starts = (np.cumsum(self.lengths) - self.lengths)[ids]
        data = self.flat[np.repeat(starts - stops[:-1], sizes) + np.arange(stops[-1])]
        offsets = pieces.offsets.to_numpy() - (pieces.offsets[0].as_py() if len(pieces) else 0)
        return pa.Array.from_buffers(pa.large_string(), len(pieces), [None, pa.py_buffer(stops[offsets].astype(np.int64)), pa.py_buffer(data)])


@cache
def piece_lattice(model_file: str) -> PieceLattice:
    return PieceLattice(model_file)


def sample_segmentations(
    documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", restore: bool = False
) -> DataFrame:
    """One row per document: its id, its text and ``piece_ids``, a segmentation drawn by its id.

    Whole texts are cut. Null and empty texts have no pieces. Rows with the same
    id and text get the same pieces; rows without an id share one seed. Other
    columns play no part, whatever their names. With ``restore``, the column
    ``restored`` holds the text that the pieces spell, as from ``restore_texts``
    but without a second set of Python workers.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model_file)
        for batch in batches:
            for start, stop in text_slices(batch["text"], LATTICE_BYTES):
                part = batch.slice(start, stop - start)
                pieces = lattice.sample(part["text"], part["seed"].to_numpy().view(np.uint64))
                columns = {"id": part["id"], "text": part["text"], "piece_ids": pieces}
                if restore:
                    columns["restored"] = lattice.restore(pieces).cast(pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    source = documents.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("seed"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    sampled_rows = source.mapInArrow(sampled, f"id {kind}, text string, piece_ids array<int>" + ", restored string" * restore)
    return sampled_rows.withColumnsRenamed({"id": id_col, "text": text_col})


def restore_texts(segmented: DataFrame, model_file: str) -> DataFrame:
    """``segmented`` with the column ``restored``, the text that its ``piece_ids`` spell."""

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model_file)
        for batch in batches:
            for start, stop in row_slices(pc.list_value_length(batch["piece_ids"]), LATTICE_BYTES):
                part = batch.slice(start, stop - start)
                texts = lattice.restore(part["piece_ids"]).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "restored"])

    return segmented.mapInArrow(restored, StructType([*segmented.schema, StructField("restored", StringType())]))
