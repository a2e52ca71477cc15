"""Token ids in flat binary files that training jobs can memory-map.

Part ``n`` of a data set is three files: ``n.tokens`` with the ids of its
documents end to end as unsigned 16- or 32-bit integers, ``n.offsets`` with the
64-bit place of each document's first id and of the end, and ``n.documents``
with the document ids. Parts follow each other in ascending document id; the
ids before a part are the sum of those in the parts before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tokens import word_tokenizer
from mercato.llm.words import text_slices

NO_ID = np.iinfo(np.int64).min
"""Stands for a missing document id in the files."""


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    where = urlparse(folder)
    if where.scheme in ("", "file"):
        return fs.LocalFileSystem(), where.path
    return fs.FileSystem.from_uri(folder)


@dataclass(frozen=True)
class TokenFiles:
    """A written data set: its folder, the type of its ids, and each part's number, documents and first id."""

    folder: str
    dtype: str
    parts: tuple[tuple[int, int, int], ...]

    def open(self, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, offsets and document ids of one part; memory-mapped where the folder is mounted."""
        system, folder = _file_system(self.folder)
        arrays = []
        for name, dtype in (("tokens", self.dtype), ("offsets", "<i8"), ("documents", "<i8")):
            path = f"{folder}/{part}.{name}"
            if not isinstance(system, fs.LocalFileSystem):
                with system.open_input_file(path) as file:
                    arrays.append(np.frombuffer(file.read(), dtype))
            elif system.get_file_info(path).size:
                arrays.append(np.memmap(path, dtype, "r"))
            else:
                arrays.append(np.zeros(0, dtype))
        return tuple(arrays)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", wide: bool = False
) -> TokenFiles:
    """Write the ids of all documents, each followed by ``end_id``, under the shared ``folder``.

    ``wide`` stores 32-bit instead of 16-bit ids, for vocabularies of over 65,536.
    Null and empty texts are a single end id. Repeated rows are stored as often
    as they occur, and rows without an id come first. An empty table has no parts.
    A task that runs again writes the same files over its earlier ones.
    """
    dtype = "<u4" if wide else "<u2"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        system, root = _file_system(folder)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        ids, lengths, end = [], [], np.array([end_id], dtype).tobytes()
        system.create_dir(root, recursive=True)
        names = {name: (f"{root}/.{part}.{name}-{attempt}", f"{root}/{part}.{name}") for name in ("tokens", "offsets", "documents")}
        with system.open_output_stream(names["tokens"][0]) as file:
            for batch in batches:
                for start, stop in text_slices(batch["text"]):
                    rows = batch.slice(start, stop - start)
                    for text in tokenizer.encode(rows["text"]):
                        file.write(np.frombuffer(text, "<u4").astype(dtype).tobytes() + end)
                        lengths.append(len(text) // 4 + 1)
                    ids.append(rows["id"].fill_null(NO_ID).to_numpy())
        offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        for name, values in (("offsets", offsets), ("documents", np.concatenate([np.zeros(0, np.int64), *ids]))):
            with system.open_output_stream(names[name][0]) as file:
                file.write(values.astype("<i8").tobytes())
        for made, final in names.values():
            system.move(made, final)
        if lengths:
            yield pa.RecordBatch.from_pydict({"part": [part], "documents": [len(lengths)], "tokens": [int(offsets[-1])]})

    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id", "text")
    parts = sorted(ordered.mapInArrow(written, "part long, documents long, tokens long").collect())  # a row for each part
    bases = np.concatenate(([0], np.cumsum([p.tokens for p in parts], dtype=np.int64)))
    return TokenFiles(folder, dtype, tuple((p.part, p.documents, int(base)) for p, base in zip(parts, bases, strict=False)))


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """One row per stored document: its id, the place of its first id in the whole data set, and its ids.

    The ids are summed up as ``n_tokens`` and ``ids_crc32``, the CRC-32 of their
    little-endian 32-bit form, so that readers can check what they map.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, base in zip(batch["part"].to_pylist(), batch["base"].to_pylist(), strict=True):
                tokens, offsets, documents = files.open(part)
                for first in range(0, len(documents), 10_000):
                    own = documents[first : first + 10_000]
                    bounds = offsets[first : first + len(own) + 1]
                    sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, pa.int64(), mask=np.asarray(own == NO_ID)), pa.array(base + bounds[:-1], pa.int64()),
                         pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    parts = spark.createDataFrame([(part, base) for part, _, base in files.parts], "part long, base long")
    return parts.repartition(max(1, len(files.parts))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
