"""Document quality: every rule is evaluated once and kept as a bit.

``quality_ledger`` measures each text and stores the measurements with a mask of
the rules that it fails. Policies are sets of rules under a version name; they
are applied to the ledger, as often as wanted, without reading a text again.
``ablation`` tells from the masks alone what each rule of a policy costs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mercato.llm.words import TextBytes, Words, byte_runs, counts_between, text_slices

RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "stutter": "10 * n_stutter > 3 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
"""Rule name to SQL condition over the measurements; a rule's bit is its place in this order."""

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutter")
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Policy:
    """The rules whose failure rejects a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = list(RULES)
        return sum(1 << names.index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(RULES))


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in a window found at least twice in it."""
    windows, at = words.windows(WINDOW_WORDS)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    keys = windows + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(keys)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return np.zeros(len(words.bounds) - 1, np.int64)
    place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
    first = at[repeated[place] == keys]
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, first + WINDOW_WORDS, -1)
    return counts_between(np.cumsum(covered[:-1]) > 0, words.bounds)


def _stutter(words: Words) -> np.ndarray:
    """Per text, the words that equal the word before them."""
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    return counts_between(same, words.bounds)


def _lines(texts: TextBytes, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word and how many of them equal an earlier line."""
    starts, hashes = byte_runs(texts, ord("\n"))
    filled = np.searchsorted(words.starts, np.append(starts[1:], len(texts.data))) > np.searchsorted(words.starts, starts)
    starts, hashes = starts[filled], hashes[filled]
    text = np.searchsorted(texts.bounds, starts, side="right") - 1
    order = np.lexsort((hashes, text))
    again = np.zeros(len(order), bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text, minlength=len(texts)), np.bincount(text[order][again], minlength=len(texts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols = np.zeros(256, bool)
    symbols[list(b"#*$%&|<>")] = True
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            part = batch.slice(start, stop - start)
            texts = TextBytes.of(part["text"])
            words = Words.of(texts, fold_case=False)
            lines, repeated_lines = _lines(texts, words)
            measures = (
                np.diff(words.bounds),
                counts_between(texts.in_words() & ((texts.data & 0xC0) != 0x80), texts.bounds),
                counts_between(symbols[texts.data], texts.bounds),
                repeated_lines,
                _repeated_words(words),
                lines,
                _stutter(words),
            )
            yield pa.RecordBatch.from_arrays([part["id"], *[pa.array(m, pa.int64()) for m in measures]], names=["id", *MEASURES])


def _with_failures(source: DataFrame) -> DataFrame:
    """Measurements and ``failures`` for the rows ``(id, text)``; ``id`` may be of any type."""
    schema = StructType([source.schema["id"], *[StructField(m, LongType()) for m in MEASURES]])
    failures = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failures = failures + F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0))
    return source.mapInArrow(_measure, schema).withColumn("failures", failures)


def quality_ledger(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, the mask of failed rules.

    A null text counts as an empty one, which has no words and fails only the
    rule on few words. Repeated rows and rows without an id are measured like
    any other. Other columns play no part, whatever their names.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return _with_failures(source).withColumnRenamed("id", id_col)


def rejected(policy: Policy) -> Column:
    """Whether a row of the ledger fails a rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def accepted_documents(documents: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The rows of ``documents``, with all their columns, that ``policy`` does not reject."""
    rows = documents.select(F.struct("*").alias("id"), F.col(text_col).cast("string").alias("text"))
    return _with_failures(rows).where(~rejected(policy)).select("id.*")


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that would stay without it.

    One pass over the masks serves all rules. An empty ledger gives zeros.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    masks = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    bits = {rule: 1 << list(RULES).index(rule) for rule in policy.rules}
    totals = masks.agg(
        *[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(bit)) != 0, F.col("n"))).alias(f"fail_{rule}") for rule, bit in bits.items()],
        *[F.sum(F.when(F.col("failed") == bit, F.col("n"))).alias(f"only_{rule}") for rule, bit in bits.items()],
    )
    rows = [F.struct(F.lit(policy.version).alias("version"), F.lit(rule).alias("rule"), F.coalesce(f"fail_{rule}", F.lit(0)).alias("failing"),
                     F.coalesce(f"only_{rule}", F.lit(0)).alias("kept_without_rule")) for rule in bits]
    return totals.select(F.inline(F.array(*rows)))
