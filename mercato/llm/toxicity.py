"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over words is trained on labelled texts. Each training text
that mentions a group gets a counterfactual twin, in which the group is swapped
for another one; the squared change of the score between the two is part of the
loss. So the model cannot learn that naming a group is itself toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mercato.llm.storage import keep
from mercato.llm.words import TextBytes, Words, text_slices

IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "citizens", "refugees"),
)
"""Words that name a group, each with those it is swapped for."""

FEATURE_BITS = 20
TRAINING_TEXTS = 12_000
"""Bound on the labelled texts a model is fitted on; with more, those with the lowest id hash are taken."""
FEATURES = 4_096
LEAST_TEXTS = 4
SURPRISE = 5.0
"""Standard errors by which the toxic share among texts with a word must differ from that of all texts."""
COUNTERFACTUAL_WEIGHT = 4.0
PULL = 0.3
"""Pull of the weights towards zero."""


def _word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature slot of every word and the bounds of each text."""
    words = Words.of(TextBytes.of(texts), fold_case=True)
    return (words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), words.bounds


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            part = batch.slice(start, stop - start)
            slots, bounds = _word_slots(part["text"])
            own = [np.unique(slots[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part["toxic"], pa.array(own, pa.list_(pa.int32()))], names=["toxic", "slots"])


def _swaps(groups: Sequence[Sequence[str]]) -> dict[int, int]:
    """Feature slot of each identity term to that of the next term of its group."""
    terms = [term for group in groups for term in group]
    slot = dict(zip(terms, _word_slots(pa.array(terms, pa.string()))[0].tolist(), strict=True))
    return {slot[t]: slot[group[(k + 1) % len(group)]] for group in groups for k, t in enumerate(group)}


def _fit(texts: list[np.ndarray], toxic: np.ndarray, swaps: dict[int, int]) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature slots, their weights and the bias.

    The features are the slots that tell most about the label, and all identity
    terms, so that the penalty can act on them. A term that no text holds has no
    weight, and a swap for it must not change the score either.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    slots, rows = np.concatenate(texts) if len(texts) else np.zeros(0, np.int32), np.repeat(np.arange(len(texts)), sizes)
    found, column = np.unique(slots, return_inverse=True)
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
    balance = np.where(toxic > 0, 0.5 / share, 0.5 / (1 - share))  # both labels count alike
    bias = 0.0
    if not len(found) or not toxic.any() or toxic.all():
        return found[:0], np.zeros(0), bias
    seen = np.bincount(column)
    surprise = np.abs(np.bincount(column, toxic[rows]) - seen * share) / np.sqrt(seen * share * (1 - share))
    surprise[seen < LEAST_TEXTS] = 0
    chosen = np.union1d(np.argsort(-surprise, kind="stable")[:FEATURES], np.flatnonzero(np.isin(found, list(swaps))))
    chosen = chosen[(surprise[chosen] > SURPRISE) | np.isin(found[chosen], list(swaps))]
    place = np.full(len(found), -1)
    place[chosen] = np.arange(len(chosen))
    held = place[column] >= 0
    rows, columns = rows[held], place[column[held]]

    unseen = len(chosen)
    own_swaps = {int(np.searchsorted(found, a)): place[np.searchsorted(found, b)] if b in found else unseen for a, b in swaps.items() if a in found}
    changes = np.array([(r, c, own_swaps[found_at]) for r, c, found_at in zip(rows, columns, chosen[columns], strict=True) if found_at in own_swaps], np.int64).reshape(-1, 3)
    weights, speed, scale = np.zeros(len(chosen)), np.zeros(len(chosen)), np.zeros(len(chosen))
    for step in range(1, 401):
        score = np.bincount(rows, weights[columns], len(texts)) + bias
        error = (1 / (1 + np.exp(-score)) - toxic) * balance
        slope = np.bincount(columns, error[rows], len(chosen)) + PULL * weights
        change = np.bincount(changes[:, 0], weights[changes[:, 1]] - np.append(weights, 0.0)[changes[:, 2]], len(texts))[changes[:, 0]]
        slope += COUNTERFACTUAL_WEIGHT * (np.bincount(changes[:, 1], change, len(chosen)) - np.bincount(changes[:, 2], change, len(chosen) + 1)[:unseen])
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-9)
        bias -= 0.5 * float(error.mean())
    return found[chosen], weights, bias


@dataclass
class ToxicityModel:
    """Weights of at most a few thousand word slots."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The id of every document with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (0 or 1).

        Whole texts are scored, and nothing but the text. Null and empty texts
        get the score of a text without any known word. Repeated rows and rows
        without an id are scored like any other.
        """
        scored = self._scored(documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")))
        return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

    def without_toxic(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """The rows of ``documents``, with all their columns, that are not predicted to be toxic."""
        scored = self._scored(documents.select(F.struct("*").alias("id"), F.col(text_col).cast("string").alias("text")))
        return scored.where("score < 0.5").select("id.*")

    def _scored(self, source: DataFrame) -> DataFrame:
        """``(id, score)`` for the rows ``(id, text)``; ``id`` may be of any type."""
        slots, weights, bias = self.slots, self.weights, self.bias

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(1 << FEATURE_BITS)
            table[slots] = weights
            for batch in batches:
                for start, stop in text_slices(batch["text"]):
                    part = batch.slice(start, stop - start)
                    found, bounds = _word_slots(part["text"])
                    at = np.flatnonzero(table[found])
                    text = np.searchsorted(bounds, at, side="right") - 1
                    once = np.unique((text.astype(np.int64) << FEATURE_BITS) + found[at])
                    total = np.bincount(once >> FEATURE_BITS, table[once & ((1 << FEATURE_BITS) - 1)], len(bounds) - 1)
                    yield pa.RecordBatch.from_arrays([part["id"], pa.array(1 / (1 + np.exp(-(total + bias))))], names=["id", "score"])

        return source.mapInArrow(scores, StructType([source.schema["id"], StructField("score", DoubleType())]))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    training_texts: int = TRAINING_TEXTS,
) -> ToxicityModel:
    """Fit a model on at most ``training_texts`` labelled texts.

    Labels other than 0 and 1, and labels without a document, are ignored. With
    no usable labels, or labels of one kind only, every text gets the same score.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")
    )
    chosen = keep(chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(training_texts), "training-ids")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("toxic", "text").mapInArrow(_slots, "toxic int, slots array<int>").toArrow()
    slots = [np.asarray(x.values) for x in rows["slots"]]
    return ToxicityModel(*_fit(slots, rows["toxic"].to_numpy().astype(float), _swaps(identity_terms)))
