"""Whitening, prefix token counts and conversation repair on small made-up rows, against brute force."""

from __future__ import annotations

import heapq
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from mercato.llm import conversations, token_counts, whitening
from mercato.llm.conversations import cheapest_edits, repair_conversations, repair_reports

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _vectors(count: int, width: int) -> np.ndarray:
    random = np.random.Generator(np.random.PCG64(5))
    mixed = random.standard_normal((width, width)) * np.linspace(3, 0.5, width)
    return (random.standard_normal((count, width)) @ mixed + 40).astype(np.float32)


@pytest.mark.parametrize("values", [[5, 3, 2, 1], [2, 2, 2], [3, 2, 1], [7, 7, 1, 0, 0], [1e8, 1, 1e-3], [4]])
def test_components_are_eigenvectors(values):
    q, _ = np.linalg.qr(np.random.Generator(np.random.PCG64(1)).standard_normal((len(values), len(values))))
    for basis in (q, np.eye(len(values))[::-1]):
        matrix = basis * np.array(values, float) @ basis.T
        found = list(whitening.principal_components((matrix + matrix.T) / 2))
        vectors = np.array([v for _, v in found]).T
        assert np.allclose([e for e, _ in found], values, atol=1e-13 * max(values))
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(vectors * [e for e, _ in found] @ vectors.T, matrix, atol=1e-13 * max(values))


def test_whitened_vectors_equal_numpy(spark):
    vectors = _vectors(300, 6)
    rows = [(k, v.tolist(), "x", 1) for k, v in enumerate(vectors)]
    rows += [(900 + k, vectors[7].tolist(), "x", 1) for k in range(200)]  # copies weigh nothing more
    odd = [(-1, None), (-2, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (-3, [math.nan] * 6), (-4, [math.inf] * 6), (-5, [1.0]), (-6, [])]
    rows += [(k, v, "x", 1) for k, v in odd] + [(None, vectors[0].tolist(), "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, x int").repartition(5)
    found = whitening.whiten(table).collect()
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    n, sums, centred = len(x), x.sum(axis=0), x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * (300 + 200 + 1)
    for r in found:
        k = 0 if r.vec_id is None else 7 if r.vec_id >= 900 else r.vec_id
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], sums, strict=True)))
        expected = centred[k] @ directions[:, -r.component] / np.sqrt(variances[-r.component])
        assert math.isclose(abs(r.whitened), abs(expected), abs_tol=1e-9)
        assert math.isclose(r.explained, variances[-r.component] / variances.sum(), rel_tol=1e-9) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted((r.component, round(abs(r.whitened), 9), r.explained) for r in line) == [(1, 1.0, 1.0)] * 2


def test_prefix_counts_equal_encoding_every_prefix():
    model, counter = SentencePieceProcessor(model_file=MODEL), token_counts.prefix_counter(MODEL)
    draw = random.Random(4)
    alphabets = [" \n\t'sSeEéİßA1²,.! ẞ日本́\x1c<|>▁aabthein  =-_\x00🦙", "  ab\n", ["the", "ing", "  ", "==", "//", "un", "1"]]
    texts = [None, "", " ", "   ", "a", "<s>x</s><0x41>", "▁▁a", "a" * 70, " " * 70, "日本語中文" * 20]
    texts += ["".join(draw.choices(a, k=draw.randint(1, 40))) for a in alphabets for _ in range(300)]
    counts = counter.count(pa.array(texts, pa.string())).to_pylist()
    for text, own in zip(texts, counts, strict=True):
        assert own == [len(ids) for ids in model.encode([(text or "")[:k] for k in range(len(text or "") + 1)])], text
    counter._known = dict.fromkeys(range(token_counts.CACHED_RUNS + 1), b"")  # the next batch forgets the older half
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == counts


def test_prefix_counts_answer_budget_questions(spark):
    text = "An internationalised sentence about nothing. " * 400
    table = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (None, "a b", "x"), (1, text, "x")], "doc_id long, text string, prefix_tokens string")
    rows = token_counts.prefix_token_counts(table, MODEL)
    fits = token_counts.longest_prefix(rows.prefix_tokens, 500)
    found = rows.select("doc_id", token_counts.token_count(rows.prefix_tokens).alias("n"), fits.alias("fits")).collect()
    model = SentencePieceProcessor(model_file=MODEL)
    longest = max(k for k in range(5000) if len(model.encode(text[:k])) <= 500)
    expected = {(1, len(model.encode(text)), longest), (2, 0, 0), (None, len(model.encode("a b")), 3)}
    assert {tuple(r) for r in found} == expected and len(found) == 4
    assert token_counts.prefix_token_counts(table.limit(0), MODEL).count() == 0


def _first_cheapest(turns: list[tuple[str, str]]) -> str:
    """Best-first search in the order of cost, then of the edits' initials."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return audit
        filler = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", at, filler))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state))
            if fault in ("", "truncated"):
                heapq.heappush(heap, (cost + (6 if fault else 1), audit + "R", at + 1, filler))
                if state + role in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost + (5 if fault else 0), audit + "K", at + 1, role))


@pytest.mark.parametrize("stretch", [2, 16])
def test_edits_equal_best_first_search(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    draw = random.Random(6)
    for _ in range(1500):
        turns = [(draw.choice("suaaut "), draw.choice(["", "", "", "", "truncated", "blank", "duplicate"])) for _ in range(draw.randint(0, 9))]
        assert cheapest_edits(turns) == _first_cheapest(turns)


def test_repairs_of_odd_conversations(spark):
    # Made-up chats with missing, repeated, blank and unfinished turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello."), (1, 5, "user", "And then")]
    rows += [(2, None, None, None), (2, 3, "tool", "Done."), (2, 4, "assistant", "Yes. \n")]
    rows += [(3, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(3000)] + [(None, 1, "user", "Alone?"), (None, 1, "user", "Alone?")]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn int, role string, text string, fault string").repartition(4)
    found = {r.conv_id: tuple(r)[1:8] for r in repair_reports(table).where("conv_id is not null").collect()}
    assert found == {1: (2, 0, 1, 1, 1, 4, "KKDKD"), 2: (0, 1, 0, 0, 2, 3, "DRK"), 3: (0, 0, 0, 0, 0, 0, "K" * 3000)}
    log = repair_conversations(table).where("conv_id = 2").orderBy("place").collect()
    assert [(r.edit, r.fault, r.old_role, r.role, r.text) for r in log] == [
        ("D", "blank", " ", None, " "), ("R", None, "tool", "user", "Done."), ("K", None, "assistant", "assistant", "Yes. \n")]
    assert repair_reports(table.limit(0)).count() == 0
