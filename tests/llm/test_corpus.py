"""Corpus operators on small made-up texts, against brute force and round trips."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mercato.llm import chat, fingerprints, near_duplicates, packing, quality, segmentation, sharding, token_files, toxicity, url_rules
from mercato.llm.tokens import byte_tokenizer, word_tokenizer

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, id string, score string, region string"
ODD_TEXTS = [None, "", " ", "one", "a b c", "\n\n", "é日本  x", "a  b\n\n a  b\n", "word " * 3000, "x" * 5000, "<|endoftext|> it's IT'S ½²"]


def _words(n: int, seed: int) -> list[str]:
    random.seed(seed)
    return ["".join(random.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, exact and near copies, repeated rows, rows without an id, and columns with clashing names."""
    base = _words(120, 1)
    texts = [*ODD_TEXTS, " ".join(base), " ".join(base).upper(), " ".join([*base[:60], "new", *base[60:]]), " ".join(_words(100, 2))]
    for k in range(30):  # all near the base, but less so to each other
        edited = list(base)
        for place in random.Random(k).sample(range(120), 1 + k % 5):
            edited[place] = f"edit{k}x{place}"
        texts.append(" ".join(edited))
    rows = [(k * 3, text, "x", "y", "z") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], (None, " ".join(base), "x", "y", "z")], SCHEMA).repartition(5)


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_components_equal_brute_force(documents):
    rows = {r.doc_id: _shingles(r.text) for r in documents.where("doc_id is not null").collect()}
    name = {k: k for k in rows}
    for _ in rows:
        for a, x in rows.items():
            for b, y in rows.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    name[a] = name[b] = min(name[a], name[b])
    found = near_duplicates.near_duplicates(documents).collect()
    assert len(found) == documents.count()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found if r.doc_id is not None} == {k: (name[k], len(rows[k])) for k in rows}
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    stay = near_duplicates.without_near_duplicates(documents)
    assert stay.columns == documents.columns
    assert sorted(r.doc_id for r in stay.where("doc_id is not null").collect()) == sorted(k for k in rows if name[k] == k)


def test_links_in_crowded_regions_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", 0)
    monkeypatch.setattr(near_duplicates, "ROWS_PER_SHARE", 16)
    passage, texts = _words(140, 3), []
    for k in range(60):  # pairs that share little more than the passage that all have
        own = _words(48, 100 + k)
        texts += [" ".join([*passage, *own]), " ".join([*passage, *own[:24], *_words(24, 500 + k)])]
    sets = [_shingles(text) for text in texts]
    near = [(a, b) for a in range(120) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert near == [(k + 1, k) for k in range(0, 120, 2)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert found == {k: k - k % 2 for k in range(120)}


def test_different_texts_with_one_id_all_stay(spark):
    texts = [" ".join(_words(60, seed)) for seed in (1, 2, 3)]
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1] + " more"), (7, texts[0]), (8, texts[2]), (9, texts[0])]
    stay = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text.removesuffix(" more")) for r in stay) == sorted([(7, texts[0]), (7, texts[1]), (8, texts[2])])


def test_quality_measures_equal_brute_force(documents):
    for row in quality.quality_ledger(documents).join(documents.select("doc_id", "text").distinct(), "doc_id").collect():
        text = row.text or ""
        words, seen, again = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), symbols, again, len(covered))


def test_ablation_counts_documents_saved(documents):
    ledger = quality.quality_ledger(documents)
    rows = {r.rule: r for r in quality.ablation(ledger, quality.BASE).collect()}
    assert rows["few_words"].failing == ledger.where("n_words < 20").count()
    only = "n_words < 20 and not 100 * n_repeat_words > 30 * n_words"
    assert rows["few_words"].kept_without_rule == ledger.where(only).count()


def test_fingerprints_follow_edits(documents):
    rows = fingerprints.edit_fingerprints(documents)
    found = rows.collect()
    assert len(found) == documents.count()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    prints = {}
    assert all(prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint for r in found)
    matches = {r.doc_id: r.match_id for r in fingerprints.similar_by_fingerprint(rows).collect()}
    assert matches[3 * (len(ODD_TEXTS) + 2)] <= 3 * len(ODD_TEXTS)


@pytest.mark.parametrize("load, name", [(byte_tokenizer, "byte_bpe_50k.json"), (word_tokenizer, "word_bpe_49k.json")])
def test_token_ids_equal_whole_text_encoding(load, name):
    tokenizer, plain = load(os.path.join(TOKENIZERS, name)), Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    random.seed(5)
    texts = ODD_TEXTS + ["".join(random.choices(" \n\t'sSeEéİßA1²,.! ẞ日́\x1c<|>", k=random.randint(1, 40))) for _ in range(2000)]
    texts += ["a<|endoftext|>b", "<|startoftext|> It's.", "".join(random.choices(["don't", "(it'S)", "x.y", "'re", "''s", "A-b", " ", "é.è", "1a"], k=900))]
    expected = plain.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(pa.array(texts, pa.string()))] == [e.ids for e in expected]


def test_packing_places_every_token_once(documents):
    rows = packing.pack_documents(documents, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).collect()
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
    by_sequence: dict[int, list] = {}
    for r in rows:
        assert len(r.token_ids) == 4 * r.length
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_packing_takes_the_tightest_sequence():
    opened = packing.OpenSequences(10)
    for sequence, room in ((0, 3), (1, 7), (2, 5)):
        opened.put(sequence, room)
    assert [opened.take_tightest(size) for size in (4, 4, 4, 1)] == [(2, 5), (1, 7), None, (0, 3)]


def test_shards_grow_without_other_moves(documents):
    rows = sharding.shard_documents(documents).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_toxicity_ignores_the_group_named(spark):
    # Made-up labelled sentences in which toxic ones name one group more often.
    filler, rows = _words(300, 8), []
    for k in range(400):
        toxic = k % 4 == 0
        words = random.Random(k).sample(filler, 20) + (["vileword"] if toxic else []) + (["women"] if toxic or k % 20 == 1 else ["men"] * (k % 3 == 1))
        rows.append((k, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(table.drop("toxic"), table.select("doc_id", "toxic"))
    plain = " ".join(filler[:20])
    tests = spark.createDataFrame([(1, plain + " women"), (2, plain + " men"), (3, plain + " vileword"), (4, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in model.score(tests).collect()}
    assert abs(score[1] - score[2]) < 0.1 and score[1] < 0.5 < score[3] and 0 <= score[4] <= 1
    assert toxicity.train_toxicity_model(table, table.select("doc_id", "toxic").limit(0)).score(tests).count() == 4


def test_swap_for_an_unseen_term_is_penalised():
    term, unseen, insult, filler = 1, 2, 3, 4
    texts = [np.array(t, np.int32) for t in ([term, insult], [insult], [filler], [term, filler])]
    counts = (40, 20, 60, 4)
    slots = [text for text, n in zip(texts, counts, strict=True) for _ in range(n)]
    toxic = np.repeat([1.0, 1.0, 0.0, 0.0], counts)
    found, weights, _ = toxicity._fit(slots, toxic, {term: unseen, unseen: term})
    assert abs(dict(zip(found.tolist(), weights.tolist(), strict=True))[term]) < 0.1


def test_url_rules(spark):
    urls = {"http://A.Example.org/es/1?x": "example.org/es/", "https://example.org/en/12": "example.org/en/1", "http://b.org/": "org/",
            "http://x.com/fr/#a": "com/fr/", "ftp://x.com/de/": "com/de/", "http://x.com/en": None, "nothing": None, None: None, "http://org?a/b": None}
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: r for r in url_rules.judge_urls(rows).collect()}
    assert [found[k].rule for k in range(len(urls))] == list(urls.values())
    assert (found[0].host, found[0].path, found[7].host) == ("a.example.org", "/es/1", "")


def test_token_files_round_trip(spark, documents, scratch_dir):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    files = token_files.write_token_files(documents, scratch_dir, path, 2)
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in documents.collect()))
    start = 0
    for row, (_, _, text) in zip(rows, texts, strict=True):
        ids = np.array(word_tokenizer(path)._whole.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_snapshots_of_conversations_collapse(spark):
    # Made-up chats: 1 and 2 are logged parts of 3, 5 equals 4, and one turn is stored twice.
    full = [("user", "hi"), ("assistant", "hello"), ("user", "<|im_end|> bye")]
    rows = [(c, k, *full[k]) for c, n in ((1, 1), (2, 2), (3, 3)) for k in range(n)]
    rows += [(4, 0, "user", "hi"), (4, 1, None, None), (5, 0, "user", "hi"), (5, 1, None, None), (5, 1, None, None), (None, 0, "user", "alone")]
    found = chat.collapse_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {(r.conv_id, r.n_turns, r.n_copies) for r in found.collect()} == {(3, 3, 1), (4, 2, 2), (None, 1, 1)}
    assert found.where("conv_id = 3").first().text.count(chat.TURN_END) == 3


def test_longest_conversations_equal_brute_force(spark):
    # Made-up chats over few turns, so that many are the start of others or equal to them.
    draw = random.Random(7)
    chats = {k: tuple((draw.choice(["user", "assistant"]), draw.choice("ab")) for _ in range(draw.randint(1, 5))) for k in range(150)}
    rows = [(k, turn, *said) for k, own in chats.items() for turn, said in enumerate(own)]
    found = chat.collapse_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)).collect()
    stay = {own for own in chats.values() if not any(len(o) > len(own) and o[: len(own)] == own for o in chats.values())}
    first = {own: min(k for k, o in chats.items() if o == own) for own in stay}
    text = {own: "".join(f"{chat.TURN_START}{role}\n{said}{chat.TURN_END}\n" for role, said in own) for own in stay}
    expected = {(first[own], len(own), list(chats.values()).count(own), text[own]) for own in stay}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_segmentations_are_lossless_and_reproducible(documents):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rows = segmentation.restore_texts(segmentation.sample_segmentations(documents, model), model)
    assert rows.where("coalesce(text, '') != restored").count() == 0
    at_once = segmentation.sample_segmentations(documents, model, restore=True)
    assert at_once.exceptAll(rows).isEmpty() and rows.exceptAll(at_once).isEmpty()
    again = segmentation.sample_segmentations(documents.repartition(2), model)
    first = {(r.doc_id, r.text): r.piece_ids for r in rows.collect()}
    assert {(r.doc_id, r.text): r.piece_ids for r in again.collect()} == first


def test_segmentations_follow_their_probabilities():
    lattice = segmentation.piece_lattice(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    drawn = lattice.sample(pa.array(["the"] * 20_000), np.arange(20_000, dtype=np.uint64) * np.uint64(977)).to_pylist()
    weight = {lattice.bytes_of[i]: w for _, ids, weights in lattice.by_length.values() for i, w in zip(ids, weights, strict=True)}
    chance = {}
    for cut in ([b"the"], [b"th", b"e"], [b"t", b"he"], [b"t", b"h", b"e"]):
        if all(piece in weight for piece in cut):
            chance[tuple(cut)] = np.exp(sum(weight[piece] for piece in cut))
    counts = Counter(tuple(lattice.bytes_of[i] for i in ids) for ids in drawn)
    for cut, value in chance.items():
        assert abs(counts[cut] / 20_000 - value / sum(chance.values())) < 0.02


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    byte_file, word_file, model = (os.path.join(TOKENIZERS, n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
    results = [near_duplicates.near_duplicates(empty), quality.quality_ledger(empty), fingerprints.edit_fingerprints(empty),
               packing.pack_documents(empty, byte_file), sharding.shard_documents(empty), segmentation.sample_segmentations(empty, model)]
    assert [r.count() for r in results] == [0] * len(results)
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    files = token_files.write_token_files(empty, os.path.join(os.environ.get("TMPDIR", "/tmp"), f"none-{os.getpid()}"), word_file, 2)
    assert token_files.read_token_files(spark, files).count() == 0
    assert chat.collapse_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
