"""Counts against a plain count, gradients against differences, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import language_model
from lakeload.llm.language_model import RecurrentModel, document_scores, held_out, score_documents, tokens


def plain_scores(rows):
    counts = Counter(w for i, t in rows if not held_out(i) for w in tokens(t.encode() if t else None))
    n, v = sum(counts.values()), len(counts)
    for i, t in rows:
        words = tokens(t.encode() if t else None)
        yield i, held_out(i), len(words), sum(w in counts for w in words), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)


def test_documents(spark, data_root, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 5000)
    tables = str(data_root / "sf0.01")
    found = sorted(document_scores(spark, tables).collect(), key=lambda r: r.doc_id)
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect())
    for r, expected in zip(found, plain_scores(rows), strict=True):
        assert tuple(r)[:5] == expected[:5]
        assert r.base_score == pytest.approx(expected[5])


def test_held_out_documents_are_predicted_better_than_by_frequency(spark, data_root):
    found = document_scores(spark, str(data_root / "sf0.1")).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert found[1] > found[0]


def test_probabilities_sum_to_one_and_state_runs_on():
    model = RecurrentModel(RecurrentModel.initial(np.arange(4096.0)))
    model.flat += np.random.default_rng(1).normal(0, 0.05, len(model.flat)).astype(np.float32)
    every = np.arange(4096)
    scores, _ = model.window(np.zeros((language_model.HIDDEN, 4096), np.float32), np.ones((4096, 1), int), every[:, None], np.ones((4096, 1), bool))
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-3)
    text = np.random.default_rng(2).integers(0, 4096, 3 * language_model.WINDOW + 5)
    state, before, total = np.zeros((language_model.HIDDEN, 1), np.float32), 1, 0.0
    for word in text:
        score, state = model.window(state, np.array([[before]]), np.array([[word]]), np.ones((1, 1), bool))
        total, before = total + score[0, 0], word
    assert model.documents([text, text[:3], text[:0]])[0] == pytest.approx(total, rel=1e-4)


def test_gradient(monkeypatch):
    rng = np.random.default_rng(4)
    start = RecurrentModel.initial(np.ones(4096)) + rng.normal(0, 0.1, language_model._LENGTH).astype(np.float32)
    words, before = rng.integers(0, 4096, (2, 3, 5))
    real = np.array([[1] * 5, [1] * 5, [1, 1, 0, 0, 0]], bool)
    state = rng.normal(0, 0.3, (language_model.HIDDEN, 3)).astype(np.float32)
    seen = []
    monkeypatch.setattr(RecurrentModel, "_step", lambda self, grad: seen.append(grad.copy()))
    RecurrentModel(start).window(state, before, words, real, learn=True)
    direction = seen[0] / np.linalg.norm(seen[0])
    loss = lambda flat: -RecurrentModel(flat).window(state, before, words, real)[0].sum() / real.sum()
    slope = (loss(start + 0.02 * direction) - loss(start - 0.02 * direction)) / 0.04
    assert slope == pytest.approx(np.linalg.norm(seen[0]), rel=0.02)


def test_words_outside_the_vocabulary_have_their_own_probability(spark):
    rng = np.random.default_rng(6)
    word = lambda parts: "".join(rng.choice(parts, 4))
    common = [f"w{i}" for i in range(4200)]  # made-up words, which fill the vocabulary
    training = [(i, " ".join([*common * 2, *(word(["ka", "lo", "mi", "tu"]) for _ in range(300))])) for i in range(40) if not held_out(i)]
    tests = [i for i in range(100, 200) if held_out(i)][:2]
    docs = spark.createDataFrame([*training, (tests[0], "kalomitukami lomikatulo"), (tests[1], "xqzvxjqwzvpq zzqxvwjkqxzv")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_documents(docs).where("held_out").collect()}
    assert found[tests[0]] > found[tests[1]] + 1


def test_units_spell_every_word(spark):
    pieces = language_model.learn_pieces(spark.createDataFrame([(w,) for w in [b"singing", b"ringing", b"king"] * 5], "word binary"))
    units = language_model.Units([b"the"], pieces)
    assert len(pieces) <= language_model.PIECES and len(units[b"the"]) == 1
    for w in (b"bringing", "日本語".encode(), b"\xff\x00", b"x" * 500):
        assert b"".join(pieces[u - 2] for u in units[w]) == w + b" "


def test_many_words_are_spelled_at_once():
    pieces = [*(bytes([b]) for b in range(256)), b"ing", b"g ", b"ing ", b"ki", b"kin", b"singing"]
    words = [b"king", b"singings", b"", "日本語".encode(), b"\xff\x00", b"ing" * 500]
    found = [pieces[k] for k in language_model.Speller(pieces)(words)]
    assert found == [p for w in words for p in language_model.spell(w, frozenset(pieces))]


def test_a_long_document_is_read_beside_others(monkeypatch):
    rng = np.random.default_rng(3)
    model = RecurrentModel(RecurrentModel.initial(np.ones(4096)) + rng.normal(0, 0.1, language_model._LENGTH).astype(np.float32))
    texts = [rng.integers(0, 4096, size) for size in [6400, *[640] * 300]]
    alone = [model.documents([t])[0] for t in texts[:3]]
    widths, window = [], RecurrentModel.window
    monkeypatch.setattr(RecurrentModel, "window", lambda self, state, before, *rest: widths.append(len(before)) or window(self, state, before, *rest))
    assert model.documents(texts)[:3] == pytest.approx(alone, rel=1e-4)
    assert np.median(widths) > 20


def test_pieces_are_learned_from_all_words(spark):
    # 60,000 words, and a few long ones that alone hold one sequence
    words = spark.range(60_000).select(F.col("id").cast("string").alias("word")).union(
        spark.range(6000).select(F.concat(F.lit("vwxy" * 12), F.col("id").cast("string")).alias("word")))
    pieces = language_model.learn_pieces(words.select(F.col("word").cast("binary")))
    assert b"vwxy" in pieces and len(set(pieces)) == len(pieces) <= language_model.PIECES


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, "a B a"), (None, "b"), (9, "new words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS score")
    found = score_documents(docs).collect()
    assert sorted(str(tuple(r)[:5]) for r in found) == sorted(str(x[:5]) for x in plain_scores(rows))
    assert score_documents(docs.limit(0)).count() == 0
