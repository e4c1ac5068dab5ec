"""The segmentation against an exhaustive search and an independent implementation."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from lakeload.llm.pieces import SPACE, PieceCoder, decode_pieces, default_model, document_pieces, encode_pieces


@pytest.fixture(scope="module")
def coder():
    return PieceCoder(default_model())


def score(coder, ids):
    by_id = {i: s for s, i in coder.scores.values()}
    return sum(by_id[i] for i in ids)


def test_best_segmentation(coder):
    names = [(p, s) for p, (s, _) in coder.scores.items()]
    independent = Tokenizer(models.Unigram([("<unk>", -100.0), *names], 0, False))
    rng = random.Random(1)
    for _ in range(300):
        text = SPACE + "".join(rng.choices(["th", "e", "tion", "a", SPACE, "r", "x", "é", "ing"], k=rng.randint(1, 60)))
        expected = sum(coder.scores[p][0] for p in independent.encode(text).tokens)
        assert score(coder, coder.stream(text)) == pytest.approx(expected)


def test_ids_come_early_and_words_apart_equal_the_whole(coder):
    taken = 0

    def characters():
        nonlocal taken
        for c in SPACE + "the " .replace(" ", SPACE) * 5000:
            taken += 1
            yield c

    next(coder.stream(characters()))
    assert taken < 200
    rng = random.Random(3)
    for _ in range(500):
        word = SPACE + "".join(rng.choices("abcdehinorst.,'é日本語\n", k=rng.randint(0, 30)))
        assert coder._word(word) == np.array(list(coder.stream(word)), "<u4").tobytes()
    text = "It is  the same\nthing, 日本 x\x00 and " + "q" * 100
    assert coder.encode(text) == np.array(list(coder.stream(SPACE + text.replace(" ", SPACE))), "<u4").tobytes()


def test_pieces_of_several_spaces_are_used(monkeypatch):
    class Vocabulary:  # a made-up vocabulary: all bytes, then these pieces
        names = [f"<0x{b:02X}>" for b in range(256)] + [SPACE, SPACE * 2, "a", SPACE + "a"]
        piece_to_id, id_to_piece = names.index, names.__getitem__
        vocab_size, get_score = (lambda: 260), (lambda i: -1.0)
        is_control = is_unknown = lambda i: False
        is_byte = lambda i: i < 256

    monkeypatch.setattr("lakeload.llm.pieces.sentencepiece.SentencePieceProcessor", lambda model_proto: Vocabulary)
    coder = PieceCoder(b"", ranked=False)
    ids = coder.encode("a   a")
    assert ids == np.array(list(coder.stream(SPACE + "a" + SPACE * 3 + "a")), "<u4").tobytes()
    assert 257 in np.frombuffer(ids, "<u4") and coder.decode(ids) == "a   a"


def test_round_trip(spark, data_root):
    tables = str(data_root / "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert {r.doc_id: r.text_crc32 for r in document_pieces(spark, tables).collect()} == {i: zlib.crc32(t.encode()) for i, t in texts.items()}


def test_odd_rows(spark):
    texts = [None, "", " ", "  a ", "\n", "😀 <s> </s>", "a" * 50_000, "x y"]
    docs = spark.createDataFrame([(i // 2 or None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    assert [r.text for r in decode_pieces(encode_pieces(docs)).collect()] == [t or "" for t in texts]
    assert decode_pieces(encode_pieces(docs.limit(0))).count() == 0
