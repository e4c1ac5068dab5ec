"""Token ids, packed sequences and token files against the tokenizer applied to whole texts."""

import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from lakeload.llm.packing import pack, packed_documents
from lakeload.llm.tokenfiles import DamagedFile, TokenFile, read_documents, read_token_files, token_file_documents, write_token_files
from lakeload.llm.tokens import WordEncoder, default_tokenizer

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\na b", "a b  c d", "it's <|endoftext|> here", "x " * 5000, "  a b", "日本 語 テ", "a\x00 b", "don 't"]
DOCS = [(i, t, i) for i, t in enumerate(ODD)] + [(3, "repeated id", 0), (None, "no id", 0)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def ids_of(tokenizer, text, end):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_word_encoder_equals_whole_text(tokenizer, spark, data_root):
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    texts = [r.text for r in spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).collect()]
    for text in [*ODD, *texts, *ODD]:
        assert encoder.encode(text) == ids_of(tokenizer, text, 0)[:-4]


def check_pieces(rows, expected, capacity):
    documents, sequences = {}, {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    whole = {i: sorted(b"".join(p.ids for p in sorted(ps, key=lambda p: p.start)) for ps in [ps]) for i, ps in documents.items() if i not in (3,)}
    assert whole == {i: [ids] for i, ids in expected.items() if i not in (3,)}
    padding = 0
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at and p.length == len(p.ids) // 4 > 0
            at += p.length
        assert at <= capacity
        padding += 0 if at & (at - 1) == 0 else capacity - at
    return padding


@pytest.mark.parametrize("capacity", [16, 2048])
def test_every_id_lies_in_one_piece(spark, tokenizer, capacity):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, length long")
    expected = {i: ids_of(tokenizer, t, 1) for i, t, _ in DOCS}
    check_pieces(pack(docs, capacity=capacity).collect(), expected, capacity)
    assert pack(docs.limit(0)).count() == 0


def test_little_padding(spark, data_root, tokenizer):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    rows = pack(docs).collect()
    assert check_pieces(rows, {r.doc_id: ids_of(tokenizer, r.text, 1) for r in docs.collect()} | {3: b""}, 2048) < 0.01 * sum(r.length for r in rows)
    digest = packed_documents(spark, str(data_root / "sf0.01"))
    assert {(r.doc_id, r.start, r.ids_crc32) for r in digest.collect()} == {(r.doc_id, r.start, zlib.crc32(r.ids)) for r in rows}


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, start long")
    manifest = write_token_files(docs, str(tmp_path / "files"))
    rows = sorted(read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _, _ in DOCS), key=lambda i: -1 if i is None else i)
    assert sorted(bytes(r.ids) for r in rows) == sorted(ids_of(tokenizer, t, 2) for _, t, _ in DOCS)
    assert [r.start for r in rows] == [sum(len(x.ids) // 4 for x in rows[:k]) for k in range(len(rows))]
    assert read_token_files(write_token_files(docs.limit(0), str(tmp_path / "none"))).count() == 0


def test_reading_few_documents_and_damage(tmp_path):
    from lakeload.llm.tokenfiles import TokenFileWriter

    path = tmp_path / "x.tokens.zst"
    ids = {i: np.arange(i, i + 50 * (i % 3), dtype="<u4") for i in range(40)}
    with open(path, "wb") as f:
        writer = TokenFileWriter(f, frame_bytes=1000)
        for i, x in ids.items():
            writer.add(i, x.tobytes())
        writer.finish()
    assert {i: x.tolist() for i, x in read_documents(str(path), [7, 38, 99]).items()} == {i: ids[i].tolist() for i in (7, 38)}
    with open(path, "rb") as f:  # ordinary tools see the frames' data one after another
        whole = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert whole.startswith(b"".join(x.tobytes() for x in ids.values()))
    data = bytearray(path.read_bytes())
    data[40] ^= 1  # deliberately corrupted for the test
    path.write_bytes(data)
    with open(path, "rb") as f, pytest.raises(DamagedFile):
        file = TokenFile(f)
        [file.document(p) for p in range(40)]


def test_described_documents(spark, data_root, tokenizer):
    tables = str(data_root / "sf0.001")
    start, expected = 0, []
    for r in sorted(spark.read.parquet(f"{tables}/documents.parquet").collect(), key=lambda r: r.doc_id):
        ids = ids_of(tokenizer, r.text, 2)
        expected.append((r.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_file_documents(spark, tables).collect())) == expected
