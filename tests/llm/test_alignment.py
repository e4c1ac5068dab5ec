"""Token alignment against a plain walk over byte offsets."""

from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from lakeload.llm import alignment
from lakeload.llm.alignment import align_tokens, default_pieces, document_alignments, score_alignments
from lakeload.llm.tokens import byte_letters, default_tokenizer

ODD = [None, "", " ", "a", "  a  b", "naïve café, don't", "日本語 テキスト 😀", "<|endoftext|> <s> </s>", "line\nbreak\t\ttab", "a▁b",
       "x" * 3000, "=" * 700 + "aaa" * 300, "the cat sat on the mat", "the cat sat on the mat", "\x00 zero", "word " * 2000]


def brute_force(rows):
    """Expected digest per row, by visiting every byte offset."""
    a_side, b_side = Tokenizer.from_file(default_tokenizer()), sentencepiece.SentencePieceProcessor(model_file=default_pieces())
    a_side.encode_special_tokens = True
    names = {i: name for name, i in a_side.get_vocab().items()}
    byte = {letter: b for b, letter in byte_letters().items()}
    links = []
    shapes = []
    for _, text in rows:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(byte[c] for c in names[i])) for i in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode())
             for i in b_side.encode(text or "") for p in [b_side.id_to_piece(i)]]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        ends = [set(), set()]
        for side, tokens in enumerate((a, b)):
            at = 0
            for _, x in tokens:
                at += len(x)
                ends[side].add(at)
        common, groups = sorted(ends[0] & ends[1]), defaultdict(lambda: ([], []))
        for side, tokens in enumerate((a, b)):
            at = 0
            for i, x in tokens:
                at += len(x)
                groups[bisect_left(common, at)][side].append(i)
        own = Counter((x, y) for p, q in groups.values() for x in p for y in q)
        written = ";".join(",".join(map(str, groups[k][0])) + "|" + ",".join(map(str, groups[k][1])) for k in sorted(groups))
        links.append(own)
        shapes.append((len(a), len(b), len(groups), sum(own.values()), sha256(written.encode()).hexdigest() if a else ""))
    documents = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    return [(i, *shape[:4], sum(n for p, n in own.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in own.items()), shape[4])
            for (i, _), shape, own in zip(rows, shapes, links)]


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is None, *map(str, r)))


def test_odd_texts(spark):
    rows = [*enumerate(ODD), (3, "repeated id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, pair long, block string")
    found = score_alignments(align_tokens(docs)).collect()
    assert ordered(map(tuple, found)) == ordered(brute_force(rows))
    assert score_alignments(align_tokens(docs.limit(0))).count() == 0


def test_documents(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    assert ordered(map(tuple, document_alignments(spark, tables).collect())) == ordered(brute_force(rows))


def test_texts_fall_into_blocks():
    texts = ["a" * (alignment.BLOCK_CHARS // 2 + 1)] * 3 + [None, "", "b"]
    assert [(p.start, p.stop) for p in alignment._blocks(texts)] == [(0, 2), (2, 6)]
