"""Phrases against plain counting in Python."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakeload.llm import phrases
from lakeload.llm.phrases import Summary, count_phrases, document_phrases, rank_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counts_by_hand(rows, max_words, min_count):
    found = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, max_words + 1):
                found.update((lang or "und", size, " ".join(words[k:k + size])) for k in range(len(words) - size + 1))
    return {k: n for k, n in found.items() if k[1] == 1 or n >= min_count}


def ranked_by_hand(counts, most, contained):
    by_lang = defaultdict(dict)
    for (lang, _, phrase), n in counts.items():
        by_lang[lang][phrase] = n
    rows = []
    for lang, f in by_lang.items():
        total = sum(n for phrase, n in f.items() if " " not in phrase)
        kept = []
        for phrase, a in f.items():
            words = phrase.split(" ")
            if len(words) < 2 or any(100 * n >= contained * a and f" {phrase} " in f" {longer} " for longer, n in f.items() if len(longer) > len(phrase)):
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (left * right), k, left, right) for k in range(1, len(words))
                for left, right in [(f[" ".join(words[:k])], f[" ".join(words[k:])])])
            kept.append((-score, -a, phrase.encode(), phrase, left, right))
        rows += [(lang, k, phrase, -a, left, right, total, -score) for k, (score, a, _, phrase, left, right) in enumerate(sorted(kept)[:most], 1)]
    return sorted(rows)


ROWS = [("en", "New York is big. NEW york, new\tYork!"), ("en", None), ("en", ""), (None, "new york new york"), ("und", "new york"),
        ("ja", "日本語 テキスト 日本語 テキスト\n日本語 テキスト"), ("en", "a a a a a a"), ("en", "the cat sat on the mat " * 30),
        ("en", "x" * 5000 + " É é\x0bÉ é"), ("en", " .,; \t"), ("en", "to be or not to be" * 3)] * 2


@pytest.mark.parametrize("parts", [1, 7])
def test_odd_texts(spark, monkeypatch, parts):
    size = sum(len((t or "").encode()) for _, t in ROWS)
    monkeypatch.setattr(phrases, "PART_BYTES", size // parts + 1 if parts == 1 else size // (parts - 1))
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "lang string, text string, phrase string, times int")
    counts = count_phrases(docs, max_words=4, min_count=3)
    expected = counts_by_hand(ROWS, 4, 3)
    assert {(r.lang, r["size"], r.phrase): r.times for r in counts.collect()} == expected
    assert sorted(map(tuple, rank_phrases(counts, 5, 60).collect())) == ranked_by_hand(expected, 5, 60)
    assert rank_phrases(count_phrases(docs.limit(0))).count() == 0


def test_documents(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    expected = ranked_by_hand(counts_by_hand(rows, 3, 10), 2000, 50)
    assert expected and sorted(map(tuple, document_phrases(spark, tables).collect())) == expected


def test_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", 1, "a", 30_000_000_000_001), ("en", 1, "b", 20_000_000_000_003), ("en", 2, "a b", 19_999_999_999_999)],
                                   "lang string, size int, phrase string, times long")
    row = rank_phrases(counts).first()
    assert row.score == 1_000_000 * 19_999_999_999_999 ** 2 // (30_000_000_000_001 * 20_000_000_000_003)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(5)
    keys = np.concatenate([np.repeat(np.arange(50, dtype=np.uint32), 10), rng.integers(100, 1 << 32, 20_000, dtype=np.uint32)])
    rng.shuffle(keys)
    summary = Summary(len(keys) // 10 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.limit
    frequent = summary.frequent(10)
    assert set(range(50)) <= set(frequent.tolist()) and summary.lost > 0 and len(frequent) < len(keys) / 10


def test_summing_up_takes_little_memory():
    rng = np.random.default_rng(8)
    hashes = lambda n: rng.integers(0, 1 << 64, n, dtype=np.uint64)
    found = [hashes(phrases.WAITING // 4) for _ in range(4)]
    tracemalloc.start()
    try:
        phrases._summed(found, 20, 10)
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
        # a part's n-grams: one of each size for every three bytes of text
        part = pa.Table.from_batches([phrases._summed([hashes(phrases.PART_BYTES // 15)], 1, 10) for _ in range(10)])
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        phrases._merged(part, phrases.PART_BITS, 10)
        assert tracemalloc.get_traced_memory()[1] - before < 64 << 20
    finally:
        tracemalloc.stop()
