"""Statistics against a plain count, verdicts against labelled documents."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lakeload.llm import quality
from lakeload.llm.quality import FEATURES, document_quality, judge_quality, robust_estimates, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_of_documents(spark, data_root):
    tables = str(data_root / "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in document_quality(spark, tables).collect():
        expected = plain_statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_odd_rows(spark):
    texts = [None, "", " \n\t\n", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x\nx\n x\n\nx", "é# |\x0b<b>\x85c", "a b c d " * 3000, "a b c\x0ba b c"]
    docs = spark.createDataFrame([(i // 2 or None, t, None, "s", "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_words string")
    found = text_statistics(docs).collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == [plain_statistics(t) for t in texts]
    assert judge_quality(docs).count() == len(texts)
    assert judge_quality(docs.limit(0)).count() == 0


def test_labelled_documents(spark, data_root):
    tables = str(data_root / "sf0.1")
    judged = document_quality(spark, tables).where("NOT base_failed").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    share = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.995 and share[0] < 0.05


def test_small_sources_are_held_against_their_own_language(spark):
    rng = random.Random(5)
    text = lambda size: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(size - 2, size + 2))) for _ in range(80))  # made-up words
    rows = [("en", f"s{i % 30}", text(5)) for i in range(300)] + [("ja", f"s{i % 30}", text(20)) for i in range(150)]
    rows += [("th", "s1", text(25)) for _ in range(20)] + [(None, f"s{i}", text(25)) for i in range(20)] + [("en", "odd", text(20))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert [i for i, r in found.items() if not r.kept] == [len(rows) - 1]
    assert all(r.distance is not None for r in found.values())


def test_repeated_words_alone_can_reject(spark):
    texts = [" ".join(f"w{i:03}{k:03}" for k in range(100)) for i in range(150)]  # made-up words
    texts.append(" ".join([f"x{k:06}" for k in range(52)] + [f"y{k:06}" for k in range(24)] * 2))
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert [(r.doc_id, r.base_failed) for r in judge_quality(docs).where("NOT kept").collect()] == [(150, False)]


def concentrated(x, least):
    """The core's mean and covariance, by the same steps in numpy."""
    def root(cov):
        r = np.zeros((4, 4))
        for i in range(4):
            for j in range(i):
                r[i, j] = (cov[i, j] - r[i, :j] @ r[j, :j]) / r[j, j]
            r[i, i] = max(np.sqrt(max(cov[i, i] - r[i, :i] @ r[i, :i], 0)), least[i])
        return r

    low, mean, high = (np.quantile(x, q, axis=0, method="inverted_cdf") for q in (0.25, 0.5, 0.75))
    cov = np.diag(((high - low) / 1.349) ** 2)
    for _ in range(quality.STEPS):
        distance = (np.linalg.solve(root(cov), (x - mean).T) ** 2).sum(0)
        core = x[distance <= np.quantile(distance, quality.CORE, method="inverted_cdf")]
        mean, cov = core.mean(0), np.cov(core.T, bias=True) * quality.CORRECTION
    return mean, cov


def test_estimates_equal_those_of_numpy(spark):
    rng = np.random.default_rng(4)
    mix = np.array([[1, 0, 0, 0], [0.5, 1, 0, 0], [0, 0.3, 0.2, 0], [0.1, 0, 0.4, 0.7]])
    x = {"a": rng.normal(size=(400, 4)) @ mix.T, "b": np.vstack([rng.normal(size=(90, 4)) / 9 + 3, rng.normal(size=(20, 4)) + 40]), "c": np.ones((5, 4))}
    rows = [(name, *map(float, r), 200, 10) for name, group in x.items() for r in group]
    found = robust_estimates(spark.createDataFrame(rows, f"peers string, {', '.join(f'{f} double' for f in FEATURES)}, typical_words long, typical_lines long")).collect()
    least = [np.log1p(1 / 200)] * 2 + [1 / 10, 9 / 200]
    assert len(found) == len(x)
    for r in found:
        mean, cov = concentrated(x[r.peers], least)
        assert np.allclose([r[f"mean_{f}"] for f in FEATURES], mean) and r.documents == len(x[r.peers])
        assert np.allclose([r[f"cov_{i}_{j}"] for i, j in quality._PAIRS], [cov[i, j] for i, j in quality._PAIRS])


def test_the_spread_of_a_source_decides(spark):
    """One and the same text stays where word lengths vary and goes where they do not."""
    rng = random.Random(6)
    text = lambda size: " ".join("".join(rng.choices("abcdefghijklmnop", k=size + rng.randint(-1, 1))) for _ in range(80))  # made-up words
    rows = [("xx", "even", text(8)) for _ in range(600)] + [("yy", "mixed", text(rng.randint(5, 14))) for _ in range(600)]
    probe = text(12)
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows, ("xx", "even", probe), ("yy", "mixed", probe)])], "doc_id long, lang string, source string, text string")
    assert [r.doc_id for r in judge_quality(docs).where("NOT kept").collect()] == [len(rows)]
