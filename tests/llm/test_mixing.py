"""Source mixes: targets by hand, words near them, and rates against a direct minimum."""

import re
from collections import defaultdict

import numpy as np
import pytest

from lakeload.llm import mixing
from lakeload.llm.mixing import _tilts, mix, mix_sources, mixed_documents, source_targets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def targets_by_hand(sizes, total, weights=(5, 2, 1), most=2):
    """Share by weight, stop at the limit, share the excess again."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: weights[k % len(weights)] for k, n in enumerate(names)}
    full = set()
    while True:
        rest = [n for n in names if n not in full]
        level = (total - sum(most * sizes[n] for n in full)) / max(1, sum(weight[n] for n in rest))
        above = {n for n in rest if weight[n] * level > most * sizes[n]}
        if not above:
            return {n: float(most * sizes[n]) if n in full else weight[n] * level for n in names}
        full |= above


def check(rows, found, share):
    """``rows`` are (id, text, source); ``found`` the operator's rows. A source may miss its target by
    this share of its longest document."""
    sizes, by_id = defaultdict(int), defaultdict(list)
    for i, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
        by_id[i].append((len(WORD.findall(text or "")), source))
    targets = targets_by_hand(sizes, 1.5 * sum(sizes.values()))
    assert len(found) == len(rows)
    taken, longest = defaultdict(int), defaultdict(int)
    for r in found:
        source = None if r.source == "~" else r.source[1:]
        assert (r["size"], source) in by_id[r.id] and r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert 0 <= r.copies <= 2
        taken[source] += r.copies * r["size"]
        longest[source] = max(longest[source], r["size"])
    for source, words in taken.items():
        assert abs(words - targets[source]) <= share * longest[source] + 1


def test_documents_come_near_their_targets(spark, data_root):
    tables = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = mix_sources(docs).collect()
    check([(r.doc_id, r.text, r.source) for r in docs.collect()], found, 0.1)
    again = mixed_documents(spark, tables).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.id, r.copies * r["size"]) for r in found}


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 3)
    rows = [(k, "one two three", "a") for k in range(40)] + [(100 + k, "w " * (k + 1), "é") for k in range(30)]
    rows += [(1, "one two three", "a"), (None, "no id", "b"), (200, None, "b"), (201, "", "c"), (202, " \t\n", None), (203, "long " * 30_000, None), (204, "x", None), (205, "x", "~")]
    docs = spark.createDataFrame([(*r, 5, 1.0) for r in rows], "doc_id long, text string, source string, size int, target double")
    check(rows, mix_sources(docs).collect(), 0.5)
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("total, expected", [(0.0, [0, 0, 0]), (80.0, [50, 20, 10]), (800.0, [200, 20, 580]), (1e9, [200, 20, 2000])])
def test_targets(spark, total, expected):
    sources = spark.createDataFrame([("a", 5, 100), ("b", 2, 10), ("c", 1, 1000)], "source string, weight long, source_size long")
    assert [r.target for r in source_targets(sources, total).orderBy("source").collect()] == pytest.approx(expected)


def test_rates_are_nearest_to_one_copy_each(spark):
    """No other rates with the same words have less divergence from one copy of every document."""
    sizes = np.array([3, 10, 40, 200, 900])
    table = spark.createDataFrame([("s", int(x), 1) for x in sizes], "source string, size long, documents long")
    for target in (90.0, 700.0, 1900.0):
        tilt = _tilts(table, spark.createDataFrame([("s", int(sizes.sum()), target)], "source string, source_size long, target double"), 2).first().tilt
        rates = np.minimum(2, np.exp(tilt * sizes))
        assert rates @ sizes == pytest.approx(target, rel=1e-5)

        def divergence(r):
            return (r * np.log(r) - r).sum()

        rng = np.random.default_rng(1)
        for _ in range(300):
            move = rng.normal(size=5)
            move -= sizes * (move @ sizes) / (sizes @ sizes)  # keeps the number of words
            other = rates + 1e-3 * rates.min() * move
            if (other <= 2).all():
                assert divergence(other) >= divergence(rates) - 1e-9


def test_hidden_order_of_rows_changes_nothing(spark):
    docs = spark.createDataFrame([(k, "s" + str(k % 3), k % 7 + 1) for k in range(500)], "id long, source string, size long")
    targets = docs.groupBy("source").agg({"size": "sum"}).withColumnRenamed("sum(size)", "source_size").selectExpr("source", "source_size", "0.7D * source_size target")
    first, second = ({(r.id, r.copies) for r in mix(d, targets).collect()} for d in (docs, docs.repartition(5).orderBy("size")))
    assert first == second
