"""Links and groups against all pairs."""

import numpy as np

from lakeload.llm import embeddings
from lakeload.llm.embeddings import embedding_near_duplicates, near_duplicate_vectors


def all_pairs(rows, threshold=0.98):
    """{id: (links, smallest id reachable)} for rows of id, vector, label with distinct ids."""
    ids = [r[0] for r in rows]
    links, group = dict.fromkeys(ids, 0), {i: i for i in ids}
    usable = [(i, np.array(v, float), lab) for i, v, lab in rows if v is not None and lab is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    edges = []
    for lab in {x[2] for x in usable}:
        own = [x for x in usable if x[2] == lab]
        scaled = [v / np.abs(v).max() for _, v, _ in own]
        unit = np.array([v / np.linalg.norm(v) for v in scaled])
        for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= threshold, 1))):
            edges.append((own[a][0], own[b][0]))
    for a, b in edges:
        links[a] += 1
        links[b] += 1
    for _ in ids:
        before = dict(group)
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return {i: (links[i], group[i]) for i in ids}


def test_given_embeddings(spark, data_root):
    tables = str(data_root / "sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    expected = all_pairs(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in embedding_near_duplicates(spark, tables).collect()} == expected


def test_dense_groups_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 37)
    monkeypatch.setattr(embeddings, "_STRIP", 10)
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(5, 20))
    rows = [(i, (centers[i % 5] + rng.normal(size=20) * 0.13).tolist(), i % 2) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1], rows[i % 3][2]) for i in range(50)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == all_pairs(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 0.0], [2.0, 0.0], [1e200, 1e190], [-1.0, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' AS point")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(docs).collect()} == all_pairs(rows)
    assert near_duplicate_vectors(docs.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, [1.0], 1), (5, [1.0], 1), (5, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert sorted(str(tuple(r)) for r in near_duplicate_vectors(nameless).collect()) == ["(5, 1, 5)", "(5, 1, 5)", "(None, 0, None)"]


def test_rows_of_one_id_join_their_groups(spark):
    rows = [(3, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (5, [0.0, 1.0], 1), (7, [0.0, 1.0], 1), (9, [1.0, 1.0], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(3, 1, 3), (5, 1, 3), (5, 1, 3), (7, 1, 3), (9, 0, 9)]
