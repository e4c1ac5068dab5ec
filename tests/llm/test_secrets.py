"""Known forms against a literal reading of their patterns, unknown ones on held-out strings.

All credentials here are made up for the tests.
"""

import hashlib
import random
import re
import string

from lakeload.llm.secrets import document_secrets, find_secrets, looks_random, train_string_models

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def literal_spans(text):
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    for k, (kind, pattern, least) in enumerate([("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)], 1):
        found += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [x[2] for x in sorted(found)]


def test_known_forms(spark, data_root):
    tables = str(data_root / "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for r in document_secrets(spark, tables).collect():
        spans = literal_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex"))
        assert set(spans) <= set(r.spans.split(","))


def test_random_strings_are_told_from_identifiers(spark, data_root):
    ratios = train_string_models(spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")))
    rng = random.Random(3)
    secrets = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(300)]
    words = re.findall(r"[a-z]+", " ".join(r.text for r in spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet")).where("lang = 'en'").limit(300).collect()))
    ordinary = ["_".join(rng.choices(words, k=5)) for _ in range(300)]
    assert sum(looks_random(s, ratios) for s in secrets) >= 290
    assert sum(looks_random(s, ratios) for s in ordinary if len(s) >= 20) <= 6


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "API_KEY: 'abcdef'"), (2, "é token=12345 Secret = abc-def passwd:short"), (3, "AKIA" * 5 + " " + "0f" * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS spans")
    found = find_secrets(docs, train_string_models(docs.limit(0))).collect()
    assert [(r.doc_id, [f"{s.kind}:{s.start}:{s.end}" for s in r.spans]) for r in found] == [(i, literal_spans(t or "")) for i, t in rows]
    assert find_secrets(docs.limit(0), train_string_models(docs)).count() == 0


def test_long_lists_take_time_in_proportion():
    import time

    import numpy as np
    from lakeload.llm.secrets import known_secrets, secret_spans

    ratios = np.ones((200, 200))
    rng = random.Random(8)
    part = lambda: rng.choice([f"{rng.getrandbits(160):040x}", "token=" + "Ab9_" * 8, "x" * 30, "AKIA" + "Z9" * 12, "password: " + "f0" * 20]) + rng.choice([" ", "", "="])
    text = "".join(part() for _ in range(300))
    known = known_secrets(text)
    runs = [("random", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9+/_=-]{20,}", text) if not any(s < m.end() and m.start() < e for _, s, e in known)]
    assert [s for s in secret_spans(text, ratios) if s[0] == "random"] == runs and runs
    begin = time.perf_counter()
    assert len(secret_spans("\n".join(f"{rng.getrandbits(256):064x}" for _ in range(100_000)), ratios)) == 100_000
    assert time.perf_counter() - begin < 30
