"""Fingerprints and groups against a direct reading of their definition."""

import random

from xxhash import xxh64_intdigest

from lakeload.llm.simhash import document_near_duplicates, fingerprint, fingerprint_links, near_duplicates


def direct_fingerprint(text):
    words = (text or "").encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))).split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(prints):
    """Smallest id reachable over fingerprints within two bits, for {id: fingerprint}."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def test_fingerprint_follows_the_definition():
    rng = random.Random(1)
    texts = [None, "", " \t\r\n", "one", "One TWO", "É é É é", "a b c a b c a b c",
             *(" ".join(rng.choices(["ab", "C", "d e", "ß"], k=rng.randint(1, 40))) for _ in range(40))]
    for text in texts:
        assert fingerprint(text.encode() if text is not None else None) % (1 << 64) == direct_fingerprint(text)


def test_long_text_is_hashed_in_blocks(monkeypatch):
    text = " ".join(str(i * i % 997) for i in range(1000))
    monkeypatch.setattr("lakeload.llm.simhash._BLOCK", 7)
    assert fingerprint(text.encode()) % (1 << 64) == direct_fingerprint(text)


def test_odd_rows_and_clashing_columns(spark):
    # made-up rows: nulls, repeats, an id that occurs twice and a column named like an output
    rows = [(1, None, "x"), (2, "", "x"), (3, "a b c d", "y"), (4, "A B C D", None), (4, "other words here now", "z"), (None, "a b c d", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = sorted(((r.doc_id or 0), r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(0, 3), (1, 1), (2, 1), (3, 3), (4, 3), (4, 4)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_crowded_entries_lose_no_link(spark):
    rng = random.Random(5)
    center = rng.getrandbits(64)
    near = {center ^ (1 << a) ^ (1 << b) ^ (1 << c if rng.random() < .5 else 0) for a in range(0, 32) for b in rng.sample(range(32, 64), 5) for c in [rng.randrange(64)]}
    near |= {rng.getrandbits(64) for _ in range(100)}
    prints = {i: p for i, p in enumerate(sorted(near))}
    signed = {p - (1 << 64) if p >> 63 else p: i for i, p in prints.items()}
    links = [(signed[r.a], signed[r.b]) for r in fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links)
    group = {i: i for i in prints}
    for _ in prints:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    assert group == direct_groups(prints)


def test_documents(spark, data_root):
    tables = str(data_root / "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    prints = {i: direct_fingerprint(t) for i, t in texts.items()}
    groups = direct_groups(prints)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in document_near_duplicates(spark, tables).collect()}
    assert found == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert len(set(groups.values())) < len(groups)
