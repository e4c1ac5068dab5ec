"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in at most two bits.

The fingerprint is cut into two halves. Of two fingerprints within two bits, one half differs in
at most one bit, so the halves agree once that bit is left out. The index therefore holds every
half with each of its bits left out in turn; fingerprints that meet there are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeload.llm.graph import connected_components
from lakeload.llm.stored import stored, table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints in one index entry that are still compared with each other; larger entries are
#: resolved by shared one-bit neighbours instead, which finds the same links without pairs.
COMPARED_TOGETHER = 32
_BLOCK = 1 << 18


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. Shorter texts count as
    one shingle; a text without words, or none at all, has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    digest = partial(xxh64_intdigest, seed=42)
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        block = tokens[at:at + _BLOCK + words - 1]
        runs = zip(*(block[i:] for i in range(words))) if len(tokens) >= words else [tokens]
        hashes = np.fromiter(map(digest, map(b" ".join, runs)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col, fingerprint`` for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long").withColumnRenamed("id", id_col)


def _index(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and left-out bit: the entry (``bit``, ``rest``) it belongs to."""
    halves = [(0xFFFFFFFF << shift, 1 << (shift + bit)) for shift in (0, 32) for bit in range(32)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    entries = F.array(*(F.struct(F.lit(signed(half)).alias("half"), F.lit(signed(half & ~left_out)).alias("kept"))
                        for half, left_out in halves))
    return (prints.select("fingerprint", F.posexplode(entries).alias("bit", "mask"))
            .select("fingerprint", "bit", F.col("mask.half").alias("half"),
                    F.col("fingerprint").bitwiseAND(F.col("mask.kept")).alias("rest")))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within two bits of each other.

    Index entries with few fingerprints are joined with themselves and verified. The members of
    larger ones are grouped by the fingerprints one bit away from them: two members share such a
    neighbour exactly if they lie within two bits, and a neighbour has at most 65 members.
    """
    entries = _index(prints).repartition("bit", "rest")
    shared = entries.groupBy("bit", "rest").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(entries.join(shared, ["bit", "rest"]), "simhash-index")

    few = members.where(F.col("members") <= COMPARED_TOGETHER)
    left, right = few.withColumnRenamed("fingerprint", "a"), few.select("bit", "rest", F.col("fingerprint").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    once = (differing.bitwiseAND(F.col("half")) != 0) | (F.col("bit") % 32 == 0)
    verified = left.join(right, ["bit", "rest"]).where(
        (F.col("a") < F.col("b")) & once & (F.bit_count(differing) <= MAX_DISTANCE)).select("a", "b")

    crowded = members.where(F.col("members") > COMPARED_TOGETHER).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) - ((1 << 64) if i == 63 else 0)) for i in range(64)))
    near = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour"))
    groups = near.groupBy("neighbour").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
    stars = groups.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a < b")
    return verified.union(stars).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over documents whose fingerprints
    differ in at most two bits, the document's own included. Null and empty texts have
    fingerprint 0 and are linked like any other. A row with a null id gets the component of its
    fingerprint, but never names one. Rows with equal ids or texts each keep their row; other
    columns of ``docs`` are not read.
    """
    rows = stored(fingerprints(docs, id_col, text_col, words), "simhash-fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "simhash-distinct")
    parts = connected_components(fingerprint_links(prints), "a", "b")
    root = F.coalesce("component", "fingerprint")
    rooted = prints.join(parts, F.col("node") == F.col("fingerprint"), "left").select("fingerprint", "first_id", root.alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(named, "root").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the group of near copies it is in."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
