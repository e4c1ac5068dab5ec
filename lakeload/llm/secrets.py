"""Find credentials in texts: known forms by pattern, unknown ones by how random they look.

Two character Markov models, one of random strings and one of ordinary identifiers, score every
long unbroken run of characters. A run is reported when the random model explains it better by a
margin (log-likelihood ratio).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.stored import table

#: Kinds of span in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?=[pstaPSTA])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = {c: i + 1 for i, c in enumerate(_ALPHABET)}  # 0 stands before the first character
#: Natural-log units by which the random model must win.
MARGIN = 10.0
#: Documents, about, whose strings train the two models.
TRAINING_DOCUMENTS = 20_000


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Assigned values of 6 or more characters, access keys and long hexadecimal strings."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


def labelled_strings(text: str) -> Iterator[tuple[str, bool]]:
    """Strings of a text with a label: true for those inside known secrets, false for other
    identifiers. Access keys come without their constant prefix."""
    spans = sorted((s, e) for _, s, e in known_secrets(text))
    at = 0
    for start, end in [*spans, (len(text), len(text))]:
        yield from ((m[0], False) for m in _IDENTIFIER.finditer(text, at, max(at, start)))
        secret = re.split(r"[:=\s\"']+", text[start:end])[-1].removeprefix("AKIA")
        if len(secret) >= 16 and start >= at:
            yield secret, True
        at = max(at, end)


def train_string_models(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each pair of neighbouring characters, random against ordinary.

    Pairs are counted where the documents lie; only the two count tables, of a fixed size, reach
    the driver. Every pair counts once more than seen, so that without any labelled secret random
    strings are taken to be uniform.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for string, secret in labelled_strings(text.as_py() or ""):
                    pairs.update((secret, a, b) for a, b in pairwise("\0" + string))
        rows = [(s, _CODE.get(a, 0), _CODE[b], n) for (s, a, b), n in pairs.items() if b in _CODE]
        columns = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.bool_(), pa.int32(), pa.int32(), pa.int64()))], ["secret", "a", "b", "n"])

    counts = np.ones((2, len(_ALPHABET) + 1, len(_ALPHABET) + 1))
    found = docs.select(text_col).mapInArrow(run, "secret boolean, a int, b int, n long")
    for row in found.groupBy("secret", "a", "b").agg(F.sum("n").alias("n")).collect():
        counts[int(row.secret), row.a, row.b] += row.n
    ordinary, secret = np.log(counts / counts.sum(axis=2, keepdims=True))
    return secret - ordinary


def looks_random(string: str, ratios: np.ndarray, margin: float = MARGIN) -> bool:
    codes = np.fromiter((_CODE[c] for c in string), np.intp, len(string))
    return float(ratios[np.concatenate([[0], codes[:-1]]), codes].sum()) >= margin


def secret_spans(text: str | None, ratios: np.ndarray) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of known secrets and of random-looking runs elsewhere, in order."""
    if not text:
        return []
    found = sorted(known_secrets(text), key=lambda x: x[1])
    known, random, place = iter([*found, ("", len(text), len(text))]), [], 0
    _, start, end = next(known)
    for run in _RUN.finditer(text):
        while start < run.end():  # both lists are walked once, in order
            place = max(place, end)
            _, start, end = next(known)
        if place <= run.start() and looks_random(run[0], ratios):
            random.append(("random", run.start(), run.end()))
    return sorted(found + random, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for every row: an array of ``kind, start, end`` in code points, end exclusive.

    Spans are sorted by start, then kind. Random-looking runs are added only where no known secret
    lies. A null or empty text has no spans; rows with equal or null ids keep their own row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    spans = lambda text: [dict(zip(("kind", "start", "end"), x)) for x in secret_spans(text, shared.value)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([spans(t.as_py()) for t in batch.column(1)], kind)], ["id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, spans array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", id_col)


def mask_secrets(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; all else stays as it is."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in secret_spans(text, shared.value):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def column(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return docs.withColumn(text_col, column(text_col))


def training_documents(docs: DataFrame, id_col: str = "doc_id", about: int = TRAINING_DOCUMENTS) -> DataFrame:
    """A repeatable sample of about ``about`` documents, all of them if there are fewer."""
    share = min(1.0, about / max(1, docs.count()))
    return docs.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 50)) < round(share * (1 << 50)))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of known secrets by kind and the places of all that were found."""
    docs = table(spark, tables_dir, "documents")
    found = find_secrets(docs, train_string_models(training_documents(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
