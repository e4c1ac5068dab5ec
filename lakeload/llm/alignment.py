"""Align the tokens of two vocabularies over the same texts.

Both vocabularies cut a text into byte ranges. Sorted by start, the ranges of both fall into groups:
a new group begins where a token starts at or after the furthest end so far, which is where both
vocabularies have a border. Tokens of a group are linked, and how many documents hold a link tells
which tokens of the two vocabularies stand for each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeload.llm.stored import stored, table
from lakeload.llm.tokens import byte_letters, default_tokenizer, word_encoder

#: Texts are aligned in blocks of about this size, and a block asks once for the count of each link.
BLOCK_CHARS = 1 << 19
_ALIGNED = ("block long, id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "pairs array<long>, times array<long>")
_COUNTS = ["id", "n_a", "n_b", "n_groups", "n_links"]
_SCORED = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def default_pieces() -> str:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Vocabulary:
    """The bytes of every id."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens])
        self.size = len(tokens)


class _Aligner:
    """Both vocabularies of this process."""

    def __init__(self, vocabulary: str, model: bytes):
        self.encoder = word_encoder(vocabulary, plain=True)
        names = Tokenizer.from_str(vocabulary).get_vocab()
        byte = {letter: b for b, letter in byte_letters().items()}
        known = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            known[i] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
        self.a = _Vocabulary(known)
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.b = _Vocabulary([
            bytes([int(self.pieces.id_to_piece(i)[1:-1], 16)]) if self.pieces.is_byte(i)
            else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(self.pieces.get_piece_size())])
        # what stands before an id: a new group, another id of the group, its first id of the second kind
        self.size = max(self.a.size, self.b.size)
        self.written = pa.array([mark + str(i) for mark in ";,|" for i in range(self.size)], pa.large_string())

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[np.ndarray], list[np.ndarray]]:
        """Per text: its four counts, its groups' checksum, its distinct links and how often each occurs."""
        texts = [t or "" for t in texts]
        whole = [b" " + t.encode() for t in texts]
        ids_a = [np.frombuffer(self.encoder.encode(" " + t), "<u4") if t else np.zeros(0, "<u4") for t in texts]
        ids_b = [np.array(x, "<u4") for x in self.pieces.encode(texts, num_threads=1)]
        for k, text in enumerate(whole):
            if not (texts[k] and self._spells(self.a, ids_a[k], text) and self._spells(self.b, ids_b[k], text)):
                ids_a[k] = ids_b[k] = np.zeros(0, "<u4")
        counts = np.zeros((len(texts), 4), np.int64)
        counts[:, 0], counts[:, 1] = [len(x) for x in ids_a], [len(x) for x in ids_b]
        if not counts.any():
            return counts, [""] * len(texts), [np.zeros(0, np.int64)] * len(texts), [np.zeros(0, np.int64)] * len(texts)

        # the ranges of all tokens, texts laid end to end
        a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
        ends = np.concatenate([np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])])
        starts = ends - np.concatenate([self.a.lengths[a], self.b.lengths[b]])
        ids, second = np.concatenate([a, b]), np.repeat([False, True], [len(a), len(b)])
        text = np.concatenate([np.repeat(np.arange(len(texts)), counts[:, k]) for k in (0, 1)])
        order = np.lexsort((second, starts))
        furthest = np.maximum.accumulate(ends[order])
        opens = np.concatenate([[True], starts[order][1:] >= furthest[:-1]])
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens) - 1

        order = np.lexsort((starts, second, group))
        ids, second, group, text = ids[order], second[order], group[order], text[order]
        first = np.concatenate([[True], group[1:] != group[:-1]])
        text_of_group = text[first]
        counts[:, 2] = np.bincount(text_of_group, minlength=len(texts))
        sizes = np.bincount(group[~second]), np.bincount(group[second])
        np.add.at(counts[:, 3], text_of_group, sizes[0] * sizes[1])

        turns = second & ~np.concatenate([[False], second[:-1]])
        marks = np.where(first, 0, np.where(turns, 2, 1))
        return (counts, self._checksums(marks * self.size + ids, counts[:, 0] + counts[:, 1]),
                *self._links(ids, second, group, text_of_group, len(texts)))

    @staticmethod
    def _spells(vocabulary: _Vocabulary, ids: np.ndarray, text: bytes) -> bool:
        return int(vocabulary.lengths[ids].sum()) == len(text) and vocabulary.bytes.take(pa.array(ids)).buffers()[2].to_pybytes()[:len(text)] == text

    def _checksums(self, written: np.ndarray, tokens: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups in writing; the mark before the first group is left out."""
        lines = self.written.take(pa.array(written))
        offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1, 8 * lines.offset)
        data, borders = memoryview(lines.buffers()[2]), offsets[np.concatenate([[0], np.cumsum(tokens)])]
        return [sha256(data[x + 1:y]).hexdigest() if y > x else "" for x, y in zip(borders[:-1].tolist(), borders[1:].tolist())]

    def _links(self, ids: np.ndarray, second: np.ndarray, group: np.ndarray, text_of_group: np.ndarray, texts: int) -> tuple[list, list]:
        """Distinct pairs of linked ids per text, with their number. Repeats of an id inside a group
        are folded first, so that a long group without common borders costs no more than its ids."""
        size = self.size
        (a, times_a), (b, times_b) = (np.unique(group[part] * size + ids[part], return_counts=True) for part in (~second, second))
        groups = len(text_of_group)
        per_a, per_b = np.bincount(a // size, minlength=groups), np.bincount(b // size, minlength=groups)
        begin_b = np.cumsum(per_b) - per_b
        partners = per_b[a // size]  # each id of the first kind meets all of the second kind in its group
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + begin_b[a[left] // size]
        pair = (a[left] % size << 32) + b[right] % size
        owner = text_of_group[a[left] // size]
        order = np.lexsort((pair, owner))
        pair, owner, times = pair[order], owner[order], (times_a[left] * times_b[right])[order]
        new = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])]))
        cuts = np.searchsorted(owner[new], np.arange(1, texts))
        return np.split(pair[new], cuts), np.split(np.add.reduceat(times, new), cuts)


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> _Aligner:
    return _Aligner(vocabulary, model)


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    """Runs of texts of about ``BLOCK_CHARS`` characters."""
    begin = size = 0
    for k, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= BLOCK_CHARS or k == len(texts):
            yield slice(begin, k)
            begin, size = k, 0


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                 pieces: str | None = None) -> DataFrame:
    """Group the tokens of every text under both vocabularies; one row per row of ``docs``.

    Returns ``block, id, n_a, n_b, n_groups, n_links``, ``groups`` (SHA-256 of the groups in writing,
    as in ``1,2|3;4|5``), ``pairs`` (distinct linked ids: see ``token_links``) and ``times``. The first vocabulary
    reads the text behind a space, which the second adds itself. Texts that are null or empty, or
    that a vocabulary cannot give back byte for byte, have no tokens: zeros, no groups, ``''``. Ids may
    repeat or be null, and other columns are not read. A text is held whole by one task.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f, open(pieces or default_pieces(), "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in _blocks(texts):
                counts, groups, pairs, times = aligner.align(texts[part])
                borders = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in pairs])]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), block)), ids[part], *(pa.array(counts[:, k]) for k in range(4)), pa.array(groups, pa.string()),
                     *(pa.ListArray.from_arrays(borders, pa.array(np.concatenate(x), pa.int64())) for x in (pairs, times))],
                    ["block", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
                block += 1

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, _ALIGNED)


def token_links(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: in how many documents each pair of ids is linked, and whether no
    other pair of its first id is in more. A pair is the first id times 2**32 plus the second."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))  # at most one row per second id
    return counts.withColumn("best", F.col("documents") == most)


def score_alignments(aligned: DataFrame) -> DataFrame:
    """Add to every aligned text ``n_best``, its links that are the best of their first id, and
    ``count_sum``, the documents of all its links added up.

    Each block of texts asks once for the counts of its distinct links, so neither a frequent link
    nor the size of the table of links weighs on a single task. ``aligned`` is read three times, so
    write it first.
    """
    asked = aligned.select(F.col("block").alias("asking"), F.explode("pairs").alias("pair")).distinct()
    answers = asked.join(token_links(aligned), "pair")

    def run(texts: pa.Table, links: pa.Table) -> pa.Table:
        pair = links["pair"].to_numpy()
        order = np.argsort(pair)
        lists, times = texts["pairs"].combine_chunks(), texts["times"].combine_chunks().flatten().to_numpy()
        place = order[np.searchsorted(pair, lists.flatten().to_numpy(), sorter=order)] if len(pair) else order
        ends = np.cumsum(lists.value_lengths().to_numpy())
        sums = []
        for column in ("best", "documents"):
            running = np.concatenate([[0], np.cumsum(times * links[column].to_numpy().astype(np.int64)[place])])
            sums.append(pa.array(np.diff(running[ends], prepend=0)))
        return pa.table([*(texts[c] for c in _COUNTS), *sums, texts["groups"]], [*_COUNTS, "n_best", "count_sum", "groups"])

    return aligned.groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(run, _SCORED)


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both vocabularies line up in every document, and how usual its links are."""
    aligned = stored(align_tokens(table(spark, tables_dir, "documents")), "alignment")
    return score_alignments(aligned).withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})
