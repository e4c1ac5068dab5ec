"""Pack tokenized documents into training sequences of fixed capacity.

Harmonic packing: a piece of length n belongs to class ``capacity // n``, and a sequence of class
k takes exactly k pieces. Which sequence a piece joins depends on its length alone, so every task
fills its own sequences without knowing of the others. Documents are cut so that nearly every
piece fills its class's share of the capacity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.stored import table
from lakeload.llm.tokens import default_tokenizer, word_encoder

CAPACITY = 2048
END_ID = 1
_FIELDS = [("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
           ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
_SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_FLUSH_BYTES = 8 << 20


@lru_cache(maxsize=None)
def _cut_rest(n: int, capacity: int) -> tuple[int, ...]:
    """Piece lengths of ``n < capacity`` tokens: the largest shares ``capacity // k`` that fit,
    until what is left nearly fills the share of its own class."""
    if not n:
        return ()
    k = capacity // n
    share = capacity // k
    if share - n <= share // 128 + 1:
        return (n,)
    piece = capacity // (k + 1)
    return (piece, *_cut_rest(n - piece, capacity))


class _Packer:
    """Sequences of one task. A piece is (id, start, length, ids, tokens of its document)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n, start = len(ids) // 4, 0
        for length in (*[self.capacity] * (n // self.capacity), *_cut_rest(n % self.capacity, self.capacity)):
            k = self.capacity // length
            pieces = self.open.setdefault(k, [])
            pieces.append((doc_id, start, length, ids[4 * start:4 * (start + length)], n))
            if len(pieces) == k:
                self._close(self.open.pop(k))
            start += length

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next, offset))
            offset += piece[2]
        self.next += 1

    def finish(self) -> None:
        """Lay the pieces of unfilled sequences end to end and cut them at the capacity; the last
        stretch becomes sequences whose lengths are powers of two, which need no padding."""
        pieces = [p for k in sorted(self.open) for p in self.open.pop(k)]
        left = sum(p[2] for p in pieces)
        room = 0
        sequence: list[tuple] = []
        for doc_id, start, length, ids, n in pieces:
            while length:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                taken = min(room, length)
                sequence.append((doc_id, start, taken, ids[:4 * taken], n))
                start, length, ids = start + taken, length - taken, ids[4 * taken:]
                room, left = room - taken, left - taken
                if not room:
                    self._close(sequence)
                    sequence = []


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
         capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``id_col, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are little-endian 32-bit token ids; each document ends with ``end_id`` and each of its
    ids lies in exactly one piece. A null or empty text is that end alone. Pieces of a sequence lie
    at their offsets without gaps; a sequence shorter than ``capacity`` is to be padded to it,
    unless its length is a power of two. Rows with equal or null ids are packed as separate
    documents; other columns are not read. An empty table gives no pieces.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)

        def rows() -> pa.RecordBatch:
            columns = zip(*packer.rows) if packer.rows else [()] * len(_FIELDS)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, _FIELDS)], [n for n, _ in _FIELDS])

        for batch in batches:
            waiting = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                packer.add(doc_id, ids)
                waiting += len(ids)
                if waiting > _FLUSH_BYTES:
                    yield rows()
                    waiting = 0
            yield rows()
        packer.finish()
        yield rows()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, _SCHEMA).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
