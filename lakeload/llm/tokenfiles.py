"""Token-id files: independently compressed frames that can be read one document at a time.

A file is a run of zstandard frames. Each data frame holds the ids of some consecutive documents
as little-endian 32-bit integers. The frame after them is the directory: the documents' ids, then
their token counts, both as little-endian 64-bit integers. A skippable frame ends the file, the
seek table of the public "seekable" layout: compressed size, size and checksum (low half of the
data's XXH64) of every frame, then the number of frames, a flag byte and a magic number. Ordinary
zstandard tools can read the file; a reader that wants few documents decompresses only their frames.
"""

from __future__ import annotations

import bisect
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeload.config import new_run_dir
from lakeload.llm.stored import stored, table
from lakeload.llm.tokens import default_tokenizer, word_encoder
from lakeload.sources.storage import locate

END_ID = 2
FRAME_BYTES = 1 << 20
#: Stands for a null document id in a file's directory.
NULL_ID = -(1 << 63)
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")


class DamagedFile(ValueError):
    """A frame does not match its checksum, or the seek table is unreadable."""


class TokenFileWriter:
    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self._stream, self._frame_bytes = stream, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._waiting: list[bytes] = []
        self._waiting_bytes = 0
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.counts: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)
        self.counts.append(len(ids) // 4)
        self._waiting.append(ids)
        self._waiting_bytes += len(ids)
        if self._waiting_bytes >= self._frame_bytes:
            self._flush()

    def _frame(self, data: bytes) -> None:
        packed = self._compressor.compress(data)
        self._stream.write(packed)
        self._frames.append((len(packed), len(data), xxh64_intdigest(data) & 0xFFFFFFFF))

    def _flush(self) -> None:
        if self._waiting:
            self._frame(b"".join(self._waiting))
            self._waiting, self._waiting_bytes = [], 0

    def finish(self) -> None:
        self._flush()
        self._frame(np.array(self.doc_ids, "<i8").tobytes() + np.array(self.counts, "<i8").tobytes())
        entries = b"".join(_ENTRY.pack(*f) for f in self._frames) + _FOOTER.pack(len(self._frames), 0x80, _SEEKABLE)
        self._stream.write(struct.pack("<II", _SKIPPABLE, len(entries)) + entries)


class TokenFile:
    """Reads documents of one file by their place in it."""

    def __init__(self, stream):
        self._stream = stream
        size = stream.seek(0, 2)
        stream.seek(size - _FOOTER.size)
        frames, _, magic = _FOOTER.unpack(stream.read(_FOOTER.size))
        if magic != _SEEKABLE:
            raise DamagedFile("no seek table")
        stream.seek(size - _FOOTER.size - frames * _ENTRY.size)
        entries = list(_ENTRY.iter_unpack(stream.read(frames * _ENTRY.size)))
        self._frames, at, start = [], 0, 0
        for packed, length, check in entries:
            self._frames.append((at, packed, start, length, check))
            at, start = at + packed, start + length
        directory = np.frombuffer(self._read(frames - 1), "<i8")
        self.doc_ids, self.counts = np.split(directory, 2)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        self._frame_starts = [f[2] for f in self._frames]
        self._held = (-1, b"")

    def _read(self, k: int) -> bytes:
        at, packed, _, length, check = self._frames[k]
        self._stream.seek(at)
        try:
            data = zstandard.ZstdDecompressor().decompress(self._stream.read(packed), max_output_size=length)
        except zstandard.ZstdError as e:
            raise DamagedFile(f"frame {k}: {e}") from e
        if xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise DamagedFile(f"frame {k} does not match its checksum")
        return data

    def document(self, place: int) -> bytes:
        """The ids of the document at ``place``, decompressing only the frame that holds it."""
        start, end = 4 * int(self.starts[place]), 4 * int(self.starts[place + 1])
        if start == end:
            return b""
        k = bisect.bisect_right(self._frame_starts, start) - 1
        if self._held[0] != k:
            self._held = (k, self._read(k))
        base = self._frame_starts[k]
        return self._held[1][start - base:end - base]


def _open(path: str, write: bool = False):
    system, inner = locate(path)
    return system.open_output_stream(inner, compression=None) if write else system.open_input_file(inner)


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` into files under ``folder``, documents in ascending id order across them.

    Returns the manifest ``number, file, documents, tokens``; files are in the order of their
    numbers. Only files of the manifest count: a task that ran twice leaves a file of its own
    behind. ``folder`` must be one that every executor can write to. Null and empty texts are kept
    as the end id alone, null document ids come first, and rows with equal ids are separate
    documents. An empty table gives no files.
    """
    spark = docs.sparkSession
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_encoder(vocabulary.value), TaskContext.get().partitionId()
        path, stream, writer = f"{folder}/{number:06d}-{uuid.uuid4().hex}.tokens.zst", None, None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    stream = _open(path, write=True)
                    writer = TokenFileWriter(stream)
                writer.add(doc_id, encoder.encode(text.as_py()) + end)
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"number": number, "file": path, "documents": len(writer.counts), "tokens": sum(writer.counts)}])

    system, inner = locate(folder)
    system.create_dir(inner, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    return stored(ordered.mapInArrow(run, "number long, file string, documents long, tokens long"), "token-files")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` for every document of the files, ``start`` counting all ids before it."""
    before = F.sum("tokens").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["file"]) as stream:
                    yield from _documents(TokenFile(stream), row["start"])

    return files.repartition(max(1, manifest.count())).mapInArrow(run, "doc_id long, start long, ids binary")


def _documents(file: TokenFile, first: int, at_once: int = 2000) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(file.doc_ids), at_once):
        places = range(at, min(at + at_once, len(file.doc_ids)))
        names = [None if i == NULL_ID else i for i in file.doc_ids[places.start:places.stop].tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int64()), pa.array((file.starts[places.start:places.stop] + first).tolist(), pa.int64()),
             pa.array([file.document(p) for p in places], pa.binary())], ["doc_id", "start", "ids"])


def read_documents(path: str, doc_ids: Iterable[int]) -> dict[int, np.ndarray]:
    """The token ids of the wanted documents of one file; ids that it does not hold are left out."""
    wanted = set(doc_ids)
    with _open(path) as stream:
        file = TokenFile(stream)
        return {i: np.frombuffer(file.document(p), "<u4") for p, i in enumerate(file.doc_ids.tolist()) if i in wanted}


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe what they hold."""
    manifest = write_token_files(table(spark, tables_dir, "documents"), new_run_dir(spark, "token-files"))
    return read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
