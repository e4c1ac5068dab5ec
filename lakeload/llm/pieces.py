"""Encode texts as vocabulary pieces by a streaming Viterbi search, and decode them again.

The best segmentation is searched from left to right. Only boundaries within one piece length of
the end can still be continued; once the best paths to all of them share a boundary, everything
before it is settled and its ids are given out, so the search holds a short stretch of any text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.stored import table

SPACE = "▁"
KEPT_WORDS = 1_000_000
_LONGEST_KEPT = 40
#: Longer pieces scored at or below this are placeholders that a vocabulary never uses by itself.
_UNUSED = -1e8


def default_model() -> bytes:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceCoder:
    """Segments texts into pieces with the highest sum of log-probabilities.

    A model of merges scores its pieces by rank, 0, -1, -2 and so on; ``ranked`` turns those into
    log-probabilities that fall as one over the rank. Characters without a piece are given as the
    pieces of their UTF-8 bytes.
    """

    def __init__(self, model: bytes, ranked: bool = True):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.scores: dict[str, tuple[float, int]] = {}
        self.bytes = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._spelled: list[bytes] = []
        for i in range(vocabulary.vocab_size()):
            piece, score = vocabulary.id_to_piece(i), vocabulary.get_score(i)
            special = vocabulary.is_control(i) or vocabulary.is_unknown(i)
            self._spelled.append(b"" if special else piece.replace(SPACE, " ").encode())
            if not special and not vocabulary.is_byte(i) and (score > _UNUSED or len(piece) == 1):
                self.scores[piece] = (-math.log(2 - score) if ranked else score, i)
        for value, i in enumerate(self.bytes):
            self._spelled[i] = bytes([value])
        self.longest = max(map(len, self.scores))
        self._starts = {piece[:n] for piece in self.scores for n in range(1, len(piece))}
        self.unknown = min(s for s, _ in self.scores.values()) - 10
        self._separable = not any(SPACE in piece[1:] for piece in self.scores)
        self._known: dict[str, bytes] = {}

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Ids of a text given character by character, as soon as they are settled."""
        window, end, settled = "", 0, 0
        best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}  # boundary: score, the one before, ids between
        for character in characters:
            window, end = (window + character)[-self.longest:], end + 1
            score, before, ids = best[end - 1][0] + self.unknown, end - 1, None
            for length in range(1, len(window) + 1):
                found = self.scores.get(window[-length:])
                if found and (ids is None or best[end - length][0] + found[0] > score):
                    score, before, ids = best[end - length][0] + found[0], end - length, (found[1],)
            best[end] = (score, before, ids or tuple(self.bytes[b] for b in character.encode()))
            if end % self.longest == 0:
                shared = self._meeting(best, max(settled, end - self.longest + 1), end)
                if shared > settled:
                    yield from self._path(best, settled, shared)
                    for old in range(settled, shared):
                        del best[old]
                    settled = shared
        yield from self._path(best, settled, end)

    @staticmethod
    def _meeting(best: dict, first: int, end: int) -> int:
        """The last boundary on the best paths to all boundaries from ``first`` to ``end``."""
        open_ = set(range(first, end + 1))
        while len(open_) > 1:
            last = max(open_)
            open_.remove(last)
            open_.add(best[last][1])
        return open_.pop()

    @staticmethod
    def _path(best: dict, start: int, end: int) -> Iterator[int]:
        steps = []
        while end > start:
            steps.append(best[end][2])
            end = best[end][1]
        for ids in reversed(steps):
            yield from ids

    def _word(self, word: str) -> bytes:
        """The ids that :meth:`stream` gives for a short text, without its bookkeeping."""
        n, scores, starts = len(word), self.scores, self._starts
        best, path = [0.0] * (n + 1), [b""] + [None] * n
        for i in range(n):
            if path[i] is None:  # no piece ends here
                best[i], path[i] = best[i - 1] + self.unknown, path[i - 1] + self._spell(word[i - 1])
            for j in range(i + 1, n + 1):
                part = word[i:j]
                found = scores.get(part)
                if found:
                    score = best[i] + found[0]
                    if path[j] is None or score >= best[j]:
                        best[j], path[j] = score, path[i] + found[1].to_bytes(4, "little")
                if part not in starts:
                    break
        return path[n] if path[n] is not None else path[n - 1] + self._spell(word[n - 1])

    def _spell(self, character: str) -> bytes:
        return b"".join(self.bytes[b].to_bytes(4, "little") for b in character.encode())

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids. A space is put ahead of the text; an empty text has no ids.

        Where no piece continues past a space, words are segmented on their own and remembered.
        """
        if not text:
            return b""
        pack = lambda characters: np.fromiter(self.stream(characters), "<u4").tobytes()
        if not self._separable:
            return pack(SPACE + text.replace(" ", SPACE))
        words, known = text.replace(SPACE, " ").split(" "), self._known
        found = list(map(known.get, words))
        if None in found:
            if len(known) >= KEPT_WORDS:
                known.clear()
            for k, ids in enumerate(found):
                if ids is None:
                    word = words[k]
                    if len(word) > _LONGEST_KEPT:
                        found[k] = pack(SPACE + word)
                    else:
                        found[k] = known[word] = known.get(word) or self._word(SPACE + word)
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; exact but for the character that stands for a space in pieces."""
        spelled = b"".join(map(self._spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return spelled.decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_coder(model: bytes, ranked: bool = True) -> PieceCoder:
    """The coder of this process, so that later tasks find the words of earlier ones."""
    return PieceCoder(model, ranked)


def _mapped(rows: DataFrame, model: bytes, change: str, schema: str, kind: pa.DataType, ranked: bool) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(shared.value, ranked)
        for batch in batches:
            values = pa.array([getattr(coder, change)(v.as_py()) for v in batch.column(1)], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "value"])

    return rows.mapInArrow(run, schema)


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: bytes | None = None, ranked: bool = True) -> DataFrame:
    """``id_col, ids`` for every row; null and empty texts have no ids. Other columns are not read."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
    return _mapped(rows, model or default_model(), "encode", "id long, value binary", pa.binary(), ranked).toDF(id_col, "ids")


def decode_pieces(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", model: bytes | None = None) -> DataFrame:
    """``id_col, ids, text`` for every row of encoded documents; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([coder.decode(v.as_py() or b"") for v in batch.column(1)], pa.string())], ["id", "ids", "text"])

    return encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids")).mapInArrow(run, "id long, ids binary, text string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: its number of ids, and checksums of the ids and of the
    decoded text, which equals the checksum of the document's own text."""
    decoded = decode_pieces(encode_pieces(table(spark, tables_dir, "documents")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_ids"), F.crc32("ids").alias("ids_crc32"),
                          F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
