"""Find phrases: neighbouring words that occur together more often than their parts suggest.

Texts are read twice. The first pass keeps Misra-Gries summaries of hashed n-grams, one for each part of the
hash range. With more counters than the part's n-grams divided by the wanted count, every n-gram
that frequent keeps a counter, and summaries of different tasks merge without losing that. The
second pass counts the n-grams that kept one, by their words, so collisions of hashes change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.stored import stored, table

MAX_WORDS = 3
MIN_COUNT = 10
MOST = 2000
#: A phrase is dropped if a longer one makes up this share of its occurrences, in percent.
CONTAINED = 50
#: Phrases of a language are ranked in this many groups first, so that none is ranked in one task.
GROUPS = 64

#: Text bytes for each part of the hash range, so that a part's summary fits in one task.
PART_BYTES = 8 << 20
#: Bits that tell the second pass which n-grams kept a counter, shared evenly by the parts. The set
#: is sent to every task and never grows beyond this; a fuller one only lets more n-grams be counted.
FILTER_BITS = 1 << 29
PART_BITS = 1 << 22
#: Texts are taken apart in slices of about this size, n-grams summed up in tasks to this number.
SLICE_BYTES = 4 << 20
WAITING = 2 << 20
#: Rows that a task hands back at once; Spark holds each such batch outside its heap.
ROWS = 1 << 16

_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\v\f\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all others."""
    h = (h ^ (h >> _HALF)) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> _HALF)


class _Words:
    """The words of some texts of one language."""

    def __init__(self, texts: pa.Array):
        data = np.frombuffer(b"\n".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        kind = _KIND[data]
        inside = kind == _WORD
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = _LOWER[data[inside]]
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        self.ids, self.forms = words.indices.to_numpy(), words.dictionary
        self._piece = np.cumsum(kind == _BREAK, dtype=np.int32)[starts]

    def places(self, size: int) -> np.ndarray:
        """Where an n-gram of ``size`` words begins."""
        last = self._piece[size - 1:]
        return np.flatnonzero(last == self._piece[:len(last)])

    def hashes(self, lang: str, size: int, places: np.ndarray) -> np.ndarray:
        seed = int.from_bytes(lang.encode()[:64], "little") % (1 << 64)
        h = np.full(len(places), seed ^ size, np.uint64)
        for k in range(size):
            h = _mixed(h) + self._word_hashes[self.ids[places + k]]
        return _mixed(h)

    def hash_words(self) -> None:
        offsets = np.frombuffer(self.forms.buffers()[1], np.int64, len(self.forms) + 1)
        letters = np.frombuffer(self.forms.buffers()[2], np.uint8, int(offsets[-1])).astype(np.uint64)
        lengths = np.diff(offsets)
        inside = np.arange(len(letters)) - np.repeat(offsets[:-1], lengths)
        powers = np.multiply.accumulate(np.full(int(lengths.max(initial=0)) + 1, _MIX))
        self._word_hashes = np.add.reduceat((letters + np.uint64(1)) * powers[inside], offsets[:-1]) if len(lengths) else letters


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str, _Words]]:
    """The words of a batch of ``lang, text``, a language and some megabytes at a time."""
    for lang in batch.column(0).unique():
        texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
        filled = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        borders = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
        for a, b in zip(borders, borders[1:]):
            words = _Words(texts[a:b])
            words.hash_words()
            yield lang.as_py(), words


class Summary:
    """A Misra-Gries summary of one part of the hash range.

    ``limit`` counters; when more are taken, the largest one left over is taken off all. Each
    time, ``limit + 1`` counters or more lose that much, so none loses ``mass / limit`` in all.
    """

    def __init__(self, limit: int):
        self.limit, self.lost = limit, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, counts = keys[new], np.add.reduceat(counts, new) if len(new) else counts
        if len(keys) > self.limit:
            cut = int(np.partition(counts, len(counts) - self.limit - 1)[len(counts) - self.limit - 1])
            self.lost += cut
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts

    def frequent(self, min_count: int) -> np.ndarray:
        """Keys that may have been added ``min_count`` times; those that were are all among them."""
        return self.keys[self.counts + self.lost >= min_count]


def _part_of(h: np.ndarray, parts: int) -> np.ndarray:
    return (h >> _HALF) * np.uint64(parts) >> _HALF


def _summed(found: list[np.ndarray], parts: int, min_count: int) -> pa.RecordBatch:
    """Hashes with their number, sorted by part; more than the wanted count tells no more.

    Empties ``found`` and sorts in place, since many tasks do this at once on one machine."""
    hashes = np.concatenate(found)
    found.clear()
    hashes.sort()
    part = _part_of(hashes, parts).astype(np.int32)
    borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    rows = []
    for a, b in zip(borders, borders[1:]):
        new = np.flatnonzero(np.diff(hashes[a:b], prepend=~hashes[a:a + 1]))
        counts = np.minimum(np.diff(new, append=b - a), min_count).astype(np.min_scalar_type(min_count))
        rows.append((int(part[a]), (hashes[a:b][new] & _LOW).astype(np.uint32).tobytes(), counts.tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["part", "keys", "counts"])


def _merged(part: pa.Table, bits: int, min_count: int) -> pa.Table:
    """The bits of one part, from what all tasks summed up of it."""
    keys = [np.frombuffer(x.as_buffer(), np.uint32) for x in part["keys"]]
    counts = [np.frombuffer(x.as_buffer(), np.min_scalar_type(min_count)) for x in part["counts"]]
    summary = Summary(sum(int(c.sum(dtype=np.int64)) for c in counts) // min_count + 1)
    begin = size = 0
    for k, more in enumerate(keys, 1):
        size += len(more)
        if size >= summary.limit or k == len(keys):
            summary.add(np.concatenate(keys[begin:k]), np.concatenate(counts[begin:k]).astype(np.int64))
            begin, size = k, 0
    kept = np.zeros(bits, bool)
    kept[_place(summary.frequent(min_count), bits)] = True
    return pa.table({"part": part["part"][:1], "kept": pa.array([np.packbits(kept).tobytes()], pa.binary())})


def _frequent_hashes(texts: DataFrame, parts: int, max_words: int, min_count: int) -> np.ndarray:
    """First pass: the filter of n-grams that may occur ``min_count`` times, a bit for each place."""
    bits = min(PART_BITS, FILTER_BITS // parts) // 8 * 8

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            for lang, words in _slices(batch):
                for size in range(2, max_words + 1):
                    found.append(words.hashes(lang, size, words.places(size)))
                    waiting += len(found[-1])
                if waiting > WAITING:
                    yield _summed(found, parts, min_count)
                    waiting = 0
        if waiting:
            yield _summed(found, parts, min_count)

    found = texts.mapInArrow(summarize, "part int, keys binary, counts binary").groupBy("part").applyInArrow(
        lambda part: _merged(part, bits, min_count), "part int, kept binary")
    filter_ = np.zeros((parts, bits // 8), np.uint8)
    for row in found.collect():  # no more than FILTER_BITS in all
        filter_[row.part] = np.frombuffer(row.kept, np.uint8)
    return filter_


def _place(keys: np.ndarray, bits: int) -> np.ndarray:
    """The bit of a key among those of its part."""
    return (keys.astype(np.uint64) * np.uint64(bits) >> _HALF).astype(np.int64)


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_words: int = MAX_WORDS,
                  min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, size, phrase, times``: all words and all phrases of up to ``max_words`` words that
    occur ``min_count`` times in their language, counted exactly.

    A-Z count as a-z. Phrases do not reach over ``.,;:!?`` or a line's end. A null text is empty, a
    null language ``und``; rows may repeat, and other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_hashes(texts, parts, max_words, min_count))

    def counted(lang: str, words: _Words, size: int, places: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = {str(k): words.ids[places + k] for k in range(size)}
        found = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
        phrase = pc.binary_join_element_wise(*(words.forms.take(found[str(k)].combine_chunks()) for k in range(size)), pa.scalar(" ", pa.large_string()))
        rows = pa.RecordBatch.from_arrays(
            [pa.array([lang]).take(pa.array(np.zeros(len(found), np.int32))), pa.array(np.full(len(found), size, np.int32)),
             phrase.cast(pa.string()), found["count_all"].combine_chunks()], ["lang", "size", "phrase", "times"])
        return (rows.slice(at, ROWS) for at in range(0, len(rows), ROWS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = frequent.value
        bits = kept.shape[1] * 8
        for batch in batches:
            for lang, words in _slices(batch):
                yield from counted(lang, words, 1, words.places(1))
                for size in range(2, max_words + 1):
                    places = words.places(size)
                    h = words.hashes(lang, size, places)
                    bit = _place(h & _LOW, bits)
                    hit = kept[_part_of(h, len(kept)).astype(np.int64), bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1
                    yield from counted(lang, words, size, places[hit == 1])

    counts = texts.mapInArrow(count, "lang string, size int, phrase string, times long")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("times").alias("times")).where((F.col("size") == 1) | (F.col("times") >= min_count))


#: Whole numbers of up to 38 digits, so counts below 10**15 are exact.
_SCORE = ("CAST(CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) * 1000000 AS DECIMAL(38,0))"
          " div (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))")


def rank_phrases(counts: DataFrame, most: int = MOST, contained: int = CONTAINED) -> DataFrame:
    """The best phrases of each language, from what ``count_phrases`` found.

    Returns ``lang, rank, phrase, a, l, r, n, score``: how often the phrase and the two parts it is cut into
    occur, all words of the language, and ``floor(1000000 * a * a / (l * r))``. The cut is the one
    that scores lowest, the first of equals. A phrase is left out if a longer one makes up
    ``contained`` percent of its occurrences. Ties go to the more frequent phrase, then by bytes.
    ``counts`` is read several times, so write it first.
    """
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    known = counts.select(F.col("lang").alias("part_lang"), F.col("phrase").alias("part"), "times")

    def with_count(df: DataFrame, part: str, name: str) -> DataFrame:
        found = known.withColumnRenamed("times", name)
        return df.join(found, (df["lang"] == found["part_lang"]) & (df[part] == found["part"])).drop("part_lang", "part", part)

    cuts = phrases.select("lang", "phrase", F.col("times").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    scored = with_count(with_count(cuts, "left", "l"), "right", "r").withColumn("score", F.expr(_SCORE))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # phrases one word shorter suffice: a phrase inside a still longer one is inside one of these as often
    shorter = F.array(F.slice("words", F.lit(1), F.col("size") - 1), F.slice("words", F.lit(2), F.col("size") - 1))
    inner = phrases.where("size > 2").select("lang", "times", F.explode(shorter).alias("inner"))
    inner = inner.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("times").alias("longer"))
    own = lowest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a")))

    order = F.desc("cut.score"), F.desc("a"), F.asc("phrase")
    top = own.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS)))
    for within in (["lang", "group"], ["lang"]):  # the best of a language are among the best of its groups
        top = top.withColumn("rank", F.row_number().over(Window.partitionBy(within).orderBy(*order))).where(F.col("rank") <= most)
    words = counts.where("size = 1").groupBy("lang").agg(F.sum("times").alias("n"))
    return top.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language of the documents."""
    return rank_phrases(stored(count_phrases(table(spark, tables_dir, "documents")), "phrases"))
