"""CSV records of files of any size, line ends inside quoted fields included.

A file is read in splits, and a split can begin anywhere, even inside a quoted field. The first pass finds
how each split ends if it begins outside a quoted field and if it begins inside one. Chained in file order,
these give every split's true beginning, so the second pass cuts all splits into records at once. No
text is shuffled except the few records that reach over a border.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.csvtext import FIELD, parse_lines
from lakeload.specs import TableSpec

_REST = r'(?:[^"]++|"")*+'
_OPEN_FIELD = rf'(?:(?:{FIELD}),)*+"{_REST}\z'
#: A line that leaves a quoted field open, if it begins outside one and if it begins inside one.
OPENS = rf"^{_OPEN_FIELD}"
STAYS_OPEN = rf'^{_REST}(?:\z|",{_OPEN_FIELD})'
_SPLITS = "spark.sql.files.minPartitionNum"


def _open_after(opens: np.ndarray, stays: np.ndarray, inside: bool) -> np.ndarray:
    """Whether a quoted field is open after each line, if one is (not) before the first.

    Lines whose end does not depend on their beginning settle the state; after them only lines that
    turn it over count."""
    turns = np.cumsum(opens & ~stays)
    settled = np.maximum.accumulate(np.where(opens == stays, np.arange(len(opens)), -1))
    known = settled >= 0
    state = np.where(known, opens[settled], inside)
    return state ^ ((turns - np.where(known, turns[settled], 0)) % 2 == 1)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The lines of a batch of ``path, block, ...``, one split at a time."""
    paths, blocks = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
    changes = np.flatnonzero((np.diff(paths.indices.to_numpy()) != 0) | (np.diff(blocks) != 0)) + 1
    for a, b in zip([0, *changes.tolist()], [*changes.tolist(), batch.num_rows]):
        if b > a:
            yield (paths[a].as_py(), int(blocks[a])), batch.slice(a, b - a)


def _flags(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(lines.column(c).to_numpy(zero_copy_only=False) for c in ("opens", "stays"))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each split ends: ``path, block, from_outside, from_inside``."""
    split, state = None, (False, True)

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("path", "block", "from_outside", "from_inside"), (*split, *state)))])

    for batch in batches:
        for here, lines in _runs(batch):
            if here != split:
                if split:
                    yield row()
                split, state = here, (False, True)
            state = tuple(bool(_open_after(*_flags(lines), inside)[-1]) for inside in state)
    if split:
        yield row()


@contextmanager
def _same_splits(spark: SparkSession) -> Iterator[None]:
    """Files are split alike by all reads, also when executors come or go in between."""
    before = spark.conf.get(_SPLITS, None)
    spark.conf.set(_SPLITS, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SPLITS)


def _beginnings(ends: DataFrame) -> tuple[dict[tuple[str, int], bool], list[str]]:
    """Which splits begin inside a quoted field, and the files that end inside one.

    There is one row for each split, of which the driver plans the reading anyway."""
    begins, inside = {}, {}
    for r in sorted(ends.collect(), key=lambda r: (r.path, r.block)):  # sorted by Spark, the files would be read once more to sample them
        begins[r.path, r.block] = inside.get(r.path, False)
        inside[r.path] = r.from_inside if begins[r.path, r.block] else r.from_outside
    return begins, [path for path, open_ in inside.items() if open_]


def write_records(spark: SparkSession, paths: str | list[str], spec: TableSpec, folder: str) -> DataFrame:
    """Parse headerless CSV files of one table into ``folder`` and read the records back.

    Returns ``path``, the columns of ``spec`` and ``reason``, NULL for a good record. The rules are those of
    ``functions.csvtext``, but LF and CR inside a quoted field belong to its value. A file that ends inside
    a quoted field has one row, with the reason 'open_quote'. Empty records are skipped, so an empty file
    has no row. A record must fit in memory, a file need not.
    """
    line = F.col("value")
    lines = spark.read.text(paths, lineSep="\n").select(  # the reader drops a file's byte-order mark
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        line.rlike(OPENS).alias("opens"), line.rlike(STAYS_OPEN).alias("stays"), line)
    with _same_splits(spark):
        begins, unclosed = _beginnings(lines.drop("value").mapInArrow(_ends, "path string, block long, from_outside boolean, from_inside boolean"))
        shared = spark.sparkContext.broadcast((begins, frozenset(unclosed)))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Records, or the parts of them that one batch of lines holds."""
            begins, unclosed = shared.value
            split, inside, place = None, False, 0
            for batch in batches:
                for here, lines in _runs(batch):
                    if here != split:
                        split, inside, place = here, begins[here], 0  # a missing split is an error, not a guess
                    if here[0] in unclosed:
                        continue
                    after = _open_after(*_flags(lines), inside)
                    starts = ~np.concatenate([[inside], after[:-1]])
                    first = np.flatnonzero(starts | (np.arange(len(starts)) == 0))
                    last = np.append(first[1:], len(starts)) - 1
                    text = pa.ListArray.from_arrays(pa.array(np.append(first, len(starts)), pa.int32()), lines.column("value"))
                    yield pa.RecordBatch.from_arrays(
                        [lines.column("path").take(pa.array(first)), lines.column("block").take(pa.array(first)), pa.array(place + first),
                         pa.array(starts[first]), pa.array(~after[last]), pc.binary_join(text, "\n")],
                        ["path", "block", "place", "begins", "ends", "line"])
                    inside, place = bool(after[-1]), place + len(starts)

        parts = lines.mapInArrow(cut, "path string, block long, place long, begins boolean, ends boolean, line string")
        whole = F.col("begins") & F.col("ends")
        parts = parts.withColumn("part", F.when(~whole, F.col("line")))
        _parsed(parts, spec, "path", "block", "place", "begins", "ends", "part").write.parquet(f"{folder}/parts")
    written = spark.read.parquet(f"{folder}/parts")
    # at most two parts of each batch of lines are not whole records
    record = F.count_if("begins").over(Window.partitionBy("path").orderBy("block", "place"))
    pieces = written.where(~whole).select("path", record.alias("record"), F.struct("block", "place", "part").alias("piece"))
    joined = pieces.groupBy("path", "record").agg(F.array_join(F.transform(F.array_sort(F.collect_list("piece")), lambda p: p["part"]), "\n").alias("line"))
    records = written.where(whole).select("path", *spec.columns, "reason")
    records = records.unionByName(_parsed(joined.withColumn("part", F.lit(None)), spec, "path"))
    refused = spark.createDataFrame([(path, "open_quote") for path in unclosed], "path string, reason string")
    return records.unionByName(refused, allowMissingColumns=True)


def _parsed(records: DataFrame, spec: TableSpec, *keep: str) -> DataFrame:
    """Parse ``line``, less the CR that ends it. Only a ``part`` of a record may be empty."""
    ended = records.withColumn("line", F.regexp_replace("line", r"\r\z", "")).where("line <> '' OR part IS NOT NULL")
    return parse_lines(ended, spec.schema).select(*keep, *spec.columns, "reason")
