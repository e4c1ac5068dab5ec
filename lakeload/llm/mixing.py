"""Mix the sources of a corpus to given amounts by repeating and leaving out documents.

Entropy balancing: among all ways to give each source its words, take the one nearest to reading
every document once. Its rates are exponential, ``exp(tilt * size)`` copies of a document up to a limit, with one tilt
for each source. The tilts are the minimum of a convex function, found for all sources at once by
Newton steps over the table of document sizes. Rates then become whole copies, and what one
size gains or loses by rounding is made up by the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.stored import stored, table

#: No document is taken more often than this.
MOST_COPIES = 2
#: The mix holds this share of all words, in percent.
SHARE = 150
WEIGHTS = (5, 2, 1)
#: A source's expected words may miss its target by this share.
TOLERANCE = 1e-6
STEPS = 60
#: Documents of one source and size are dealt into groups of about this many, to be ranked apart.
GROUP_ROWS = 50_000


def source_targets(sources: DataFrame, total: float, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``source, weight, source_size``: shares of ``total`` by weight, none above
    ``most_copies`` times its source's size; what those leave is shared by the others' weights.

    If ``total`` is more than all sources can give, each gives all it can. A round reads three sums;
    shares only grow from one to the next, so a source once full stays full.
    """
    limit = most_copies * F.col("source_size")
    level, before = 0.0, -1
    while True:
        full = F.col("weight") * level >= limit
        count, held, weights = sources.agg(
            F.count_if(full), F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if count == before or not weights:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * level).cast("double"))
        level, before = (total - held) / weights, count


def _tilts(sizes: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """``source, tilt``: the tilt at which each source's rates give its target.

    ``sizes`` is ``source, size, documents``. A step adds up words and their slope over all sizes; it is halved
    between known bounds where it would leave them. Sources that must give all have no finite tilt.
    """
    endless = F.lit(float("inf"))
    full = F.col("target") >= most_copies * F.col("source_size")
    state = targets.select("source", "target", F.when(full, endless).otherwise(0.0).alias("tilt"), (-endless).alias("low"), endless.alias("high"), full.alias("done"))
    rate = F.exp(F.col("tilt") * F.col("size"))
    words = F.col("documents") * F.col("size")
    tilt, low, high, target, reached = map(F.col, ("tilt", "low", "high", "target", "reached"))
    for _ in range(STEPS):
        state = stored(state, "mixing")
        waiting = state.where(~F.col("done"))
        if waiting.isEmpty():
            break
        sums = sizes.join(waiting, "source").groupBy("source").agg(
            F.sum(words * F.least(F.lit(float(most_copies)), rate)).alias("reached"),
            F.sum(F.when(rate <= most_copies, words * F.col("size") * rate).otherwise(0.0)).alias("slope"))
        step = waiting.join(sums, "source").select(
            "source", "target", "tilt", F.when(reached < target, tilt).otherwise(low).alias("low"), F.when(reached < target, high).otherwise(tilt).alias("high"),
            (F.abs(reached - target) <= TOLERANCE * target).alias("done"), (tilt + F.try_divide(target - reached, F.col("slope"))).alias("next"))
        moved = F.when(F.col("done"), tilt).when((F.col("next") > low) & (F.col("next") < high), F.col("next")).otherwise((low + high) / 2)
        state = state.where("done").unionByName(step.select("source", "target", moved.alias("tilt"), "low", "high", "done"))
    return state.select("source", "tilt")


def _whole_copies(sizes: DataFrame, most_copies: int) -> DataFrame:
    """``source, size, documents, copies``: copies of all documents of one source and size together.

    Largest sizes first, each takes the whole number nearest to its rate and to what the sizes before
    it still owe. What is owed in the end is settled by one copy more or fewer of the size that fits best.
    A source is one group here, with a row for each distinct size.
    """
    def run(source: pa.Table) -> pa.Table:
        source = source.sort_by([("size", "descending")])
        sizes, counts, tilts = (source[c].to_pylist() for c in ("size", "documents", "tilt"))
        copies, owed = [], 0.0
        for size, documents, tilt in zip(sizes, counts, tilts):
            if size:
                owed += documents * size * min(float(most_copies), float(np.exp(min(tilt * size, 50.0))))
                copies.append(min(max(round(owed / size), 0), most_copies * documents))
                owed -= copies[-1] * size
            else:
                copies.append(documents)
        turn = 1 if owed > 0 else -1
        open_ = [k for k, n in enumerate(copies) if (n < most_copies * counts[k] if turn > 0 else n > 0)]
        best = min(open_, key=lambda k: abs(abs(owed) - sizes[k]), default=None)
        if best is not None and abs(abs(owed) - sizes[best]) < abs(owed):
            copies[best] += turn
        return source.select(["source", "size", "documents"]).append_column("copies", pa.array(copies, pa.int64()))

    return sizes.groupBy("source").applyInArrow(run, "source string, size long, documents long, copies long")


def mix(docs: DataFrame, targets: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often to take each document of ``docs`` so that sources give their target of words.

    ``docs`` is ``id, source, size`` and ``targets`` ``source, source_size, target``; no source or id may be null in
    both. Returns ``docs`` with ``source_size, target, copies``. A source misses its target by less than
    the size of one document, by a few words where it has many documents. Growing sources repeat long documents
    first, shrinking ones leave them out first; among documents of one size a hash of the id decides, so
    reruns agree. Documents without words are taken once. Both tables are read several times, so
    write them first.
    """
    sizes = stored(docs.groupBy("source", "size").agg(F.count("*").alias("documents")), "mixing")
    plan = stored(_whole_copies(sizes.join(_tilts(sizes, targets, most_copies), "source"), most_copies), "mixing")

    group = F.pmod(F.xxhash64("id"), F.floor(F.col("documents") / GROUP_ROWS) + 1)
    dealt = docs.join(plan, ["source", "size"]).withColumn("group", group)
    cell = ["source", "size", "group"]
    earlier = Window.partitionBy("source", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = dealt.groupBy(cell).agg(F.count("*").alias("rows")).withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    place = F.row_number().over(Window.partitionBy(cell).orderBy(F.xxhash64("id", F.lit(1)), "id"))
    each, more = F.floor(F.col("copies") / F.col("documents")), F.col("copies") % F.col("documents")
    ranked = dealt.withColumn("place", place).join(groups.drop("rows"), cell)
    taken = ranked.withColumn("copies", each + (F.col("place") + F.col("before") <= more).cast("long"))
    return taken.join(targets, "source").select("id", "source", "size", "source_size", "target", "copies")


def weigh_in_turn(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight`` to ``sources``: the given weights in turn, by the order of ``source``."""
    ranked = sources.orderBy("source").rdd.zipWithIndex().map(lambda x: (*x[0], weights[x[1] % len(weights)]))
    return sources.sparkSession.createDataFrame(ranked, sources.schema.add("weight", "long"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Mix documents to ``SHARE`` percent of their words, sources weighing ``WEIGHTS`` in turn.

    Sources are ordered by code points; documents without one form the last source. A null text has
    no words. Ids may repeat or be null, and other columns are not read. Returns one row per row:
    ``id, source`` (with a mark before its name), ``size, source_size, target, copies``.
    """
    name = F.coalesce(F.concat(F.lit("="), source_col), F.lit("~"))  # a missing source sorts last
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(id_col).alias("id"), name.alias("source"), size.alias("size")), "mixing")
    sources = stored(weigh_in_turn(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mixing")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * SHARE / 100
    return mix(sized, stored(source_targets(sources, total).drop("weight"), "mixing"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix_sources(table(spark, tables_dir, "documents")).select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)
