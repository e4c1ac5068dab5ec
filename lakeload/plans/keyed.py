"""A keyed table kept current by merging staged batches into it (update changed keys, insert
new ones). Plain Parquet has no MERGE, so a merge writes a new version of the table, the full
outer join of the current version with one summary row per key of the new batches, and readers
take the newest version.

Per key the table holds the attribute tuple of the key's latest batch (NULLs and ``conflict``
when that batch holds several distinct tuples), the batch's object key, ``versions`` (distinct
tuples ever seen), and as bookkeeping the latest batch's order, the fingerprints of all tuples
seen and of the tuples in the latest batch, so that later merges, in any order and replays
included, stay exact.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.config import path_exists
from lakeload.functions.tuples import batch_order, json_fingerprint


def _read_current(spark: SparkSession, root: str) -> DataFrame | None:
    if not path_exists(spark, f"{root}/_versions"):
        return None
    latest = spark.read.parquet(f"{root}/_versions").orderBy(F.desc("written_at")).limit(1).collect()
    return spark.read.parquet(f"{root}/v={latest[0]['version']}") if latest else None


def summarize(staged: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per key of ``staged``: its latest batch ``_nlatest``, one tuple of that batch,
    the fingerprints of that batch's tuples ``_nlfps`` and of all its tuples ``_nfps``.

    Windows over each key's distinct (tuple, batch) rows pick the latest batch; fingerprint sets
    are collected with hash-based aggregation.
    """
    rows = (staged.filter(F.col(key).isNotNull())
            .select(key, *attrs, batch_order().alias("_b")).distinct()
            .withColumn("_fp", json_fingerprint(attrs)))
    w = Window.partitionBy(key)
    latest = (rows.withColumn("_nlatest", F.max("_b").over(w)).filter(F.col("_b") == F.col("_nlatest"))
              .withColumn("_nlfps", F.collect_set("_fp").over(w))
              .withColumn("_rn", F.row_number().over(w.orderBy("_fp")))
              .filter(F.col("_rn") == 1).drop("_rn", "_b", "_fp"))
    every = rows.groupBy(key).agg(F.collect_set("_fp").alias("_nfps"))
    return latest.join(every, key)


def merge(current: DataFrame | None, changes: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """The merged table: ``current`` (or empty) updated with the per-key ``changes`` summary."""
    n = changes.select(key, *[F.col(c).alias(f"_n_{c}") for c in attrs], "_nlatest", "_nlfps", "_nfps")
    if current is None:
        joined = n.select("*", *[F.lit(None).alias(f"_p_{c}") for c in attrs],
                          F.lit(None).cast(n.schema["_nlatest"].dataType).alias("_last"),
                          F.lit(None).cast("array<string>").alias("_fps"),
                          F.lit(None).cast("array<string>").alias("_latest_fps"))
    else:
        p = current.select(key, *[F.col(c).alias(f"_p_{c}") for c in attrs], "_last", "_fps", "_latest_fps")
        joined = p.join(n, key, "full")
    latest = F.greatest("_last", "_nlatest")
    empty = F.array().cast("array<string>")
    lfps = F.array_union(F.when(F.col("_last") == F.col("_latest"), F.col("_latest_fps")).otherwise(empty),
                         F.when(F.col("_nlatest") == F.col("_latest"), F.col("_nlfps")).otherwise(empty))
    fps = F.array_sort(F.array_union(F.coalesce("_fps", empty), F.coalesce("_nfps", empty)))
    single = F.size("_lfps") == 1
    from_new = F.coalesce(F.col("_nlatest") == F.col("_latest"), F.lit(False))
    return (joined.withColumn("_latest", latest).withColumn("_lfps", F.array_sort(lfps))
            .select(key,
                    *[F.when(single, F.when(from_new, F.col(f"_n_{c}")).otherwise(F.col(f"_p_{c}"))).alias(c)
                      for c in attrs],
                    F.col("_latest.k").alias("object_key"), F.size(fps).cast("long").alias("versions"),
                    (F.size("_lfps") > 1).alias("conflict"),
                    F.col("_latest").alias("_last"), fps.alias("_fps"), F.col("_lfps").alias("_latest_fps")))


def merge_latest_into_keyed_table(spark: SparkSession, staged: DataFrame, key: str, attrs: list[str],
                                  root: str) -> DataFrame:
    """Merge staged rows into the keyed table at ``root``, write the new version and return it
    (without bookkeeping columns)."""
    table = merge(_read_current(spark, root), summarize(staged, key, attrs), key, attrs)
    version = uuid.uuid4().hex
    table.write.parquet(f"{root}/v={version}")
    (spark.createDataFrame([(version,)], "version string")
     .withColumn("written_at", F.current_timestamp())
     .write.mode("append").parquet(f"{root}/_versions"))
    out = spark.read.parquet(f"{root}/v={version}")
    return out.select(key, *attrs, "object_key", "versions", "conflict")
