"""Durable load state on plain Parquet, committed per batch.

Layout under a store root (one per table)::

    _generations/            append-only log; the newest generation is the live one
    <gen>/_commits/          append-only commit log: one row per committed batch
    <gen>/<part>/commit=<c>/ data written by commit <c>: judged, state, metrics, ...

A commit writes all its data parts first and its commit-log rows last. Readers only see parts
whose commit id is in the log, so the output of an interrupted commit is never read: a restart
finds its batches uncommitted and judges them again into a new commit id. Nothing is deleted; a
reset starts a new generation, which empties the tables as readers see them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.config import path_exists

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("ingestion_datetime", T.TimestampNTZType()),
])


def _missing(e: Exception) -> bool:
    msg = str(e)
    return "PATH_NOT_FOUND" in msg or "Path does not exist" in msg


def new_commit_id() -> str:
    return f"c{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


class LoadStore:
    """State, serving table, quarantine and metrics of one incrementally loaded table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # one writer per table: the live generation is read once and changed only by reset()
        self._gen: str | None = None

    # -- generations --------------------------------------------------------------------
    def generation(self) -> str:
        if self._gen is None:
            if not path_exists(self.spark, f"{self.root}/_generations"):
                self._gen = "g0"
            else:
                row = self.spark.read.parquet(f"{self.root}/_generations").select(F.max("gen")).collect()
                self._gen = row[0][0] or "g0"
        return self._gen

    def reset(self) -> None:
        """Truncate state and tables: start a new, empty generation."""
        gen = f"g{time.time_ns():020d}"
        self.spark.createDataFrame([(gen,)], "gen string").write.mode("append").parquet(
            f"{self.root}/_generations")
        self._gen = gen

    def live_root(self) -> str:
        """Folder of the live generation; committed parts live under it."""
        return f"{self.root}/{self.generation()}"

    # -- commits --------------------------------------------------------------------------
    def commits(self) -> DataFrame:
        """Committed batches; empty when nothing was committed. Errors other than a missing
        log (an unreadable log) propagate."""
        path = f"{self.live_root()}/_commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def has_commits(self) -> bool:
        return path_exists(self.spark, f"{self.live_root()}/_commits")

    def write_part(self, part: str, commit: str, df: DataFrame) -> None:
        # fingerprints are hex text, which the default codec leaves at twice its size
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.live_root()}/{part}/commit={commit}")

    def commit(self, commit: str, batches: DataFrame) -> None:
        """Mark ``batches`` (object_key, ingestion_datetime) committed by ``commit``."""
        # one small file, so that readers see all batches of a commit or none
        (batches.select(F.lit(commit).alias("commit"), "object_key", "ingestion_datetime").coalesce(1)
         .write.mode("append").parquet(f"{self.live_root()}/_commits"))

    def read_part(self, part: str, schema: T.StructType) -> DataFrame:
        """Committed rows of ``part``; empty with ``schema`` before the first commit."""
        if not self.has_commits():
            return self.spark.createDataFrame([], schema)
        commits = self.commits()
        full = T.StructType(list(schema.fields) + [T.StructField("commit", T.StringType())])
        rows = self.spark.read.schema(full).parquet(f"{self.live_root()}/{part}")
        done = commits.select("commit").distinct()
        return rows.join(done, "commit", "left_semi").drop("commit")
