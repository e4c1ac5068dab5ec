"""An archive that stores each distinct content once, however often it is sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.config import path_exists

ITEM = ["source", "source_id", "part_no"]
_CONTENTS = "content_key string, content binary, run string"
_MANIFEST = "source string, source_id long, part_no int, received_at timestamp, content_key string, bytes long, run string"


class ContentArchive:
    """``contents`` holds every distinct content under its SHA-256, ``manifest`` every item that was sent.

    Each run writes its own folders, contents first. A repeated run replaces them, and what a run
    left without a manifest is not counted as stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, part: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{part}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}")

    def add(self, items: DataFrame, run: str) -> None:
        """Archive ``source, source_id, part_no, received_at, content``. Of equal contents one is written,
        and none that an earlier run stored; contents are only shuffled when they are written."""
        keyed = items.withColumn("content_key", F.sha2("content", 256))
        stored = self.manifest().where(F.col("run") != run).select("content_key")
        owners = keyed.groupBy("content_key").agg(F.min(F.struct(*ITEM)).alias("owner")).join(stored, "content_key", "left_anti")
        fresh = keyed.join(owners.select("owner.*"), ITEM, "left_semi")
        fresh.select("content_key", "content").write.mode("overwrite").parquet(f"{self.root}/contents/run={run}")
        manifest = keyed.select(*ITEM, "received_at", "content_key", F.octet_length("content").cast("long").alias("bytes"))
        manifest.write.mode("overwrite").parquet(f"{self.root}/manifest/run={run}")

    def contents(self) -> DataFrame:
        """``content_key, content`` of all finished runs."""
        runs = self.manifest().select("run").distinct()
        return self._read("contents", _CONTENTS).join(runs, "run", "left_semi").drop("run")

    def manifest(self) -> DataFrame:
        return self._read("manifest", _MANIFEST)

    def items(self) -> DataFrame:
        """Every archived item with the number of ``copies`` of its content and when the first was received."""
        copies = self.manifest().groupBy("content_key").agg(F.count("*").alias("copies"), F.min("received_at").alias("first_received"))
        return self.manifest().drop("run").join(copies, "content_key").select(*ITEM, "received_at", "content_key", "bytes", "copies", "first_received")
