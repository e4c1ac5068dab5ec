"""Match staged objects with the notices that announce them, as both arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.config import path_exists
from lakeload.streaming.pipelines import counted_notifications
from lakeload.streaming.source import run_available

#: An object and its notice lie at most this far apart, either way.
LIMIT = "1 hour"
#: Rows may arrive this long after newer ones of their stream. What is unmatched is reported after that.
LATENESS = "7 days"
_PAIRS = "object_key string, staged_at timestamp, notice_key string, event_id long, notified_at timestamp"


def staged_objects(staged: dict[str, DataFrame]) -> DataFrame:
    """``object_key, staged_at`` of the rows of all staged tables."""
    at = F.to_timestamp_ltz(F.date_format("ingestion_datetime", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("staged_at")
    return reduce(DataFrame.unionByName, [rows.select("object_key", at) for rows in staged.values()])


def notices(events: DataFrame) -> DataFrame:
    counted = counted_notifications(events)
    return counted.select(F.col("object_key").alias("notice_key"), "event_id", F.col("event_time").alias("notified_at"))


def match_stream(spark: SparkSession, staged: dict[str, DataFrame], events: DataFrame, root: str, limit: str = LIMIT, lateness: str = LATENESS) -> None:
    """Join both streams and append what they give to ``<root>/pairs``: matches at once, and rows
    without a counterpart as soon as none can arrive any more; while one stream is silent, they wait. A
    restart continues from the checkpoint."""
    objects = staged_objects(staged).withWatermark("staged_at", lateness).dropDuplicatesWithinWatermark(["object_key"])
    told = notices(events).withWatermark("notified_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    near = F.expr(f"object_key = notice_key AND notified_at BETWEEN staged_at - INTERVAL {limit} AND staged_at + INTERVAL {limit}")
    pairs = objects.join(told, near, "full_outer")
    run_available(pairs, f"{root}/checkpoint", lambda df, epoch: df.write.mode("overwrite").parquet(f"{root}/pairs/epoch={epoch}"))


def matched_objects(spark: SparkSession, root: str) -> DataFrame:
    """What is known so far: ``object_key, status, staged_at, event_id, notified_at``.

    An object has one row, with its first match if it has any; a notice has one if it matches no object."""
    pairs = spark.read.schema(_PAIRS).parquet(f"{root}/pairs") if path_exists(spark, f"{root}/pairs") else spark.createDataFrame([], _PAIRS)
    first = F.min(F.when(F.col("event_id").isNotNull(), F.struct("notified_at", "event_id"))).alias("first")
    objects = pairs.where("object_key IS NOT NULL").groupBy("object_key").agg(F.min("staged_at").alias("staged_at"), first)
    objects = objects.select("object_key", F.when(F.col("first").isNull(), "not_notified").otherwise("matched").alias("status"), "staged_at", "first.event_id", "first.notified_at")
    lone = pairs.where("object_key IS NULL").select(F.col("notice_key").alias("object_key"), F.lit("not_staged").alias("status"), "staged_at", "event_id", "notified_at")
    return objects.unionByName(lone)


def close_streams(spark: SparkSession, staged: dict[str, DataFrame], events: DataFrame, root: str) -> DataFrame:
    """``matched_objects`` once both streams have ended: what the join still holds back has no counterpart.

    ``staged`` and ``events`` are the streamed tables, read once more for their keys."""
    pairs = spark.read.schema(_PAIRS).parquet(f"{root}/pairs")
    objects = staged_objects(staged).groupBy("object_key").agg(F.min("staged_at").alias("staged_at"))
    quiet = objects.join(pairs.select("object_key"), "object_key", "left_anti")
    told = notices(events).dropDuplicates(["event_id"])
    unheard = told.join(pairs.select("event_id"), "event_id", "left_anti")
    quiet = quiet.withColumn("status", F.lit("not_notified"))
    unheard = unheard.withColumnRenamed("notice_key", "object_key").withColumn("status", F.lit("not_staged"))
    return matched_objects(spark, root).unionByName(quiet.unionByName(unheard, allowMissingColumns=True))
