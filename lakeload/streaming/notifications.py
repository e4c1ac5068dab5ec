"""Object-store notification streams: dedupe, hourly arrivals and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.config import path_exists
from lakeload.functions.keys import parse_key
from lakeload.streaming.source import run_available


def _write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/epoch={epoch}")


def _latest_per_key(spark: SparkSession, root: str, keys: list[str], cols: list[str], schema: str) -> DataFrame:
    """Fold per-epoch update sets: for each key the row of the newest epoch."""
    try:
        updates = spark.read.schema(f"{schema}, epoch bigint").parquet(root)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), "epoch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def dedupe_notifications(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """One row per event_id with its deliveries, from an at-least-once stream.

    A streaming aggregation keyed by event_id keeps the delivery count in checkpointed state;
    each micro-batch writes the keys it updated, and the result folds the newest row per key.
    """
    agg = events.groupBy("event_id").agg(F.min("event_time").alias("event_time"),
                                         F.min("event_name").alias("event_name"),
                                         F.min("object_key").alias("object_key"),
                                         F.count(F.lit(1)).alias("deliveries"))
    run_available(agg, f"{root}/checkpoint", lambda df, eid: _write_epoch(df, f"{root}/updates", eid), "update")
    return _latest_per_key(spark, f"{root}/updates", ["event_id"], ["event_time", "event_name", "object_key",
                                                                    "deliveries"],
                           "event_id bigint, event_time timestamp, event_name string, object_key string, "
                           "deliveries bigint")


def arrivals_per_hour(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Hourly counts of created objects per table, each event counted once however often it is
    delivered and however late it arrives.

    No watermark: a late event must still be counted, so the event-id dedupe state and the hour
    counts are kept (in the state store) for the life of the query.
    """
    created = (events.dropDuplicates(["event_id"])
               .filter(F.col("event_name").startswith("ObjectCreated"))
               .select("event_time", parse_key(F.col("object_key"))[1]))
    counts = created.groupBy(F.window("event_time", "1 hour").alias("w"), "table_name").agg(
        F.count(F.lit(1)).alias("events"))
    counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "table_name", "events")
    run_available(counts, f"{root}/checkpoint", lambda df, eid: _write_epoch(df, f"{root}/updates", eid), "update")
    return _latest_per_key(spark, f"{root}/updates", ["window_start", "table_name"], ["window_end", "events"],
                           "window_start timestamp, window_end timestamp, table_name string, events bigint")


LATE_AFTER_SECONDS = 600


def late_events(batch: DataFrame, seen: DataFrame | None, max_before: F.Column | None,
                threshold_seconds: int = LATE_AFTER_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Late events of one micro-batch, in row order, and the rows it keeps.

    Keeps the first row of each event_id not seen in earlier micro-batches, then compares each
    kept row with the greatest event_time kept before it. Rows are in the order of the column
    ``place`` (file, row) if there is one, else in that of the DataFrame. The running maximum is
    computed per stretch of rows (``_part``) with a window, plus an offset per stretch from a
    window over one row per stretch, so no task holds the whole stream.
    """
    if "place" in batch.columns:
        rows = batch.select("event_id", "event_time", F.col("place").alias("_rid"),
                            F.struct("place.file", F.floor(F.col("place.row") / 1_000_000).alias("stretch")).alias("_part"))
    else:
        rows = batch.select("event_id", "event_time", F.monotonically_increasing_id().alias("_rid"))
        rows = rows.withColumn("_part", F.shiftright("_rid", 33))
    first = rows.groupBy("event_id").agg(F.min("_rid").alias("_rid"))
    kept = rows.join(first, ["event_id", "_rid"], "left_semi")
    if seen is not None:
        kept = kept.join(seen, "event_id", "left_anti")
    w_in = Window.partitionBy("_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
    local = kept.withColumn("_local", F.max("event_time").over(w_in))
    parts = kept.groupBy("_part").agg(F.max("event_time").alias("_pmax"))
    w_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.max("_pmax").over(w_parts).alias("_offset"))
    before = F.greatest("_local", "_offset", max_before) if max_before is not None else F.greatest("_local", "_offset")
    scanned = local.join(offsets, "_part").withColumn("max_seen_before", before)
    lateness = F.expr("timestampdiff(SECOND, event_time, max_seen_before)")
    return (scanned.filter(F.expr(f"timestampdiff(MICROSECOND, event_time, max_seen_before)")
                           > F.lit(threshold_seconds * 1_000_000))
            .select("event_id", "event_time", "max_seen_before", lateness.cast("long").alias("lateness_seconds")),
            kept.select("event_id", "event_time"))


def late_notifications(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Notifications more than ten minutes behind the newest event kept before them, over a
    stream read in row order; first deliveries only."""

    def handle(df: DataFrame, epoch: int) -> None:
        seen, max_before = None, None
        if path_exists(spark, f"{root}/kept"):
            # ids kept by earlier micro-batches, and the newest time among them from the small
            # per-micro-batch progress table (not a scan of every kept event)
            seen = spark.read.parquet(f"{root}/kept").filter(F.col("epoch") < epoch).select("event_id")
            max_before = (spark.read.parquet(f"{root}/progress").filter(F.col("epoch") < epoch)
                          .select(F.max("max_kept")).scalar())
        df = df.persist()
        late, kept = late_events(df, seen, max_before)
        kept.write.mode("overwrite").parquet(f"{root}/kept/epoch={epoch}")
        late.write.mode("overwrite").parquet(f"{root}/late/epoch={epoch}")
        (spark.read.parquet(f"{root}/kept/epoch={epoch}").agg(F.max("event_time").alias("max_kept"))
         .write.mode("overwrite").parquet(f"{root}/progress/epoch={epoch}"))
        df.unpersist()

    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    run_available(events.select("event_id", "event_time", place.alias("place")), f"{root}/checkpoint", handle)
    try:
        return spark.read.parquet(f"{root}/late").drop("epoch")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], "event_id bigint, event_time timestamp, max_seen_before timestamp, "
                                             "lateness_seconds bigint")
        raise
