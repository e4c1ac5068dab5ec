"""Ingest: route, archive, parse, stamp and stage uploaded files or captured requests.

One scan of the file table, one explode of its lines, one archive write and one staged write per
table, whatever the number of files. A file is staged whole or not at all: a group-by per file
decides, and a semi-join keeps the rows of good files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.sources import files as fs
from lakeload.sources import uploads
from lakeload.specs import SPECS, UNKNOWN_TABLE

FILE_IDS = ["file_id"]


def _source_name(file_id) -> F.Column:
    text = file_id.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(12)), F.lit("0"))


def one_file_each(rows: DataFrame) -> DataFrame:
    """``rows`` with every batch in one task, and the batches spread over all cores.

    Batches are many and small, so opening their files takes longer than writing the rows; partitions
    merged by size would leave that to a few tasks. An upload fits in a table cell, so it fits in a task."""
    spark = rows.sparkSession
    return rows.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism), "batch")


def stage_good_files(lines: DataFrame, verdicts: DataFrame, received: DataFrame, root: str) -> None:
    """Write the rows of every good file as a batch of its table, stamped with when it was received."""
    for table in SPECS:
        rows = (fs.good_rows(lines, verdicts, FILE_IDS, table).join(received, "file_id")
                .withColumn("ingestion_datetime", fs.utc_wall_clock(F.col("received_at")))
                .withColumn("batch", fs.staged_batch_name(table, F.col("received_at"), _source_name(F.col("file_id")))))
        fs.write_staged(one_file_each(rows), table, root, ["file_id", "line_no"])


def ingest_files(spark: SparkSession, files: DataFrame, root: str,
                 used_archive_keys: DataFrame | None = None) -> DataFrame:
    """Archive every file, stage the good routed ones and return one manifest row per file:
    file_id, table_name, status ('unknown', 'failed' or 'staged'), rows_staged, archive_key,
    staged_key. Staged rows carry ingestion_datetime = received_at as UTC wall clock.

    ``used_archive_keys`` (column ``archive_key``) lists keys taken by earlier ingests; a file
    whose key is taken gets a suffix."""
    routed = fs.archive_keys(fs.classify(files), used=used_archive_keys)
    fs.write_archive(routed, f"{root}/archive")
    # parse once: the parsed lines feed the verdicts, three staged writes and the manifest
    fs.parsed_lines(routed, FILE_IDS).write.mode("overwrite").parquet(f"{root}/_work/lines")
    lines = spark.read.parquet(f"{root}/_work/lines")
    verdicts = fs.file_verdicts(routed, lines, FILE_IDS)
    stage_good_files(lines, verdicts, routed.select("file_id", "received_at"), root)
    staged = None
    for table in SPECS:
        part = (fs.read_staged_batches(spark, root, table, "file_id bigint, line_no bigint")
                .groupBy("file_id", "staged_key").agg(F.count(F.lit(1)).alias("rows_staged")))
        staged = part if staged is None else staged.unionByName(part)
    manifest = (routed.select("file_id", "table_name", "archive_key")
                .join(verdicts.select("file_id", "good"), "file_id", "left")
                .join(staged, "file_id", "left"))
    status = (F.when(F.col("table_name") == UNKNOWN_TABLE, "unknown")
              .when(F.col("staged_key").isNotNull(), "staged").otherwise("failed"))
    return manifest.select("file_id", "table_name", status.alias("status"),
                           F.coalesce("rows_staged", F.lit(0)).cast("long").alias("rows_staged"),
                           "archive_key", "staged_key")


def staged_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Staged batches written by an ingest, as staged tables (values, ingestion_datetime,
    object_key) ready for the loads."""
    out = {}
    for table, spec in SPECS.items():
        df = fs.read_staged_batches(spark, root, table, "file_id bigint, line_no bigint")
        out[table] = df.select(*spec.columns, "ingestion_datetime", F.col("staged_key").alias("object_key"))
    return out


def _request_parts(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """All parts of the requests, taken apart once and read back by every later step."""
    parts = uploads.all_parts(requests)
    parts.write.mode("overwrite").parquet(f"{root}/_work/parts")
    return spark.read.schema(parts.schema).parquet(f"{root}/_work/parts")


def archive_request_parts(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """Archive every file part of readable requests (content type, boundary and base64 in order),
    bytes and content type unchanged, and read the archive back. Nothing is parsed."""
    named = fs.classify(_request_parts(spark, requests, root).filter(F.col("filename").isNotNull()))
    parts = fs.archive_keys(named, uploads.PART_IDS)
    parts.write.mode("overwrite").partitionBy("table_name").parquet(f"{root}/archive")
    return spark.read.schema(parts.schema).parquet(f"{root}/archive")


def ingest_requests(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """Archive the file parts of readable requests, then validate the requests, stage the file parts of accepted requests, and return one row
    per request: request_id, status, reason, files_staged, rows_staged."""
    parts = archive_request_parts(spark, requests, root)
    # parse and judge once: lines and verdicts feed the requests' verdicts, three staged writes and their counts
    ids = uploads.PART_IDS
    fs.parsed_lines(parts, ids).drop("line").write.mode("overwrite").parquet(f"{root}/_work/lines")
    lines = spark.read.parquet(f"{root}/_work/lines")
    fs.file_verdicts(parts, lines, ids).write.mode("overwrite").parquet(f"{root}/_work/part_verdicts")
    verdicts = spark.read.parquet(f"{root}/_work/part_verdicts")
    uploads.validate(requests, spark.read.parquet(f"{root}/_work/parts"), verdicts).write.mode("overwrite").parquet(f"{root}/_work/verdict")
    verdict = spark.read.parquet(f"{root}/_work/verdict")
    accepted = verdict.filter(F.col("status") == 200).select("request_id")
    meta = parts.select(*ids, "received_at").join(accepted, "request_id", "left_semi")
    source = F.concat(F.lit("r"), F.col("request_id").cast("string"), F.lit("p"), F.col("part_no").cast("string"))
    batches = {table: fs.staged_batch_name(table, F.col("received_at"), source) for table in SPECS}
    for table, batch in batches.items():
        rows = (fs.good_rows(lines, verdicts, ids, table).join(meta, ids)
                .withColumn("ingestion_datetime", fs.utc_wall_clock(F.col("received_at")))
                .withColumn("batch", batch))
        fs.write_staged(one_file_each(rows), table, root, ["request_id", "part_no", "line_no"])
    # lines are counted before they are joined: one row per part, for all tables together
    counts = lines.groupBy(*ids, "table_name").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.join(verdicts.filter("good").select(*ids, "table_name"), [*ids, "table_name"], "left_semi").join(meta, ids)
    batch = F.coalesce(*(F.when(F.col("table_name") == table, name) for table, name in batches.items()))
    staged = counts.groupBy("request_id").agg(F.countDistinct(batch).alias("files_staged"), F.sum("rows").alias("rows_staged"))
    return (verdict.join(staged, "request_id", "left")
            .select("request_id", "status", "reason",
                    F.coalesce("files_staged", F.lit(0)).cast("int").alias("files_staged"),
                    F.coalesce("rows_staged", F.lit(0)).cast("long").alias("rows_staged")))
