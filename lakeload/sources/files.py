"""Uploaded files: routing, CSV parsing with rejects, raw archive and staged Parquet batches.

Input is a table of files (``file_id``, ``filename``, ``received_at``, ``content_type``,
``content``). Every step is one distributed pass over that table or its exploded lines; no file
is handled by a driver loop, and each output (archive, staged batches) is one write job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.csvtext import parse_lines, text_lines
from lakeload.specs import SPECS, UNKNOWN_TABLE

STAMP = "yyyy-MM-dd_HH-mm-ss"


def route(filename: Column) -> Column:
    """Target table of a file name: exact, case-sensitive '<table>.csv', else 'unknowns'."""
    expr = F.when(F.lit(False), F.lit(None))
    for spec in SPECS.values():
        expr = expr.when(filename == F.lit(spec.filename), F.lit(spec.name))
    return expr.otherwise(F.lit(UNKNOWN_TABLE))


def classify(files: DataFrame) -> DataFrame:
    return files.withColumn("table_name", route(F.col("filename")))


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP instant as UTC wall clock (TIMESTAMP_NTZ)."""
    return F.to_utc_timestamp(ts, F.current_timezone()).cast("timestamp_ntz")


def parsed_lines(files: DataFrame, id_cols: list[str]) -> DataFrame:
    """Every non-empty line of routed files, parsed against its table's schema.

    Returns ``id_cols``, table_name, line_no, line, the union of the tables' typed columns
    (NULL where a table lacks a column) and ``reason`` (NULL for a good line). All tables are
    parsed together.
    """
    routed = files.filter(F.col("table_name") != UNKNOWN_TABLE)
    lines = text_lines(routed.select(*id_cols, "table_name", "content")).drop("content")
    lines = lines.filter(F.col("line") != "")
    # departments and jobs have the first two columns of hires: an id and a text
    width = F.when(F.col("table_name") == "hired_employees", len(SPECS["hired_employees"].columns)).otherwise(len(SPECS["jobs"].columns))
    parsed = parse_lines(lines, SPECS["hired_employees"].schema, width)
    return parsed.select(*id_cols, "table_name", "line_no", "line", *SPECS["hired_employees"].columns, "reason")


def file_verdicts(files: DataFrame, lines: DataFrame, id_cols: list[str]) -> DataFrame:
    """Per routed file: ``line_count`` (non-empty lines), ``bad_lines`` and ``good`` (at least one
    line and no bad line)."""
    per_file = lines.groupBy(*id_cols).agg(F.count(F.lit(1)).alias("line_count"),
                                           F.count_if(F.col("reason").isNotNull()).alias("bad_lines"))
    routed = files.filter(F.col("table_name") != UNKNOWN_TABLE).select(*id_cols, "table_name")
    return (routed.join(per_file, id_cols, "left")
            .select(*id_cols, "table_name",
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                    F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"))
            .withColumn("good", (F.col("line_count") > 0) & (F.col("bad_lines") == 0)))


def good_rows(lines: DataFrame, verdicts: DataFrame, id_cols: list[str], table: str) -> DataFrame:
    """Typed rows of the good files of ``table`` (a file with any bad line yields nothing)."""
    good = verdicts.filter(F.col("good") & (F.col("table_name") == table)).select(*id_cols)
    spec = SPECS[table]
    rows = lines.filter(F.col("table_name") == table).join(good, id_cols, "left_semi")
    renamed = [F.col("name").alias(spec.text_column) if c == spec.text_column else F.col(c) for c in spec.columns]
    return rows.select(*id_cols, "line_no", *renamed)


def rejects(lines: DataFrame, verdicts: DataFrame, id_cols: list[str]) -> DataFrame:
    """Bad lines with their reason, plus one 'empty_file' row (line 0) per file with no line."""
    bad = lines.filter(F.col("reason").isNotNull()).select(*id_cols, "line_no", "line", "reason")
    empty = verdicts.filter(F.col("line_count") == 0).select(
        *id_cols, F.lit(0).cast("long").alias("line_no"), F.lit("").alias("line"), F.lit("empty_file").alias("reason"))
    return bad.unionByName(empty)


def archive_keys(files: DataFrame, id_cols: Sequence[str] = ("file_id",), used: DataFrame | None = None) -> DataFrame:
    """Add ``archive_key`` = 'uploads/<table>/<received_at UTC stamp>_<filename>'.

    Of files that would share a key the one with the smallest id keeps it, unless it is among the
    ``archive_key`` of ``used``. The others get a suffix of dots and their id. It has more dots in a row
    than any key, so no file name can make up another file's suffixed key.
    """
    base = F.concat(F.lit("uploads/"), F.col("table_name"), F.lit("/"),
                    F.date_format(utc_wall_clock(F.col("received_at")), STAMP), F.lit("_"), F.col("filename"))
    keyed = files.withColumn("_base", base).withColumn("_id", F.struct(*id_cols))
    # only the few keys that several files would share are joined back to the files' content
    shared = keyed.groupBy("_base").agg(F.min("_id").alias("_owner"), F.count(F.lit(1)).alias("_files")).filter("_files > 1")
    keyed = keyed.join(shared, "_base", "left")
    keeps, names = F.coalesce(F.col("_id") == F.col("_owner"), F.lit(True)), files.select(base.alias("key"))
    if used is not None:
        taken = used.select(F.col("archive_key").alias("_taken")).distinct()
        keyed = keyed.join(taken, keyed["_base"] == taken["_taken"], "left")
        keeps, names = keeps & F.col("_taken").isNull(), names.union(taken)
    runs = F.transform(F.regexp_extract_all("key", F.lit(r"\.+"), 0), F.length)
    longest = names.select(F.coalesce(F.max(F.array_max(runs)), F.lit(0))).scalar()
    suffix = F.concat(F.repeat(F.lit("."), longest + 1), F.concat_ws(".", *id_cols))
    return (keyed.withColumn("archive_key", F.when(keeps, F.col("_base")).otherwise(F.concat("_base", suffix)))
            .drop("_base", "_id", "_owner", "_files", "_taken"))


def write_archive(files: DataFrame, path: str) -> None:
    """Store original bytes and content type of every file under its archive key, partitioned
    by table. The folder belongs to one ingest run, so a rerun (a replayed micro-batch)
    replaces it instead of archiving a file twice."""
    (files.select("archive_key", "table_name", "content_type", "content")
     .write.mode("overwrite").partitionBy("table_name").parquet(path))


def staged_batch_name(table: str, received_at: Column, source: Column) -> Column:
    """'<UTC stamp>_<source>_<table>.csv.parquet': one staged batch per source file."""
    return F.concat(F.date_format(utc_wall_clock(received_at), STAMP), F.lit("_"), source,
                    F.lit(f"_{table}.csv.parquet"))


def write_staged(rows: DataFrame, table: str, root: str, extra: list[str]) -> None:
    """Write typed rows as one Snappy Parquet batch per source file under
    ``<root>/parquets/<table>/batch=<batch name>`` (replacing what a rerun of the same ingest
    wrote). Tasks put their own files in place, since one process would take long to move those of
    many batches; readers come after the whole write."""
    spec = SPECS[table]
    (rows.select(*spec.columns, "ingestion_datetime", *extra, "batch")
     .write.mode("overwrite").option("compression", "snappy").option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("batch")
     .parquet(f"{root}/parquets/{table}"))


def read_staged_batches(spark, root: str, table: str, extra_schema: str = "") -> DataFrame:
    """Staged batches written by ``write_staged`` with their ``staged_key``, their folder under ``root``."""
    spec = SPECS[table]
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields)
    schema = f"{cols}, ingestion_datetime timestamp_ntz{', ' + extra_schema if extra_schema else ''}, batch string"
    try:
        df = spark.read.schema(schema).parquet(f"{root}/parquets/{table}")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema).withColumn("staged_key", F.lit(None).cast("string"))
        raise
    return df.withColumn("staged_key", F.concat(F.lit(f"parquets/{table}/batch="), F.col("batch")))


# DuckDB statements stating what routing and the unknown-file summary return.

FILE_CLASSIFY_SQL = """
SELECT file_id, filename,
       CASE filename WHEN 'hired_employees.csv' THEN 'hired_employees' WHEN 'departments.csv' THEN 'departments'
                     WHEN 'jobs.csv' THEN 'jobs' ELSE 'unknowns' END AS table_name
FROM upload_files
"""

UNKNOWN_FILES_SQL = """
SELECT filename, count(*) AS files, CAST(sum(octet_length(content)) AS BIGINT) AS bytes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM upload_files
WHERE filename NOT IN ('hired_employees.csv', 'departments.csv', 'jobs.csv')
GROUP BY filename
"""
