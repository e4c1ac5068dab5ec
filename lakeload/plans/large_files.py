"""Load CSV files of any size from their storage paths: archive, parse, stage and load."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.incremental import Parent
from lakeload.plans.loads import inserted_rows, load_table
from lakeload.plans.store import LoadStore
from lakeload.sources.csvrecords import write_records
from lakeload.sources.files import STAMP, read_staged_batches, write_staged
from lakeload.sources.storage import locate
from lakeload.specs import TableSpec

#: Bytes of a file that one task copies into the archive.
ARCHIVE_PART = 256 << 20
_COPIED_AT_ONCE = 8 << 20


def list_files(spark: SparkSession, paths: str | list[str], table: str) -> DataFrame:
    """One row per file in the order of their paths: ``path, bytes, archive_key, batch, ingestion_datetime``.

    All are stamped with the current time, each a microsecond later than the one before, which is
    the order in which they load."""
    found = spark.read.format("binaryFile").load(paths)
    sizes = {re.sub(":///", ":/", path): 0 for path in found.inputFiles()}  # the rows leave empty files out
    sizes |= dict(map(tuple, found.select("_metadata.file_path", "_metadata.file_size").collect()))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    rows = [(path, size, k, now + dt.timedelta(microseconds=k)) for k, (path, size) in enumerate(sorted(sizes.items()))]
    files = spark.createDataFrame(rows, "path string, bytes long, number long, ingestion_datetime timestamp_ntz")
    stamp = F.concat(F.date_format("ingestion_datetime", STAMP), F.lit("_"), F.lpad(F.col("number").cast("string"), 6, "0"))
    return files.select("path", "bytes", F.concat(F.lit(f"uploads/{table}/"), stamp, F.lit("_"), F.element_at(F.split("path", "/"), -1)).alias("archive_key"),
                        F.concat(stamp, F.lit(f"_{table}.csv.parquet")).alias("batch"), "ingestion_datetime")


def archive_files(files: DataFrame, folder: str) -> DataFrame:
    """Copy every file byte for byte to ``<folder>/<archive_key>/<offset>`` and return the parts:
    ``archive_key, start, length``. Parts in the order of their names are the original file."""
    last = F.greatest(F.col("bytes") - 1, F.lit(0))
    parts = files.select("path", "archive_key", "bytes", F.explode(F.sequence(F.lit(0), last, F.lit(ARCHIVE_PART))).alias("start"))
    parts = parts.withColumn("length", F.least(F.lit(ARCHIVE_PART), F.col("bytes") - F.col("start")))

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                source, path = locate(part["path"])
                target, key = locate(folder)
                key = f"{key}/{part['archive_key']}"
                target.create_dir(key, recursive=True)
                left = part["length"]
                with source.open_input_file(path) as f, target.open_output_stream(f"{key}/{part['start']:020d}", compression=None) as out:
                    f.seek(part["start"])
                    while left:
                        data = f.read(min(left, _COPIED_AT_ONCE))
                        if not data:
                            raise EOFError(f"{part['path']} became shorter while it was archived")
                        out.write(data)
                        left -= len(data)
            yield batch.select(["archive_key", "start", "length"])

    return parts.repartition("archive_key", "start").mapInArrow(copy, "archive_key string, start long, length long")


def load_csv_files(spark: SparkSession, paths: str | list[str], spec: TableSpec, root: str, parents: list[Parent] | None = None) -> DataFrame:
    """Archive the files under ``root``, stage those without a bad record, and load each as one batch.

    Files load in the order of their paths. Returns the inserted rows with the ``path`` they came from. The served
    table, the refused candidates with their reasons and the load state are in ``LoadStore(<root>/load)``; the
    archive's parts are listed in ``<root>/archived``, refused files and records in ``<root>/refused``.
    """
    files = list_files(spark, paths, spec.name)
    archive_files(files, f"{root}/archive").write.parquet(f"{root}/archived")
    records = write_records(spark, paths, spec, f"{root}/records")
    records.where("reason IS NOT NULL").write.parquet(f"{root}/refused")
    refused = spark.read.parquet(f"{root}/refused").select("path").distinct()
    rows = records.join(refused, "path", "left_anti").join(files.select("path", "batch", "ingestion_datetime"), "path")
    write_staged(rows, spec.name, root, [])
    staged = read_staged_batches(spark, root, spec.name).withColumnRenamed("staged_key", "object_key")
    store = load_table(spark, LoadStore(spark, f"{root}/load"), staged, spec, parents)
    keys = files.select("path", F.concat(F.lit(f"parquets/{spec.name}/batch="), "batch").alias("object_key"))
    return inserted_rows(store, spec).join(keys, "object_key").select("path", *spec.columns)
