"""Streaming reads of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """``<tables_dir>/<name>.parquet``, a single file or a folder of part files, as a stream."""
    folder = tables_dir.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(f"{folder}/{name}.parquet").schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name}[.]parquet")  # as a pattern, since a stream takes no single file


def run_available(query_builder, checkpoint: str, fn, output_mode: str = "append") -> None:
    """Process everything available now through ``fn(batch_df, batch_id)`` and stop."""
    q = (query_builder.writeStream.outputMode(output_mode).foreachBatch(fn)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
