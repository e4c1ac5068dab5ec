"""Reading the tables a job works on, under their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.specs import SPECS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` (a folder of ``<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_serving(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a serving table and cast it to its declared schema (column order included)."""
    spec = SPECS[name]
    df = read_table(spark, tables_dir, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_staged(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the staged batches of a table: declared business columns plus batch columns.

    A column missing from the files reads as NULL, as a staged object written under an older
    schema would.
    """
    spec = SPECS[name]
    df = read_table(spark, tables_dir, f"staged_{name}" if name != "hired_employees" else "staged_hires")
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in spec.schema.fields
    ]
    return df.select(*cols, F.col("ingestion_datetime").cast("timestamp_ntz"), F.col("object_key"))
