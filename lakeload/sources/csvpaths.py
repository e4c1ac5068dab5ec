"""CSV files of any size, read from their storage paths.

A large file is split over many tasks at its line ends, so it never has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.csvtext import parse_fields
from lakeload.specs import TableSpec


def stage_csv_paths(spark: SparkSession, paths: str | list[str], spec: TableSpec, root: str) -> DataFrame:
    """Parse headerless CSV files of one table, stage the rows of the good ones as Parquet under
    ``root`` and read them back with the ``path`` they came from.

    The line rules are those of ``functions.csvtext``. A file with any bad line is refused whole;
    ``<root>/lines`` keeps its lines with the reason. Empty files give no rows.
    """
    text = spark.read.text(paths, lineSep="\n").select(  # the reader drops a file's byte-order mark
        F.col("_metadata.file_path").alias("path"), F.regexp_replace("value", r"\r\z", "").alias("line"))
    parsed = text.where("line <> ''").select("path", "line", *parse_fields(spec.schema))
    parsed.write.parquet(f"{root}/lines")
    lines = spark.read.schema(parsed.schema).parquet(f"{root}/lines")
    refused = lines.where("reason IS NOT NULL").select("path").distinct()
    rows = lines.join(refused, "path", "left_anti").select("path", *spec.columns)
    rows.write.parquet(f"{root}/staged")
    return spark.read.schema(rows.schema).parquet(f"{root}/staged")
