"""Stored tables in the session's catalog that grow by one partition for each commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.config import path_exists


class CommitTable:
    """A Parquet table under ``path`` that SQL finds as ``name``, with a partition ``commit`` for each commit.

    Writing a commit again replaces it, so a repeated step changes nothing. With ``buckets`` the rows
    lie in that many buckets by ``key``: joins and groupings by that column then read them where they lie,
    without a shuffle. A new session finds the partitions that earlier ones wrote.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, schema: str, key: str | None = None, buckets: int = 0):
        self.spark, self.name, self.path, self.key, self.buckets = spark, name, path, key, buckets
        self.schema = T.StructType.fromDDL(schema)
        spread = f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS" if buckets else ""
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}, `commit` BIGINT) USING parquet PARTITIONED BY (`commit`) {spread} LOCATION '{location}'")
        if path_exists(spark, path):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def write(self, commit: int, rows: DataFrame) -> None:
        """Store ``rows`` as ``commit``, in place of what it held before.

        They may come from earlier commits of this table, so they are written aside first."""
        aside = f"{self.path}.new/commit={commit}"
        rows.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("overwrite").parquet(aside)
        fresh = self.spark.read.schema(self.schema).parquet(aside)
        if self.buckets:  # a file for each bucket, not one for each bucket and task
            fresh = fresh.repartition(self.buckets, self.key)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (`commit` = {commit}) SELECT * FROM {{fresh}}", fresh=fresh)

    def rows(self, before: int | None = None) -> DataFrame:
        """The rows of all commits, or of those before ``before``."""
        stored = self.spark.table(self.name)
        return stored if before is None else stored.where(F.col("commit") < before)
