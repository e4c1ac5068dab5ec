"""Intermediate tables of the corpus jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.config import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: A written table with more rows is not sent to every task.
SENT_ROWS = 100_000


def small(written: DataFrame) -> DataFrame:
    """``written``, marked to be sent to every task if it has few rows, so that a join with it
    does not gather the rows of a frequent key in one place. With more rows Spark chooses the join."""
    return F.broadcast(written) if written.count() <= SENT_ROWS else written


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Cuts the lineage: a lost executor costs the tasks that ran on it, never the steps before.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
