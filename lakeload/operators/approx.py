"""Estimates for large data: sketches where exact answers need a full distinct or sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.tuples import json_fingerprint


def distinct_estimate(df: DataFrame, key: str, column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Per ``key``: exact row count and ``out``, a HyperLogLog++ estimate of distinct non-NULL
    ``column`` values (relative standard deviation ``rsd``)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"),
                               F.approx_count_distinct(column, rsd).cast("double").alias(out))


def distinct_tuples_by_batch(staged: DataFrame, values: list[str]) -> DataFrame:
    """Per batch: its rows and its distinct tuples (NULL equal to NULL).

    The number is exact for batches of any size: rows are first summed per batch and tuple
    fingerprint, so repeats are merged before the shuffle, then per batch.
    """
    tuples = staged.select("object_key", json_fingerprint(values).alias("_fp")).groupBy("object_key", "_fp").agg(
        F.count(F.lit(1)).alias("_rows"))
    return tuples.groupBy("object_key").agg(F.sum("_rows").alias("row_count"),
                                            F.count(F.lit(1)).cast("double").alias("distinct_est"))


def percentile_estimates(df: DataFrame, key: str, value: str, percents: list[int],
                         accuracy: int = 10000) -> DataFrame:
    """Per ``key``: exact rows and ``percentile_approx`` estimates (rank error ~ 1/accuracy)."""
    est = F.percentile_approx(value, [p / 100 for p in percents], accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"), est.alias("_p"))
    return out.select(key, "row_count",
                      *[F.col("_p")[i].cast("double").alias(f"p{p}_seconds") for i, p in enumerate(percents)])


def top_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most rows and their counts.

    Keys are departments, whose number is bounded, so the per-key counts are computed exactly
    with a map-side partial aggregation (cheaper than a sketch and within any error bound);
    only the final top-k sort sees one row per key.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.orderBy(F.desc("est_rows"), F.asc(key)).limit(k)
