"""Ordered scans that stay distributed: running totals and dense sequence numbers.

A window with an ORDER BY but no PARTITION BY runs in a single task. These helpers split the
order into buckets (for example the calendar day of a batch): each bucket is scanned in its own
task and a bucket's offset comes from a window over one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, value: str, order: list[Column | str], bucket: Column,
                out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows up to (``inclusive``) or before this one.

    ``bucket`` must be monotone in ``order`` (every row of an earlier bucket sorts first).
    """
    df = df.withColumn("_bucket", bucket)
    end = 0 if inclusive else -1
    w_local = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_local", F.coalesce(F.sum(value).over(w_local), F.lit(0)))
    totals = df.groupBy("_bucket").agg(F.sum(value).alias("_btotal"))
    w_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_btotal").over(w_bucket), F.lit(0)).alias("_offset"))
    return (local.join(offsets, "_bucket")
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def sequence_number(df: DataFrame, order: list[Column | str], bucket: Column, out: str) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (rows must be distinct in ``order``)."""
    return running_sum(df.withColumn("_one", F.lit(1)), "_one", order, bucket, out).drop("_one")


def smallest_per_group(df: DataFrame, group: str, order: str, n: int, salt_buckets: int = 64) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` per ``group`` (ties broken by ``order`` only).

    A group can be huge (a bulk backfill batch), so rows are first ranked inside
    (group, hash(order) mod ``salt_buckets``) sub-groups, keeping at most ``n`` per sub-group,
    and only those candidates are ranked per group.
    """
    salt = F.pmod(F.xxhash64(order), F.lit(salt_buckets))
    w1 = Window.partitionBy(group, "_salt").orderBy(order)
    w2 = Window.partitionBy(group).orderBy(order)
    return (df.withColumn("_salt", salt)
            .withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= n)
            .withColumn("_r2", F.row_number().over(w2)).filter(F.col("_r2") <= n)
            .drop("_salt", "_r1", "_r2"))
