"""Metrics of any period from one small summary for each staged batch.

A summary holds the number of rows, a HyperLogLog sketch of the distinct tuples and a KLL sketch of the
lags from hire to upload. Sketches merge in any order, so a period is answered from the summaries of its batches
and a tuple sent in several of them counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.tuples import json_fingerprint

#: Standard error of a distinct count: 1.04 / sqrt(2 ** 14), or 0.8 %.
DISTINCT_BITS = 14
#: Keeps ranks within about 0.3 % of the lags.
LAG_ITEMS = 1000
PERIODS = ("month", "quarter", "year")


def batch_summaries(staged: DataFrame, values: list[str]) -> DataFrame:
    """One summary per batch of ``staged``; lags are those of hires dated no later than their upload."""
    lag = F.when(F.col("datetime") <= F.col("ingestion_datetime"), F.expr("timestampdiff(SECOND, datetime, ingestion_datetime)"))
    return staged.withColumn("lag", lag.cast("long")).groupBy("object_key", "ingestion_datetime").agg(
        F.count("*").alias("row_count"), F.hll_sketch_agg(json_fingerprint(values), DISTINCT_BITS).alias("tuples"),
        F.count("lag").alias("lag_count"), F.kll_sketch_agg_bigint("lag", LAG_ITEMS).alias("lags"))


def period_metrics(summaries: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Rows, estimated distinct tuples and estimated lag percentiles of every month, quarter and year."""
    starts = F.array(*(F.struct(F.lit(p).alias("period_type"), F.to_date(F.date_trunc(p, "ingestion_datetime")).alias("period_start")) for p in PERIODS))
    merged = summaries.withColumn("period", F.explode(starts)).groupBy("period.period_type", "period.period_start").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("tuples").alias("tuples"),
        F.sum("lag_count").alias("lag_count"), F.kll_merge_agg_bigint("lags", LAG_ITEMS).alias("lags"))
    return merged.select(
        "period_type", "period_start", "row_count", F.hll_sketch_estimate("tuples").cast("double").alias("distinct_est"),
        *(F.when(F.col("lag_count") > 0, F.kll_sketch_get_quantile_bigint("lags", F.lit(p / 100))).cast("double").alias(f"p{p}_seconds") for p in percents))
