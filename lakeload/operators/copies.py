"""Do two copies of the same batches hold the same rows?

Rows are digested into a tree: a leaf is a slice of one batch, and a batch's digest is the sum of its
leaves. Digests are sums, so the order of rows and the way they are stored don't matter. Only
batches whose digests differ are looked into, and only rows of leaves that differ are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 256
_SUMS = ("rows", "a", "b", "c", "d")


def _hash(values: list[str], seed: int) -> Column:
    """A 64-bit hash of a row; NULLs count, since the hash function itself skips them."""
    return F.xxhash64(F.lit(seed), *values, *(F.col(v).isNull() for v in values))


def _slice(values: list[str]) -> Column:
    return F.pmod(_hash(values, 0), F.lit(SLICES)).cast("int")


def leaf_digests(rows: DataFrame, batch: str, values: list[str]) -> DataFrame:
    """``batch, slice`` and five sums for each leaf. Keep them beside a copy, and later comparisons
    read its rows only where they differ."""
    halves = [half for seed in (1, 2) for half in (F.shiftrightunsigned(_hash(values, seed), 32), _hash(values, seed).bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = [F.count("*").alias("rows"), *(F.sum(h).alias(n) for h, n in zip(halves, _SUMS[1:]))]
    return rows.groupBy(batch, _slice(values).alias("slice")).agg(*sums)


def _differing(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """The keys under which both sides' sums differ or only one side has any."""
    signed = first.unionByName(second.select(*keys, *((-F.col(c)).alias(c) for c in _SUMS)))
    sums = signed.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in _SUMS))
    return sums.where(" OR ".join(f"{c} <> 0" for c in _SUMS)).select(*keys)


def differing_leaves(first: DataFrame, second: DataFrame, batch: str) -> DataFrame:
    """``batch, slice`` of the leaves that two copies' ``leaf_digests`` disagree on."""
    tops = [leaves.groupBy(batch).agg(*(F.sum(c).alias(c) for c in _SUMS)) for leaves in (first, second)]
    batches = _differing(*tops, [batch])
    return _differing(*(leaves.join(batches, batch, "left_semi") for leaves in (first, second)), [batch, "slice"])


def rows_of(rows: DataFrame, leaves: DataFrame, batch: str, values: list[str]) -> DataFrame:
    """The rows of a copy that lie in the given leaves."""
    return rows.select(batch, *values, _slice(values).alias("slice")).join(leaves, [batch, "slice"], "left_semi").drop("slice")


def copy_differences(first: DataFrame, second: DataFrame, leaves: DataFrame, batch: str, values: list[str], names: tuple[str, str]) -> DataFrame:
    """Rows that the copies hold in different numbers, with both numbers under ``names``."""
    sides = [rows_of(rows, leaves, batch, values).withColumn(name, F.lit(1)) for rows, name in zip((first, second), names)]
    counts = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(batch, *values).agg(
        *(F.count(name).alias(name) for name in names))
    return counts.where(F.col(names[0]) != F.col(names[1]))
