"""Business tuples: fingerprints and batch order.

Two staged rows are "the same" when all business values are equal, NULL equal to NULL and text
compared exactly. Grouping by the value columns already has these semantics; joins and
comparisons use a fingerprint, a narrow string key that keeps the shuffle small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIRE_VALUES = ["id", "name", "datetime", "department_id", "job_id"]


def pipe_fingerprint(cols: list[str]) -> Column:
    """MD5 of the non-NULL values joined by '|', the original load's fingerprint.

    NULLs are skipped, so rows that differ only in where a NULL sits collide, and a '|' inside
    text is not escaped. Timestamps are written 'yyyy-MM-dd HH:mm:ss' plus a fraction without
    trailing zeros when it is not zero, which is Spark's timestamp-to-text cast.
    """
    return F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))


def json_fingerprint(cols: list[str]) -> Column:
    """MD5 of the values as a JSON array of text, NULL kept in place.

    Equal fingerprints mean equal tuples (hash collisions aside): a NULL only matches a NULL in
    the same position and quotes or separators inside text are escaped.
    """
    return F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in cols])))


def batch_order() -> Column:
    """Order of staged batches: upload stamp, then object key to break ties."""
    return F.struct(F.col("ingestion_datetime").alias("t"), F.col("object_key").alias("k"))
