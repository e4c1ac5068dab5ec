"""Object keys of the lake: '<zone>/<table>/<yyyy-MM-dd_HH-mm-ss>_<name>.csv.parquet'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# zone, table and name are runs of word characters; the stamp is the upload second.
KEY_PATTERN = r"(\w+)/(\w+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(\w+)\.csv\.parquet"
STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def stamp_to_timestamp(stamp: Column) -> Column:
    """Parse an upload stamp as TIMESTAMP_NTZ; NULL when it is not a valid date-time."""
    return F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT)).cast("timestamp_ntz")


def parse_key(key: Column, pattern: str = KEY_PATTERN) -> list[Column]:
    """zone, table_name, file_datetime and filename of the first match of ``pattern`` in ``key``.

    All four are NULL when the key does not match (never empty strings).
    """
    matched = key.rlike(pattern)

    def part(i: int) -> Column:
        return F.when(matched, F.regexp_extract(key, pattern, i))

    return [part(1).alias("zone"), part(2).alias("table_name"),
            stamp_to_timestamp(part(3)).alias("file_datetime"), part(4).alias("filename")]
