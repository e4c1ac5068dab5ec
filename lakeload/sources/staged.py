"""Staged batches and the notification keys that announce them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.keys import parse_key, stamp_to_timestamp

# A staged object key: first and second path segments, the stamp, then the file name.
STAGED_KEY_PATTERN = r"^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(.*)\.csv\.parquet$"


def with_lineage(staged: DataFrame) -> DataFrame:
    """Staged rows plus zone, table_name, file_datetime and filename parsed from object_key."""
    key = F.col("object_key")
    matched = key.rlike(STAGED_KEY_PATTERN)

    def part(i: int):
        return F.when(matched, F.regexp_extract(key, STAGED_KEY_PATTERN, i))

    return staged.select("*", part(1).alias("zone"), part(2).alias("table_name"),
                         stamp_to_timestamp(part(3)).alias("file_datetime"), part(4).alias("filename"))


def key_parse(events: DataFrame) -> DataFrame:
    """Split each notification's object key (as stored, not URL-decoded) into its parts."""
    return events.select("event_id", "object_key", *parse_key(F.col("object_key")))



# DuckDB statements stating what the key parsers return.

KEY_PARSE_SQL = r"""
SELECT event_id, object_key,
       CASE WHEN regexp_matches(object_key, '(\w+)/(\w+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(\w+)\.csv\.parquet')
            THEN regexp_extract(object_key, '(\w+)/(\w+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(\w+)\.csv\.parquet', 1) END AS zone,
       CASE WHEN regexp_matches(object_key, '(\w+)/(\w+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(\w+)\.csv\.parquet')
            THEN regexp_extract(object_key, '(\w+)/(\w+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(\w+)\.csv\.parquet', 2) END AS table_name,
       try_strptime(regexp_extract(object_key, '(\w+)/(\w+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(\w+)\.csv\.parquet', 3),
                    '%Y-%m-%d_%H-%M-%S') AS file_datetime,
       CASE WHEN regexp_matches(object_key, '(\w+)/(\w+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(\w+)\.csv\.parquet')
            THEN regexp_extract(object_key, '(\w+)/(\w+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(\w+)\.csv\.parquet', 4) END AS filename
FROM object_events
"""

STAGED_SCAN_SQL = r"""
SELECT id, name, datetime, department_id, job_id, ingestion_datetime, object_key,
       CASE WHEN regexp_matches(object_key, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(.*)\.csv\.parquet$')
            THEN regexp_extract(object_key, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(.*)\.csv\.parquet$', 1) END AS zone,
       CASE WHEN regexp_matches(object_key, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(.*)\.csv\.parquet$')
            THEN regexp_extract(object_key, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(.*)\.csv\.parquet$', 2) END AS table_name,
       try_strptime(regexp_extract(object_key, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(.*)\.csv\.parquet$', 3),
                    '%Y-%m-%d_%H-%M-%S') AS file_datetime,
       CASE WHEN regexp_matches(object_key, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(.*)\.csv\.parquet$')
            THEN regexp_extract(object_key, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})_(.*)\.csv\.parquet$', 4) END AS filename
FROM staged_hires
"""
