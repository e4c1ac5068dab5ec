"""Analyses of staged batches: repeats, re-sends, first sightings, versions and lateness.

Every function takes staged rows (business ``values`` plus ``ingestion_datetime`` and
``object_key``). Batches are ordered by ``(ingestion_datetime, object_key)`` and numbered once
(``batch_numbers``: one row per batch, numbered per upload day), so "earliest" and "latest" batch
are min/max of a long, which hash aggregation handles; min/max of a (time, key) struct would force
sort-based aggregation of every row. Where "earlier" is defined by upload time alone (delta rows,
batch audit) the minimum upload time per tuple is used directly. Tuples are grouped by their value columns (NULL equal to
NULL) and joined on a JSON fingerprint. All plans are group-bys with map-side partial
aggregation followed by joins on narrow keys or windows over small per-key partitions, so one hot
tuple, id or batch never holds a task's whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.tuples import json_fingerprint
from lakeload.operators.scan import sequence_number


def batch_numbers(staged: DataFrame) -> DataFrame:
    """object_key -> ``_b``: 1, 2, ... in batch order (upload time, then key)."""
    batches = staged.groupBy("object_key").agg(F.max("ingestion_datetime").alias("_t"))
    return sequence_number(batches, ["_t", "object_key"], F.to_date("_t"), "_b").select("object_key", "_b")


def with_batch_number(staged: DataFrame) -> DataFrame:
    return staged.join(batch_numbers(staged), "object_key")


def duplicate_rows(staged: DataFrame, values: list[str]) -> DataFrame:
    """(object_key, tuple) occurring two or more times inside its batch, with the copies."""
    return (staged.groupBy("object_key", *values).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("object_key", *values, "copies"))


def delta_rows(staged: DataFrame, values: list[str]) -> DataFrame:
    """Rows whose tuple occurs in no batch with an earlier upload time; repeats inside the
    batch kept. The earliest time per tuple is a hash aggregate of a timestamp."""
    rows = staged.withColumn("_fp", json_fingerprint(values))
    first = rows.groupBy("_fp").agg(F.min("ingestion_datetime").alias("_first_t"))
    return (rows.join(first, "_fp").filter(F.col("ingestion_datetime") == F.col("_first_t"))
            .select("object_key", *values))


def _batch_tuples(staged: DataFrame, values: list[str], key: str = "id") -> DataFrame:
    """One row per (batch, distinct tuple): ``_fp``, ``_copies`` and ``_null_ids`` (copies without a key)."""
    return (staged.withColumn("_fp", json_fingerprint(values))
            .groupBy("object_key", "ingestion_datetime", "_fp")
            .agg(F.count(F.lit(1)).alias("_copies"), F.count_if(F.col(key).isNull()).alias("_null_ids")))


def resent_batches(staged: DataFrame, values: list[str]) -> DataFrame:
    """Batches whose every distinct tuple already occurred in an earlier batch, with the
    sorted object keys of the batches where those tuples first occurred."""
    sightings = Window.partitionBy("_fp").orderBy("ingestion_datetime", "object_key")  # a row per batch at most
    tuples = _batch_tuples(staged.filter(F.col("object_key").isNotNull()), values).withColumn(
        "_first_key", F.first("object_key").over(sightings))
    per_batch = tuples.groupBy("object_key").agg(
        F.sum("_copies").alias("row_count"),
        F.count_if(F.col("_first_key") == F.col("object_key")).alias("_new"),
        F.array_sort(F.collect_set("_first_key")).alias("sources"))
    return per_batch.filter(F.col("_new") == 0).select("object_key", "row_count", "sources")


def batch_audit(staged: DataFrame, values: list[str], table_name: str, key: str = "id") -> DataFrame:
    """Per batch: rows, distinct tuples, repeats, tuples also present in a batch with an earlier
    upload time, new tuples and rows with a NULL key."""
    first = F.min("ingestion_datetime").over(Window.partitionBy("_fp"))
    tuples = _batch_tuples(staged.filter(F.col("object_key").isNotNull()), values, key).withColumn("_first_t", first)
    counts = tuples.groupBy("object_key").agg(
        F.max("ingestion_datetime").alias("ingestion_datetime"),
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_first_t") < F.col("ingestion_datetime")).alias("seen_before"),
        F.sum("_null_ids").alias("null_ids"))
    return counts.select(
        F.lit(table_name).alias("table_name"), "object_key", "ingestion_datetime", "row_count",
        "distinct_rows", (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "seen_before", (F.col("distinct_rows") - F.col("seen_before")).alias("new_tuples"), "null_ids")


def _changed(c: str):
    """Values of ``c`` are not all equal across a group's rows; NULL counts as a value."""
    some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
    return F.coalesce(F.min(c) != F.max(c), F.lit(False)) | some_null


def key_conflicts(staged: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Keys arriving with two or more distinct attribute tuples across batches, the tuples'
    first and last sighting and which attributes change."""
    tuples = (staged.filter(F.col(key).isNotNull())
              .groupBy(key, *attrs).agg(F.min("ingestion_datetime").alias("_first"),
                                        F.max("ingestion_datetime").alias("_last")))
    per_key = tuples.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        *[_changed(c).alias("_chg_" + c) for c in attrs])
    changed = F.array_compact(F.array(*[F.when(F.col("_chg_" + c), F.lit(c)) for c in attrs]))
    return (per_key.filter(F.col("versions") >= 2)
            .select(key, "versions", "first_seen", "last_seen", changed.alias("changed_columns")))


def change_history(staged: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Versions of each key across batches with validity intervals.

    A batch holding several distinct tuples for a key is skipped for that key; an unchanged
    re-send starts no version; returning to an older tuple starts a new one.
    """
    per_batch = (staged.filter(F.col(key).isNotNull())
                 .select(key, "object_key", "ingestion_datetime", *attrs).distinct()
                 .groupBy(key, "object_key", "ingestion_datetime")
                 .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*attrs)).alias("_t"))
                 .filter(F.col("_n") == 1)
                 .withColumn("_fp", json_fingerprint([f"_t.{c}" for c in attrs])))
    w = Window.partitionBy(key).orderBy("ingestion_datetime", "object_key")
    prev = F.lag("_fp").over(w)
    starts = (per_batch.withColumn("_start", prev.isNull() | (prev != F.col("_fp")))
              .filter("_start"))
    w2 = Window.partitionBy(key).orderBy("ingestion_datetime", "object_key")
    return starts.select(
        key, F.row_number().over(w2).alias("version"), *[F.col(f"_t.{c}").alias(c) for c in attrs],
        F.col("ingestion_datetime").alias("valid_from"),
        F.lead("ingestion_datetime").over(w2).alias("valid_to"),
        F.lead("ingestion_datetime").over(w2).isNull().alias("is_current"))


def renames(staged: DataFrame, key: str, name: str, table_name: str) -> DataFrame:
    """Keys whose name takes two or more values (NULL a value), one row per value with its
    first and last sighting and whether it occurs in the latest batch holding the key."""
    values = (with_batch_number(staged.filter(F.col(key).isNotNull()))
              .groupBy(key, name).agg(F.min("ingestion_datetime").alias("first_seen"),
                                      F.max("ingestion_datetime").alias("last_seen"),
                                      F.max("_b").alias("_last")))
    w = Window.partitionBy(key)
    return (values.withColumn("_names", F.count(F.lit(1)).over(w))
            .withColumn("_latest", F.max("_last").over(w))
            .filter(F.col("_names") >= 2)
            .select(F.lit(table_name).alias("table_name"), key, F.col(name).alias("name"),
                    "first_seen", "last_seen", (F.col("_last") == F.col("_latest")).alias("is_latest")))


LATE_SECONDS = 365 * 86400


def late_rows_by_batch(staged: DataFrame) -> DataFrame:
    """Per batch: rows, rows more than 365 days late, rows dated after the upload, undated rows
    and the largest whole number of days between hire and upload."""
    lag_us = F.expr("timestampdiff(MICROSECOND, datetime, ingestion_datetime)")
    not_future = F.col("datetime") <= F.col("ingestion_datetime")
    return staged.groupBy("object_key").agg(
        F.max("ingestion_datetime").alias("ingestion_datetime"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(lag_us > F.lit(LATE_SECONDS * 1_000_000)).alias("late_rows"),
        F.count_if(F.col("datetime") > F.col("ingestion_datetime")).alias("future_rows"),
        F.count_if(F.col("datetime").isNull()).alias("null_datetime"),
        F.max(F.when(not_future, F.expr("timestampdiff(DAY, datetime, ingestion_datetime)"))).cast("long")
        .alias("max_lag_days"))


def lag_seconds(staged: DataFrame) -> DataFrame:
    """Rows dated no later than their upload with ``lag`` = whole seconds from hire to upload."""
    return (staged.filter(F.col("datetime").isNotNull() & (F.col("datetime") <= F.col("ingestion_datetime")))
            .withColumn("lag", F.expr("timestampdiff(SECOND, datetime, ingestion_datetime)").cast("long")))


def exact_percentiles(df: DataFrame, key: str, value: str, percents: list[int],
                      bucket_width: int = 3600) -> DataFrame:
    """Nearest-rank percentiles per ``key``: the smallest value v such that at least p% of the
    group's values are <= v (``row_count`` is the group's size).

    Exact, and no task ranks a whole group: values are counted per (key, value) with map-side
    partial aggregation, then per (key, bucket of ``bucket_width``) to find, for each p, the
    bucket holding the target rank (a window over one row per bucket); only the values of those
    buckets are then ranked (a window over at most ``bucket_width`` distinct values).
    """
    counts = (df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_bk", F.floor(F.col(value) / bucket_width)))
    coarse = counts.groupBy(key, "_bk").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(key).orderBy("_bk").rowsBetween(Window.unboundedPreceding, 0)
    coarse = (coarse.withColumn("_cum", F.sum("_bc").over(w))
              .withColumn("_n", F.sum("_bc").over(Window.partitionBy(key))))
    # per p, rank k = ceil(p * n / 100): the first bucket reaching it and the rank left inside
    def target(p: int):
        k = F.expr(f"(_n * {p} + 99) div 100")
        return F.min(F.when(F.col("_cum") >= k, F.struct(
            F.col("_bk").alias("_tbk"), (k - (F.col("_cum") - F.col("_bc"))).alias("_rem")))).alias(f"_t{p}")

    found = coarse.groupBy(key).agg(F.max("_n").alias("_n"), *[target(p) for p in percents])
    per_p = F.array(*[F.struct(F.lit(p).alias("_p"), F.col(f"_t{p}._tbk").alias("_tbk"),
                               F.col(f"_t{p}._rem").alias("_rem")) for p in percents])
    targets = (found.select(F.col(key).alias("_tk"), "_n", F.explode(per_p).alias("_x"))
               .select("_tk", "_n", "_x._p", "_x._tbk", "_x._rem"))
    fine = counts.join(targets, F.col(key).eqNullSafe(F.col("_tk")) & (F.col("_bk") == F.col("_tbk")))
    fine = fine.select(key, "_p", value, "_c", "_rem", "_n")
    w2 = Window.partitionBy(key, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = (fine.withColumn("_cum2", F.sum("_c").over(w2))
              .groupBy(key, "_p").agg(F.min(F.when(F.col("_cum2") >= F.col("_rem"), F.col(value))).alias("_v"),
                                      F.max("_n").alias("_n")))
    return picked.groupBy(key).agg(
        F.max("_n").cast("long").alias("row_count"),
        *[F.max(F.when(F.col("_p") == p, F.col("_v"))).alias(f"p{p}_seconds") for p in percents])


def replace_mode_delta(staged: DataFrame, values: list[str], fingerprint) -> DataFrame:
    """The original forgetting load: each batch is compared only with the previous batch's delta.

    For one fingerprint the recurrence only looks at consecutive batches holding it: in a run of
    consecutive batches the fingerprint enters the 1st, 3rd, 5th ... delta. So batches get a
    dense sequence number and each fingerprint's runs are found with a window over its batches.
    """
    rows = staged.withColumn("md5", fingerprint(values))
    batches = staged.groupBy("object_key").agg(F.max("ingestion_datetime").alias("_t"))
    batches = sequence_number(batches, ["_t", "object_key"], F.to_date("_t"), "_seq").select("object_key", "_seq")
    seen = rows.select("md5", "object_key").distinct().join(batches, "object_key")
    w = Window.partitionBy("md5").orderBy("_seq")
    run_start = F.when(F.lag("_seq").over(w) != F.col("_seq") - 1, F.col("_seq")).when(
        F.lag("_seq").over(w).isNull(), F.col("_seq"))
    marked = seen.withColumn("_start", run_start).withColumn(
        "_run_start", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    keep = marked.filter(((F.col("_seq") - F.col("_run_start")) % 2) == 0).select("md5", "object_key", "_seq")
    return rows.join(keep, ["md5", "object_key"]).select("object_key", *values, "md5", "_seq")


# DuckDB statements stating what the analyses above return, over views named after the tables
# (staged_hires, staged_departments, staged_jobs); tests compare the DataFrame plans with them.

DELTA_ROWS_SQL = """
WITH t AS (
  SELECT *, min(ingestion_datetime) OVER (
    PARTITION BY id, name, datetime, department_id, job_id) AS first_t
  FROM staged_hires
)
SELECT object_key, id, name, datetime, department_id, job_id
FROM t WHERE ingestion_datetime = first_t
"""

DUPLICATE_ROWS_SQL = """
SELECT object_key, id, name, datetime, department_id, job_id, count(*) AS copies
FROM staged_hires GROUP BY ALL HAVING count(*) >= 2
"""

LATE_HIRES_BY_BATCH_SQL = """
SELECT object_key, max(ingestion_datetime) AS ingestion_datetime, count(*) AS row_count,
       count_if(date_diff('microsecond', datetime, ingestion_datetime) > CAST(365 * 86400 AS BIGINT) * 1000000) AS late_rows,
       count_if(datetime > ingestion_datetime) AS future_rows,
       count_if(datetime IS NULL) AS null_datetime,
       max(CASE WHEN datetime <= ingestion_datetime
           THEN date_diff('microsecond', datetime, ingestion_datetime) // 86400000000 END) AS max_lag_days
FROM staged_hires GROUP BY object_key
"""

INGESTION_LAG_SQL = """
WITH lags AS (
  SELECT department_id, date_diff('microsecond', datetime, ingestion_datetime) // 1000000 AS lag
  FROM staged_hires WHERE datetime IS NOT NULL AND datetime <= ingestion_datetime
), ranked AS (
  SELECT department_id, lag,
         count(*) OVER (PARTITION BY department_id ORDER BY lag RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY department_id) AS n
  FROM lags
)
SELECT department_id, max(n) AS row_count,
       min(CASE WHEN cum * 100 >= n * 50 THEN lag END) AS p50_seconds,
       min(CASE WHEN cum * 100 >= n * 90 THEN lag END) AS p90_seconds,
       min(CASE WHEN cum * 100 >= n * 99 THEN lag END) AS p99_seconds
FROM ranked GROUP BY department_id
"""

KEY_CONFLICTS_SQL = """
WITH t AS (
  SELECT id, name, datetime, department_id, job_id,
         min(ingestion_datetime) AS f, max(ingestion_datetime) AS l
  FROM staged_hires WHERE id IS NOT NULL GROUP BY ALL
), k AS (
  SELECT id, count(*) AS versions, min(f) AS first_seen, max(l) AS last_seen,
         count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS n_name,
         count(DISTINCT datetime) + max(CASE WHEN datetime IS NULL THEN 1 ELSE 0 END) AS n_dt,
         count(DISTINCT department_id) + max(CASE WHEN department_id IS NULL THEN 1 ELSE 0 END) AS n_dep,
         count(DISTINCT job_id) + max(CASE WHEN job_id IS NULL THEN 1 ELSE 0 END) AS n_job
  FROM t GROUP BY id
)
SELECT id, versions, first_seen, last_seen,
       list_filter([CASE WHEN n_name > 1 THEN 'name' END, CASE WHEN n_dt > 1 THEN 'datetime' END,
                    CASE WHEN n_dep > 1 THEN 'department_id' END, CASE WHEN n_job > 1 THEN 'job_id' END],
                   lambda c: c IS NOT NULL) AS changed_columns
FROM k WHERE versions >= 2
"""

RESENT_BATCHES_SQL = """
WITH bt AS (
  SELECT DISTINCT object_key, ingestion_datetime, id, name, datetime, department_id, job_id FROM staged_hires
), f AS (
  SELECT *, first_value(object_key) OVER (
      PARTITION BY id, name, datetime, department_id, job_id ORDER BY ingestion_datetime, object_key) AS first_key
  FROM bt
)
SELECT f.object_key, (SELECT count(*) FROM staged_hires s WHERE s.object_key = f.object_key) AS row_count,
       list_sort(list(DISTINCT first_key)) AS sources
FROM f GROUP BY f.object_key
HAVING count_if(first_key = f.object_key) = 0
"""

DIMENSION_RENAMES_SQL = """
WITH d AS (
  SELECT 'departments' AS table_name, id, department AS name, ingestion_datetime, object_key
  FROM staged_departments WHERE id IS NOT NULL
  UNION ALL
  SELECT 'jobs', id, job, ingestion_datetime, object_key FROM staged_jobs WHERE id IS NOT NULL
), v AS (
  SELECT table_name, id, name, min(ingestion_datetime) AS first_seen, max(ingestion_datetime) AS last_seen,
         max((ingestion_datetime, object_key)) AS last_b
  FROM d GROUP BY table_name, id, name
), w AS (
  SELECT *, count(*) OVER (PARTITION BY table_name, id) AS names,
         max(last_b) OVER (PARTITION BY table_name, id) AS latest
  FROM v
)
SELECT table_name, id, name, first_seen, last_seen, last_b = latest AS is_latest FROM w WHERE names >= 2
"""

LATEST_HIRE_SQL = """
WITH t AS (
  SELECT id, name, datetime, department_id, job_id, max((ingestion_datetime, object_key)) AS last_b
  FROM staged_hires WHERE id IS NOT NULL GROUP BY ALL
), w AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions, max(last_b) OVER (PARTITION BY id) AS latest FROM t
), l AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n_latest FROM w WHERE last_b = latest
)
SELECT id,
       CASE WHEN n_latest = 1 THEN any_value(name) END AS name,
       CASE WHEN n_latest = 1 THEN any_value(datetime) END AS datetime,
       CASE WHEN n_latest = 1 THEN any_value(department_id) END AS department_id,
       CASE WHEN n_latest = 1 THEN any_value(job_id) END AS job_id,
       any_value(latest[2]) AS object_key, any_value(versions) AS versions, n_latest > 1 AS conflict
FROM l GROUP BY id, n_latest
"""

HIRE_CHANGE_HISTORY_SQL = """
WITH bt AS (
  SELECT DISTINCT id, object_key, ingestion_datetime, name, datetime, department_id, job_id
  FROM staged_hires WHERE id IS NOT NULL
), single AS (
  SELECT id, object_key, ingestion_datetime, any_value(name) AS name, any_value(datetime) AS datetime,
         any_value(department_id) AS department_id, any_value(job_id) AS job_id
  FROM bt GROUP BY id, object_key, ingestion_datetime HAVING count(*) = 1
), marked AS (
  SELECT *, lag((name, datetime, department_id, job_id)) OVER w AS prev,
         row_number() OVER w AS rn
  FROM single WINDOW w AS (PARTITION BY id ORDER BY ingestion_datetime, object_key)
), starts AS (
  SELECT * FROM marked
  WHERE rn = 1 OR prev IS DISTINCT FROM (name, datetime, department_id, job_id)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name, datetime, department_id, job_id,
       ingestion_datetime AS valid_from, lead(ingestion_datetime) OVER w AS valid_to,
       lead(ingestion_datetime) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY id ORDER BY ingestion_datetime, object_key)
"""

BATCH_AUDIT_SQL = """
WITH s AS (
  SELECT 'hired_employees' AS table_name, object_key, ingestion_datetime, id,
         to_json([CAST(id AS VARCHAR), name, CAST(datetime AS VARCHAR), CAST(department_id AS VARCHAR),
                  CAST(job_id AS VARCHAR)]) AS t
  FROM staged_hires
  UNION ALL
  SELECT 'departments', object_key, ingestion_datetime, id, to_json([CAST(id AS VARCHAR), department])
  FROM staged_departments
  UNION ALL
  SELECT 'jobs', object_key, ingestion_datetime, id, to_json([CAST(id AS VARCHAR), job]) FROM staged_jobs
), bt AS (
  SELECT DISTINCT table_name, object_key, ingestion_datetime, t FROM s
), f AS (
  SELECT *, min(ingestion_datetime) OVER (PARTITION BY table_name, t) AS first_t FROM bt
), per AS (
  SELECT object_key, count(*) AS distinct_rows,
         count_if(first_t < ingestion_datetime) AS seen_before
  FROM f GROUP BY object_key
), c AS (
  SELECT table_name, object_key, max(ingestion_datetime) AS ingestion_datetime, count(*) AS row_count,
         count_if(id IS NULL) AS null_ids
  FROM s GROUP BY table_name, object_key
)
SELECT c.table_name, c.object_key, c.ingestion_datetime, c.row_count, per.distinct_rows,
       c.row_count - per.distinct_rows AS repeated_rows, per.seen_before,
       per.distinct_rows - per.seen_before AS new_tuples, c.null_ids
FROM c JOIN per USING (object_key)
"""
