"""Star-schema reports over the serving tables.

Plans aggregate the fact table by foreign-key ids first and attach dimension labels to the
aggregated rows afterwards. The fact table is read once with a pushed-down date range, the
partial aggregation runs map-side, and the joins only see one row per (id, id) pair, so neither
a hot department nor a growing fact table reaches a join. Dimension sides are never forced into a
broadcast: Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTERS = ("q1", "q2", "q3", "q4")


def year_range(ts: str, year: int) -> Column:
    """``ts`` within calendar ``year`` as a range, which Parquet scans can push down."""
    start = F.lit(_dt.datetime(year, 1, 1)).cast("timestamp_ntz")
    end = F.lit(_dt.datetime(year + 1, 1, 1)).cast("timestamp_ntz")
    return (F.col(ts) >= start) & (F.col(ts) < end)


def quarter_counts(ts: str = "datetime") -> list[Column]:
    """Four conditional counts by calendar quarter; an empty quarter is 0."""
    return [F.count_if(F.quarter(ts) == i + 1).alias(q) for i, q in enumerate(QUARTERS)]


def _sum_quarters(prefix: str = "") -> list[Column]:
    return [F.sum(q).alias(prefix + q) for q in QUARTERS]


def dimension_labels(dim: DataFrame, key: str, label: str) -> DataFrame:
    """``(key, label)`` from a dimension with columns ``id`` and ``label``."""
    return dim.select(F.col("id").alias(key), F.col(label))


def hires_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                     year: int = 2021) -> DataFrame:
    """Report 1: hires of ``year`` per (department name, job name), split by quarter.

    Ids sharing a name merge; unmatched or NULL ids and NULL names give NULL labels. Ordered by
    department then job, by code point, NULLs last.
    """
    by_ids = (hires.filter(year_range("datetime", year))
              .groupBy("department_id", "job_id").agg(*quarter_counts()))
    labelled = (by_ids
                .join(dimension_labels(departments, "department_id", "department"), "department_id", "left")
                .join(dimension_labels(jobs, "job_id", "job"), "job_id", "left"))
    return (labelled.groupBy("department", "job").agg(*_sum_quarters())
            .orderBy(F.asc_nulls_last("department"), F.asc_nulls_last("job")))


def hires_by_quarter_database_order(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                                    year: int = 2021, collation: str = "UNICODE") -> DataFrame:
    """Report 1 ordered by a linguistic collation, as a reporting database with a locale-aware
    default collation sorts text (case and accents compare after the base letters)."""
    report = hires_by_quarter(hires, departments, jobs, year)
    return report.orderBy(F.asc_nulls_last(F.collate("department", collation)),
                          F.asc_nulls_last(F.collate("job", collation)),
                          F.asc_nulls_last("department"), F.asc_nulls_last("job"))


def hires_by_quarter_all_years(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Report 1 for every calendar year with a hire, with a leading ``year`` column."""
    by_ids = (hires.filter(F.col("datetime").isNotNull())
              .groupBy(F.year("datetime").alias("year"), "department_id", "job_id")
              .agg(*quarter_counts()))
    labelled = (by_ids
                .join(dimension_labels(departments, "department_id", "department"), "department_id", "left")
                .join(dimension_labels(jobs, "job_id", "job"), "job_id", "left"))
    return (labelled.groupBy("year", "department", "job").agg(*_sum_quarters())
            .orderBy("year", F.asc_nulls_last("department"), F.asc_nulls_last("job")))


def hires_by_quarter_ids(hires: DataFrame, year: int = 2021) -> DataFrame:
    """Quarterly hires of ``year`` per (department_id, job_id), ids never merged."""
    return (hires.filter(year_range("datetime", year))
            .groupBy("department_id", "job_id").agg(*quarter_counts())
            .orderBy(F.asc_nulls_last("department_id"), F.asc_nulls_last("job_id")))


def sampled_hires_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                             fraction: float = 0.1, seed: int | None = None,
                             year: int = 2021) -> DataFrame:
    """Estimate report 1 from a Bernoulli sample: each hire kept with probability ``fraction``,
    every count scaled by ``1 / fraction``."""
    sample = hires.filter(year_range("datetime", year)).sample(withReplacement=False, fraction=fraction, seed=seed)
    report = hires_by_quarter(sample, departments, jobs, year)
    scale = 1.0 / fraction
    return report.select("department", "job",
                         *[(F.col(q) * F.lit(scale)).alias("est_" + q) for q in QUARTERS])


def hires_per_key(hires: DataFrame, key: str, year: int = 2021, count_name: str = "total_hired") -> DataFrame:
    """Hires of ``year`` per ``key``; NULL is a group, keys without hires are absent."""
    return hires.filter(year_range("datetime", year)).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def with_mean(totals: DataFrame, value: str) -> DataFrame:
    """Attach the mean of ``value`` over all rows as a scalar subquery (no single-task window)."""
    return totals.withColumn("mean", totals.select(F.avg(value).cast("double")).scalar())


def groups_vs_mean(hires: DataFrame, dim: DataFrame, key: str, label: str, year: int = 2021) -> DataFrame:
    """Every hire group of ``year`` by ``key`` with its label, the mean over groups and
    whether it lies strictly above it."""
    totals = with_mean(hires_per_key(hires, key, year, "hired"), "hired")
    labels = dim.select(F.col("id").alias("_dim_id"), F.col(label))
    joined = totals.join(labels, totals[key] == labels["_dim_id"], "left")
    return joined.select(F.col("_dim_id").alias("id"), F.col(label), "hired", "mean",
                         (F.col("hired") > F.col("mean")).alias("above"))


def above_mean(hires: DataFrame, dim: DataFrame, key: str, label: str, year: int = 2021) -> DataFrame:
    """Report 2 shape: groups hiring strictly more than the mean, most hires first."""
    return (groups_vs_mean(hires, dim, key, label, year).filter("above").drop("above")
            .orderBy(F.desc("hired"), F.asc_nulls_last("id")))


def departments_above_mean(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """Report 2: departments that hired more than the mean over departments with hires."""
    return above_mean(hires, departments, "department_id", "department", year)


def jobs_above_mean(hires: DataFrame, jobs: DataFrame, year: int = 2021) -> DataFrame:
    return above_mean(hires, jobs, "job_id", "job", year)


def department_share(hires: DataFrame, year: int = 2021) -> DataFrame:
    """Share of all hires of ``year`` per department and its dense rank by hires.

    The rank is a window over the aggregated groups (one row per department), never over hires.
    """
    totals = hires_per_key(hires, "department_id", year, "hires")
    total = totals.select(F.sum("hires")).scalar()
    return totals.select(
        "department_id", "hires",
        (F.col("hires") / total).cast("double").alias("share"),
        F.dense_rank().over(Window.orderBy(F.desc("hires"))).alias("hire_rank"))


def monthly_hires(hires: DataFrame, key: str = "department_id") -> DataFrame:
    """Hires per (key, calendar month) with a running total per key."""
    monthly = (hires.filter(F.col("datetime").isNotNull())
               .groupBy(key, F.trunc(F.to_date("datetime"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("hires")))
    w = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_hires", F.sum("hires").over(w))


def name_collisions(departments: DataFrame, hires: DataFrame, year: int = 2021) -> DataFrame:
    """Department names held by several ids (exact text) and the hires of ``year`` they cover."""
    shared = (departments.filter(F.col("department").isNotNull())
              .groupBy("department")
              .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("_n"))
              .filter("_n >= 2").drop("_n"))
    per_id = hires_per_key(hires, "department_id", year, "_hires")
    members = shared.select("department", F.explode("ids").alias("department_id"))
    counted = (members.join(per_id, "department_id", "left").groupBy("department")
               .agg(F.coalesce(F.sum("_hires"), F.lit(0)).cast("long").alias("hires_2021")))
    return shared.join(counted, "department").select("department", "ids", "hires_2021")


def labelled_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every hire with department and job names; NULL or unmatched ids give NULL labels."""
    return (hires
            .join(dimension_labels(departments, "department_id", "department"), "department_id", "left")
            .join(dimension_labels(jobs, "job_id", "job"), "job_id", "left")
            .select("id", "name", "datetime", "department_id", "job_id", "department", "job"))


def unlabelled_by_year(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per calendar year (NULL for undated hires): hires lacking a name, a key or a label."""
    deps = departments.select(F.col("id").alias("department_id"),
                              F.lit(True).alias("_dep_found"),
                              (F.col("department").isNull() | (F.col("department") == "")).alias("_dep_unnamed"))
    jbs = jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("_job_found"))
    counted = hires.groupBy(F.year("datetime").alias("year"), "department_id", "job_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("name").isNull()).alias("_null_name"))
    joined = counted.join(deps, "department_id", "left").join(jbs, "job_id", "left")
    hires_where = lambda condition: F.sum(F.when(condition, F.col("_n")).otherwise(F.lit(0)))
    return joined.groupBy("year").agg(
        F.sum("_n").alias("hires"),
        F.sum("_null_name").alias("null_name"),
        hires_where(F.col("department_id").isNull()).alias("null_department"),
        hires_where(F.col("job_id").isNull()).alias("null_job"),
        hires_where(F.col("department_id").isNotNull() & F.col("_dep_found").isNull()).alias("unmatched_department"),
        hires_where(F.col("job_id").isNotNull() & F.col("_job_found").isNull()).alias("unmatched_job"),
        hires_where(F.col("_dep_unnamed")).alias("unnamed_department"))


# DuckDB statements stating what some of the reports return, over views named after the
# tables; tests compare the DataFrame plans above with them.
HIRES_PER_DEPARTMENT_SQL = """
SELECT department_id, CAST(COUNT(*) AS BIGINT) AS total_hired
FROM hired_employees WHERE year(datetime) = 2021 GROUP BY department_id
"""

HIRES_BY_QUARTER_IDS_SQL = """
SELECT department_id, job_id,
       CAST(count_if(quarter(datetime) = 1) AS BIGINT) AS q1,
       CAST(count_if(quarter(datetime) = 2) AS BIGINT) AS q2,
       CAST(count_if(quarter(datetime) = 3) AS BIGINT) AS q3,
       CAST(count_if(quarter(datetime) = 4) AS BIGINT) AS q4
FROM hired_employees WHERE year(datetime) = 2021
GROUP BY department_id, job_id
ORDER BY department_id NULLS LAST, job_id NULLS LAST
"""

HIRES_LABELLED_SQL = """
SELECT h.id, h.name, h.datetime, h.department_id, h.job_id, d.department, j.job
FROM hired_employees h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
"""

MONTHLY_HIRES_SQL = """
WITH m AS (
  SELECT department_id, CAST(date_trunc('month', datetime) AS DATE) AS month, COUNT(*) AS hires
  FROM hired_employees WHERE datetime IS NOT NULL GROUP BY 1, 2
)
SELECT department_id, month, CAST(hires AS BIGINT) AS hires,
       CAST(SUM(hires) OVER (PARTITION BY department_id ORDER BY month) AS BIGINT) AS cumulative_hires
FROM m
"""

UNLABELLED_BY_YEAR_SQL = """
SELECT CAST(year(h.datetime) AS INTEGER) AS year,
       CAST(COUNT(*) AS BIGINT) AS hires,
       CAST(count_if(h.name IS NULL) AS BIGINT) AS null_name,
       CAST(count_if(h.department_id IS NULL) AS BIGINT) AS null_department,
       CAST(count_if(h.job_id IS NULL) AS BIGINT) AS null_job,
       CAST(count_if(h.department_id IS NOT NULL AND d.id IS NULL) AS BIGINT) AS unmatched_department,
       CAST(count_if(h.job_id IS NOT NULL AND j.id IS NULL) AS BIGINT) AS unmatched_job,
       CAST(count_if(d.id IS NOT NULL AND (d.department IS NULL OR d.department = '')) AS BIGINT) AS unnamed_department
FROM hired_employees h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
GROUP BY 1
"""

DEPARTMENT_SHARE_SQL = """
WITH totals AS (
  SELECT department_id, COUNT(*) AS hires FROM hired_employees WHERE year(datetime) = 2021 GROUP BY department_id
)
SELECT department_id, CAST(hires AS BIGINT) AS hires, hires / SUM(hires) OVER () AS share,
       CAST(dense_rank() OVER (ORDER BY hires DESC) AS INTEGER) AS hire_rank
FROM totals
"""

HIRES_BY_QUARTER_ALL_YEARS_SQL = """
SELECT CAST(year(h.datetime) AS INTEGER) AS year, d.department, j.job,
       CAST(count_if(quarter(h.datetime) = 1) AS BIGINT) AS q1,
       CAST(count_if(quarter(h.datetime) = 2) AS BIGINT) AS q2,
       CAST(count_if(quarter(h.datetime) = 3) AS BIGINT) AS q3,
       CAST(count_if(quarter(h.datetime) = 4) AS BIGINT) AS q4
FROM hired_employees h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
WHERE h.datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

DEPARTMENT_NAME_COLLISIONS_SQL = """
WITH shared AS (
  SELECT department, list_sort(list(id)) AS ids FROM departments
  WHERE department IS NOT NULL GROUP BY department HAVING count(*) >= 2
)
SELECT s.department, s.ids,
       (SELECT count(*) FROM hired_employees h
        WHERE year(h.datetime) = 2021 AND list_contains(s.ids, h.department_id)) AS hires_2021
FROM shared s
"""
