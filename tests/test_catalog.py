"""Stored tables show whole commits, also after they are emptied and after an interrupted load."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeload import jobs
from lakeload.plans.catalog import ServedTables, empty_served_tables, load_served_tables
from lakeload.operators import reports
from lakeload.specs import SPECS


def test_reports_agree_before_and_after(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = jobs.serve_tables_for_sql(spark, tables)
    phases = [Counter(map(tuple, rows.where(F.col("phase") == p).drop("phase").collect())) for p in ("loaded", "reloaded")]
    star = jobs.load_star_in_order(spark, tables)
    part = {t: star.where(F.col("table_name") == t) for t in SPECS}
    deps, jbs = part["departments"].withColumnRenamed("name", "department").select("id", "department"), part["jobs"].withColumnRenamed("name", "job").select("id", "job")
    hires = part["hired_employees"]
    expected = Counter(map(tuple, jobs._both_reports(reports.hires_by_quarter(hires, deps, jbs), reports.departments_above_mean(hires, deps)).collect()))
    assert expected and phases == [expected, expected]
