"""Serving tables for SQL users: the committed rows of each load store as a named view.

The serving data lives in the load stores (one folder per commit); a view over the committed
parts is what ``CREATE TABLE`` gives on a database, and ``LoadStore.reset`` is its TRUNCATE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeload.plans.loads import StarStores
from lakeload.specs import DEPARTMENTS, HIRED_EMPLOYEES, JOBS


def serving_table(stores: StarStores, name: str) -> DataFrame:
    store, spec = {"departments": (stores.departments, DEPARTMENTS), "jobs": (stores.jobs, JOBS),
                   "hired_employees": (stores.hires, HIRED_EMPLOYEES)}[name]
    return store.read_part("state", T.StructType(spec.schema.fields))


def register_serving_views(spark: SparkSession, stores: StarStores, prefix: str = "") -> list[str]:
    """Register ``departments``, ``jobs`` and ``hired_employees`` as temporary views so the
    reports can be run as SQL; returns the view names."""
    names = []
    for name in ("departments", "jobs", "hired_employees"):
        serving_table(stores, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
