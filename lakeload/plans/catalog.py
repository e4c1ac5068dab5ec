"""The three related tables as stored tables of the catalog, for users who work in SQL.

A table's folder holds one folder for each commit of its load. A commit is written under a hidden name
and shown by a single rename, so a reader sees all of its rows or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.config import path_exists
from lakeload.plans.loads import LoadOptions, StarStores, load_star, served_rows
from lakeload.plans.store import LoadStore
from lakeload.specs import SPECS

HIRES_BY_QUARTER = """
SELECT d.department, j.job,
       count_if(quarter(h.datetime) = 1) AS q1, count_if(quarter(h.datetime) = 2) AS q2,
       count_if(quarter(h.datetime) = 3) AS q3, count_if(quarter(h.datetime) = 4) AS q4
FROM {database}.hired_employees h
LEFT JOIN {database}.departments d ON d.id = h.department_id
LEFT JOIN {database}.jobs j ON j.id = h.job_id
WHERE h.datetime >= TIMESTAMP_NTZ '{year}-01-01' AND h.datetime < TIMESTAMP_NTZ '{next_year}-01-01'
GROUP BY d.department, j.job
ORDER BY d.department NULLS LAST, j.job NULLS LAST
"""

DEPARTMENTS_ABOVE_MEAN = """
WITH totals AS (
  SELECT department_id, count(*) AS hired
  FROM {database}.hired_employees
  WHERE datetime >= TIMESTAMP_NTZ '{year}-01-01' AND datetime < TIMESTAMP_NTZ '{next_year}-01-01'
  GROUP BY department_id
), overall AS (SELECT avg(hired) AS mean FROM totals)
SELECT d.id, d.department, t.hired, o.mean
FROM totals t CROSS JOIN overall o LEFT JOIN {database}.departments d ON d.id = t.department_id
WHERE t.hired > o.mean
ORDER BY t.hired DESC, d.id NULLS LAST
"""


class ServedTables:
    """``departments``, ``jobs`` and ``hired_employees`` in one database of the catalog.

    They have the declared columns and no others. ``folder`` keeps the database and must be shared by
    all executors.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark, self.database, self.folder = spark, database, folder.rstrip("/")
        location = self.folder.replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        for name, spec in SPECS.items():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true')")

    def show(self, name: str, store: LoadStore) -> None:
        """Show every commit of ``store`` that the table ``name`` does not have yet.

        A load that stopped between its commit and this call is made up for by the next one."""
        folder = f"{self.folder}/{name}"
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for row in store.commits().select("commit").distinct().orderBy("commit").collect():
            shown, hidden = f"{folder}/{row.commit}", f"{folder}/_{row.commit}"
            if path_exists(self.spark, shown):
                continue
            served_rows(store, SPECS[name], row.commit).write.mode("overwrite").option("compression", "zstd").parquet(hidden)
            source = hadoop.Path(hidden)
            if not source.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).rename(source, hadoop.Path(shown)):
                raise OSError(f"could not show {shown}")
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def empty(self) -> None:
        for name in SPECS:
            self.spark.sql(f"TRUNCATE TABLE {self.database}.{name}")

    def report(self, statement: str, year: int = 2021) -> DataFrame:
        return self.spark.sql(statement.format(database=self.database, year=year, next_year=year + 1))


def load_served_tables(spark: SparkSession, tables: ServedTables, stores: StarStores, staged: dict[str, DataFrame], options: LoadOptions | None = None) -> None:
    """Load the staged batches of all three tables and show each commit as soon as it is made."""
    names = {id(stores.departments): "departments", id(stores.jobs): "jobs", id(stores.hires): "hired_employees"}
    options = options or LoadOptions()
    options.on_commit = lambda store, commit: tables.show(names[id(store)], store)
    load_star(spark, stores, staged["departments"], staged["jobs"], staged["hired_employees"], options)


def empty_served_tables(tables: ServedTables, stores: StarStores) -> None:
    """Empty the tables and forget what was loaded, so that all batches load again."""
    stores.reset()
    tables.empty()
