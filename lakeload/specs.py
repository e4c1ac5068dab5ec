"""Declared tables of the hiring star.

A ``TableSpec`` carries everything the engine needs to route, parse, fingerprint, validate and
load one table, so the three hiring tables are configurations of general code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str = "id"
    text_column: str = "name"
    max_text_length: int = 255
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    # position of the table when batches of several tables share a time: dimensions first
    load_rank: int = 0

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def filename(self) -> str:
        return f"{self.name}.csv"

    @property
    def integer_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.LongType)]


DEPARTMENTS = TableSpec(
    name="departments",
    schema=T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("department", T.StringType()),
    ]),
    text_column="department",
    load_rank=0,
)

JOBS = TableSpec(
    name="jobs",
    schema=T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("job", T.StringType()),
    ]),
    text_column="job",
    load_rank=1,
)

HIRED_EMPLOYEES = TableSpec(
    name="hired_employees",
    schema=T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
    ]),
    text_column="name",
    foreign_keys=(ForeignKey("department_id", "departments"), ForeignKey("job_id", "jobs")),
    load_rank=2,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)}

# Columns added to every staged row: one stamp per upload and the staged object it came from.
BATCH_COLUMNS = ["ingestion_datetime", "object_key"]
UNKNOWN_TABLE = "unknowns"
