"""Find the table of uploads with an unknown file name from what they contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.csvtext import line_reason, parse_fields, text_lines
from lakeload.plans.ingest import stage_good_files
from lakeload.sources import files as fs
from lakeload.specs import SPECS

_LINES = {"hired_employees": "hires_lines", "departments": "departments_lines", "jobs": "jobs_lines"}


def route_by_content(files: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per file, how many lines speak for each table, the table with the most, and ``sound``, whether
    all lines are good lines of it.

    A line speaks for hires if it parses as one, for a dimension if it parses as a row of it and its
    name is one that the dimension has. Names of files play no part. No table wins a tie or with no line.
    """
    lines = text_lines(files.select("file_id", "content")).where("line <> ''")
    dimension = {c: e for c, e in zip(("id", "name", "reason"), parse_fields(SPECS["jobs"].schema))}
    parsed = lines.select("file_id", line_reason(SPECS["hired_employees"].schema, F.col("line")).isNull().alias("hire"),
                          dimension["reason"].isNull().alias("row"), dimension["name"].alias("name"))
    for table, names in (("departments", departments.select(F.col("department").alias("name"))), ("jobs", jobs.select(F.col("job").alias("name")))):
        parsed = parsed.join(names.distinct().withColumn(table, F.lit(True)), "name", "left")
    counts = parsed.groupBy("file_id").agg(
        F.count("*").alias("line_count"), F.count_if("hire").alias("hires_lines"), F.count_if(F.col("row") & F.col("departments")).alias("departments_lines"),
        F.count_if(F.col("row") & F.col("jobs")).alias("jobs_lines"), F.count_if("row").alias("rows"))
    numbers = ["line_count", *_LINES.values(), "rows"]
    judged = files.select("file_id", "filename").join(counts, "file_id", "left").fillna(0, numbers)
    most = F.greatest(*_LINES.values())
    leaders = F.array_compact(F.array(*(F.when(F.col(c) == most, F.lit(t)) for t, c in _LINES.items())))
    judged = judged.withColumn("table_name", F.when((most > 0) & (F.size(leaders) == 1), leaders[0]))
    good = F.when(F.col("table_name") == "hired_employees", F.col("hires_lines")).otherwise(F.col("rows"))
    return judged.withColumn("sound", F.col("table_name").isNotNull() & (good == F.col("line_count"))).drop("rows")


def stage_misnamed_files(spark: SparkSession, files: DataFrame, departments: DataFrame, jobs: DataFrame, root: str) -> DataFrame:
    """Stage the sound ones of ``files`` under ``root`` for the table that their content speaks for.

    Returns one row per file with its counts, ``table_name`` and ``status`` ('staged' or 'refused')."""
    route_by_content(files, departments, jobs).write.mode("overwrite").parquet(f"{root}/_work/routes")
    routes = spark.read.parquet(f"{root}/_work/routes")
    sound = files.drop("table_name").join(routes.where("sound").select("file_id", "table_name"), "file_id")
    fs.parsed_lines(sound, ["file_id"]).write.mode("overwrite").parquet(f"{root}/_work/lines")
    lines = spark.read.parquet(f"{root}/_work/lines")
    stage_good_files(lines, fs.file_verdicts(sound, lines, ["file_id"]), sound.select("file_id", "received_at"), root)
    status = F.when(F.col("sound"), "staged").otherwise("refused")
    return routes.select("file_id", "filename", "line_count", *_LINES.values(), "table_name", status.alias("status"))
