"""Job entry points: each takes ``(spark, tables_dir)`` and returns the job's result.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs that write
(archives, staged batches, load state, checkpoints) write into a fresh folder under the
session's shared checkpoint folder and return DataFrames read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.config import ensure_utc, new_run_dir
from lakeload.functions.tuples import HIRE_VALUES, json_fingerprint, pipe_fingerprint
from lakeload.operators import approx, batches, quality, reports
from lakeload.operators.scan import smallest_per_group
from lakeload.plans import catalog, ingest, loads, routing, summaries, upkeep
from lakeload.plans.contents import ContentArchive
from lakeload.plans.keyed import merge_latest_into_keyed_table
from lakeload.plans.store import LoadStore
from lakeload.sources import files as fs
from lakeload.sources import jdbc
from lakeload.sources import staged as staged_src
from lakeload.sources import uploads as up
from lakeload.sources.tables import read_serving, read_staged, read_table
from lakeload.specs import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, TableSpec
from lakeload.streaming import matching
from lakeload.streaming import notifications as notif
from lakeload.streaming import pipelines as stream_pipes
from lakeload.streaming.source import stream_table

HIRE_ATTRS = HIRE_VALUES[1:]
SPECS_TEXT = {"departments": "department", "jobs": "job"}

def _star(spark: SparkSession, tables_dir: str):
    ensure_utc(spark)
    return (read_serving(spark, tables_dir, "hired_employees"),
            read_serving(spark, tables_dir, "departments"),
            read_serving(spark, tables_dir, "jobs"))


# ---------------------------------------------------------------- reports on the serving star

def hires_by_quarter_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1: 2021 hires per department and job name, by quarter."""
    hires, deps, jobs = _star(spark, tables_dir)
    return reports.hires_by_quarter(hires, deps, jobs, 2021)


def departments_above_mean_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2: departments hiring more than the mean in 2021."""
    hires, deps, _ = _star(spark, tables_dir)
    return reports.departments_above_mean(hires, deps, 2021)


def hires_by_quarter_database_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, deps, jobs = _star(spark, tables_dir)
    return reports.hires_by_quarter_database_order(hires, deps, jobs, 2021)


def hires_by_quarter_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, deps, jobs = _star(spark, tables_dir)
    return reports.hires_by_quarter_all_years(hires, deps, jobs)


def hires_by_quarter_ids_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, _, _ = _star(spark, tables_dir)
    return reports.hires_by_quarter_ids(hires, 2021)


def hires_per_department_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, _, _ = _star(spark, tables_dir)
    return reports.hires_per_key(hires, "department_id", 2021, "total_hired")


def department_mean_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, deps, _ = _star(spark, tables_dir)
    return reports.groups_vs_mean(hires, deps, "department_id", "department", 2021)


def jobs_above_mean_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, _, jobs = _star(spark, tables_dir)
    return reports.jobs_above_mean(hires, jobs, 2021)


def department_share_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, _, _ = _star(spark, tables_dir)
    return reports.department_share(hires, 2021)


def monthly_hires_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, _, _ = _star(spark, tables_dir)
    return reports.monthly_hires(hires, "department_id")


def department_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, deps, _ = _star(spark, tables_dir)
    return reports.name_collisions(deps, hires, 2021)


def hires_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, deps, jobs = _star(spark, tables_dir)
    return reports.labelled_hires(hires, deps, jobs)


def unlabelled_hires_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    hires, deps, jobs = _star(spark, tables_dir)
    return reports.unlabelled_by_year(hires, deps, jobs)


def sampled_hires_by_quarter_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 estimated from a one-in-ten Bernoulli sample (a new seed on every run)."""
    hires, deps, jobs = _star(spark, tables_dir)
    return reports.sampled_hires_by_quarter(hires, deps, jobs, fraction=0.1, seed=None)


# ---------------------------------------------------------------- staged batches: analyses and checks


def _staged(spark: SparkSession, tables_dir: str, name: str = "hired_employees") -> DataFrame:
    ensure_utc(spark)
    return read_staged(spark, tables_dir, name)


def staged_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged hire row under the declared schema, with lineage parsed from its key."""
    return staged_src.with_lineage(_staged(spark, tables_dir))


def key_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return staged_src.key_parse(read_table(spark, tables_dir, "object_events"))


def row_fingerprint_pipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return staged.withColumn("md5", pipe_fingerprint(HIRE_VALUES))


def row_fingerprint_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    return staged.withColumn("md5", json_fingerprint(HIRE_VALUES))


def fingerprint_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fingerprint_collisions(_staged(spark, tables_dir), HIRE_VALUES, pipe_fingerprint)


def delta_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.delta_rows(_staged(spark, tables_dir), HIRE_VALUES)


def duplicate_rows_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.duplicate_rows(_staged(spark, tables_dir), HIRE_VALUES)


def resent_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.resent_batches(_staged(spark, tables_dir), HIRE_VALUES)


def batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [batches.batch_audit(_staged(spark, tables_dir, spec.name), spec.columns, spec.name)
             for spec in (HIRED_EMPLOYEES, DEPARTMENTS, JOBS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.key_conflicts(_staged(spark, tables_dir), "id", HIRE_ATTRS)


def latest_hire_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = new_run_dir(spark, "latest_hire_per_id")
    return merge_latest_into_keyed_table(spark, _staged(spark, tables_dir), "id", HIRE_ATTRS, target)


def hire_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.change_history(_staged(spark, tables_dir), "id", HIRE_ATTRS)


def dimension_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = batches.renames(_staged(spark, tables_dir, "departments"), "id", "department", "departments")
    j = batches.renames(_staged(spark, tables_dir, "jobs"), "id", "job", "jobs")
    return d.unionByName(j)


def late_hires_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.late_rows_by_batch(_staged(spark, tables_dir))


def ingestion_lag_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    lags = batches.lag_seconds(_staged(spark, tables_dir))
    return batches.exact_percentiles(lags, "department_id", "lag", [50, 90, 99])


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    existing = read_serving(spark, tables_dir, "hired_employees")
    return quality.check_primary_key(_staged(spark, tables_dir), "id", HIRE_ATTRS, existing)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged(spark, tables_dir)
    fks = [("department_id", read_serving(spark, tables_dir, "departments")),
           ("job_id", read_serving(spark, tables_dir, "jobs"))]
    return quality.check_foreign_keys(staged, fks, ["id", "object_key"])


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [quality.check_text_length(_staged(spark, tables_dir, spec.name), spec.text_column, spec.name,
                                       spec.max_text_length)
             for spec in (HIRED_EMPLOYEES, DEPARTMENTS, JOBS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def replace_mode_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.replace_mode_load(spark, _staged(spark, tables_dir), HIRE_VALUES, new_run_dir(spark, "replace_mode_load"))


def approx_distinct_names_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_estimate(_staged(spark, tables_dir), "department_id", "name", "distinct_names_est")


def approx_distinct_tuples_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_tuples_by_batch(_staged(spark, tables_dir), HIRE_VALUES)


def approx_ingestion_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    lags = batches.lag_seconds(_staged(spark, tables_dir))
    return approx.percentile_estimates(lags, "department_id", "lag", [50, 90, 99])


def approx_top_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_keys(_staged(spark, tables_dir), "department_id", 10)


# ---------------------------------------------------------------- incremental loads



def _load_hires(spark: SparkSession, tables_dir: str, job: str,
                options: "loads.LoadOptions | None" = None) -> LoadStore:
    staged = _staged(spark, tables_dir)
    parents = loads.serving_parents(read_serving(spark, tables_dir, "departments"),
                                    read_serving(spark, tables_dir, "jobs"))
    store = LoadStore(spark, f"{new_run_dir(spark, job)}/hired_employees")
    return loads.load_table(spark, store, staged, HIRED_EMPLOYEES, parents, options)


def load_hires_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load staged hire batches in order into an empty hires table; the inserted rows."""
    store = _load_hires(spark, tables_dir, "load_hires_incremental")
    return loads.inserted_rows(store, HIRED_EMPLOYEES)


def _load_dimension(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    store = LoadStore(spark, f"{new_run_dir(spark, 'load_' + spec.name)}/{spec.name}")
    loads.load_table(spark, store, _staged(spark, tables_dir, spec.name), spec)
    return loads.inserted_rows(store, spec)


def load_departments_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_dimension(spark, tables_dir, DEPARTMENTS)


def load_jobs_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_dimension(spark, tables_dir, JOBS)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _load_hires(spark, tables_dir, "quarantine_bad_rows")
    return loads.quarantined(store, HIRED_EMPLOYEES).select("object_key", "reason", *HIRE_VALUES)


def quarantine_reasons_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hire batch and reason, the candidates the incremental load refused."""
    store = _load_hires(spark, tables_dir, "quarantine_reasons_by_batch")
    return loads.quarantine_reasons(store, HIRED_EMPLOYEES)


def quarantine_resolution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and reason, hire candidates refused by the three-table load and how many a later
    batch inserted (foreign keys judged against the dimensions loaded so far)."""
    stores = loads.StarStores.at(spark, new_run_dir(spark, "quarantine_resolution_rate"))
    loads.load_star(spark, stores, *_staged_star(spark, tables_dir))
    return loads.quarantine_resolution(stores.hires, HIRED_EMPLOYEES)


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _load_hires(spark, tables_dir, "load_metrics")
    return loads.metrics(store)


def delta_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hire batch, the inserted rows with the 20 smallest ids (a repeatable audit sample)."""
    return smallest_per_group(load_hires_incremental(spark, tables_dir), "object_key", "id", 20)


def state_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _load_hires(spark, tables_dir, "state_scan")
    return store.read_part("state", loads.state_schema(HIRED_EMPLOYEES))


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hires load stopped twice (cleanly after one commit, then after writing a commit's
    data but before its commit rows) and restarted; the result equals an uninterrupted run."""
    staged = _staged(spark, tables_dir)
    parents = loads.serving_parents(read_serving(spark, tables_dir, "departments"),
                                    read_serving(spark, tables_dir, "jobs"))
    store = LoadStore(spark, f"{new_run_dir(spark, 'resume_interrupted_load')}/hired_employees")
    loads.load_table(spark, store, staged, HIRED_EMPLOYEES, parents,
                     loads.LoadOptions(batches_per_commit=1, max_commits=1))
    try:
        loads.load_table(spark, store, staged, HIRED_EMPLOYEES, parents,
                         loads.LoadOptions(batches_per_commit=1, stop_before_commit=1))
    except loads.InterruptedLoad:
        pass
    loads.load_table(spark, store, staged, HIRED_EMPLOYEES, parents)
    return loads.inserted_rows(store, HIRED_EMPLOYEES)


def _staged_star(spark: SparkSession, tables_dir: str):
    return (_staged(spark, tables_dir, "departments"), _staged(spark, tables_dir, "jobs"),
            _staged(spark, tables_dir, "hired_employees"))


def load_star_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    stores = loads.StarStores.at(spark, new_run_dir(spark, "load_star_in_order"))
    loads.load_star(spark, stores, *_staged_star(spark, tables_dir))
    return loads.star_rows(stores)


def orphans_resolved_later(spark: SparkSession, tables_dir: str) -> DataFrame:
    stores = loads.StarStores.at(spark, new_run_dir(spark, "orphans_resolved_later"))
    loads.load_star(spark, stores, *_staged_star(spark, tables_dir))
    return loads.orphans_resolved_later(stores)


def full_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset the serving tables and state, then reload every staged batch.

    The stores first hold an earlier partial load (the first batch of each table), so the reset
    has something to clear; the result equals a fresh load.
    """
    stores = loads.StarStores.at(spark, new_run_dir(spark, "full_reload"))
    dep, job, hire = _staged_star(spark, tables_dir)
    loads.load_star(spark, stores, dep, job, hire, loads.LoadOptions(batches_per_commit=1, max_commits=1))
    stores.reset()
    loads.load_star(spark, stores, dep, job, hire)
    return loads.star_rows(stores)


def _own_database(run: str) -> str:
    """An in-process database private to one run; only a session in one process can see it."""
    return f"jdbc:derby:memory:lakeload_{run.rsplit('/', 1)[-1]};create=true"


def _read_back(spark: SparkSession, url: str, spec: TableSpec) -> DataFrame:
    back = jdbc.read_table(spark, url, f'"{spec.name}"')
    return back.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def export_to_database(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Append each committed hire batch's inserted rows to a database table and read it back.

    ``url`` is the JDBC connection; by default an in-process Derby database private to this
    run (no server is started).
    """
    run = new_run_dir(spark, "export_to_database")
    url = url or _own_database(run)
    jdbc.execute(spark, url, jdbc.create_table_ddl(HIRED_EMPLOYEES, "hired_employees", url, related=False))

    def append(store: LoadStore, commit: str) -> None:
        jdbc.append_new_keys(spark, loads.served_rows(store, HIRED_EMPLOYEES, commit), url, '"hired_employees"')

    _load_hires(spark, tables_dir, "export_to_database", loads.LoadOptions(on_commit=append))
    return _read_back(spark, url, HIRED_EMPLOYEES)


def export_star_to_database(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Create the three related tables in a database, append what each commit of the star load
    inserted, dimensions first, and read the tables back.

    ``url`` names an empty database; the default is that of ``export_to_database``.
    """
    run = new_run_dir(spark, "export_star_to_database")
    url = url or _own_database(run)
    stores = loads.StarStores.at(spark, run)
    targets = {id(stores.departments): DEPARTMENTS, id(stores.jobs): JOBS, id(stores.hires): HIRED_EMPLOYEES}
    for spec in targets.values():
        jdbc.execute(spark, url, jdbc.create_table_ddl(spec, spec.name, url))

    def append(store: LoadStore, commit: str) -> None:
        spec = targets[id(store)]
        jdbc.append_new_keys(spark, loads.served_rows(store, spec, commit), url, f'"{spec.name}"')

    loads.load_star(spark, stores, *_staged_star(spark, tables_dir), loads.LoadOptions(on_commit=append))
    parts = [_read_back(spark, url, spec).withColumnRenamed(spec.text_column, "name").withColumn("table_name", F.lit(spec.name))
             for spec in (HIRED_EMPLOYEES, DEPARTMENTS, JOBS)]
    return (parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
            .select("table_name", *HIRE_VALUES))


# ---------------------------------------------------------------- upkeep of the served tables


def load_one_object(spark: SparkSession, tables_dir: str, object_key: str | None = None, served: str | None = None) -> DataFrame:
    """Load one staged hires object, the newest by default, into the tables already served.

    ``served`` is the folder of the hires table to append to. Without one, the given tables stay as
    they are and the new rows go into the run's own folder."""
    staged = _staged(spark, tables_dir)
    key = object_key or staged.select(F.max("object_key")).first()[0]
    hires, departments, jobs = _star(spark, tables_dir)
    judged = upkeep.judge_object(staged.where(F.col("object_key") == key), hires, departments, jobs)
    return upkeep.load_object(spark, judged, new_run_dir(spark, "load_one_object"), served)


def merge_duplicate_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge departments and jobs whose names differ at most in case or outer blanks."""
    hires, departments, jobs = _star(spark, tables_dir)
    return upkeep.merge_duplicate_dimensions(spark, hires, {"departments": departments, "jobs": jobs},
                                             new_run_dir(spark, "merge_duplicate_dimensions"))


def audit_serving_against_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the three serving tables that differ from what the staged batches load."""
    hires, departments, jobs = _star(spark, tables_dir)
    served = hires.withColumn("table_name", F.lit("hired_employees"))
    for table, rows in (("departments", departments), ("jobs", jobs)):
        named = rows.select("id", F.col(SPECS_TEXT[table]).alias("name"), F.lit(table).alias("table_name"))
        served = served.unionByName(named, allowMissingColumns=True)
    return upkeep.serving_differences(load_star_in_order(spark, tables_dir), served)


def report_completeness_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each department's 2021 hires was known after each month of uploads."""
    store = _load_hires(spark, tables_dir, "report_completeness_2021")
    return upkeep.report_completeness(store.read_part("state", loads.state_schema(HIRED_EMPLOYEES)), 2021)


def hires_labelled_as_of_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged hire with the department and job names in force when it was uploaded."""
    departments, jobs, hires = _staged_star(spark, tables_dir)
    return upkeep.labelled_as_of_upload(hires, departments, jobs)


# ---------------------------------------------------------------- uploaded files and requests



def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "upload_files")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "upload_requests")


def file_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.classify(_files(spark, tables_dir)).select("file_id", "filename", "table_name")


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every file's bytes under its key and return the manifest read back from the archive."""
    root = new_run_dir(spark, "raw_archive")
    files = fs.archive_keys(fs.classify(_files(spark, tables_dir)))
    fs.write_archive(files, f"{root}/archive")
    stored = spark.read.parquet(f"{root}/archive")
    return (files.select("file_id", "archive_key").join(stored, "archive_key")
            .select("file_id", "table_name", "archive_key", "content_type",
                    F.octet_length("content").cast("long").alias("bytes"), F.md5("content").alias("content_md5")))


def _parsed(spark: SparkSession, tables_dir: str):
    files = fs.classify(_files(spark, tables_dir))
    lines = fs.parsed_lines(files, ["file_id"])
    return files, lines, fs.file_verdicts(files, lines, ["file_id"])


def csv_scan_hires(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, lines, verdicts = _parsed(spark, tables_dir)
    return fs.good_rows(lines, verdicts, ["file_id"], "hired_employees")


def csv_scan_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, lines, verdicts = _parsed(spark, tables_dir)
    parts = [fs.good_rows(lines, verdicts, ["file_id"], t).select(
        "file_id", F.lit(t).alias("table_name"), "line_no", "id", F.col(SPECS_TEXT[t]).alias("name"))
        for t in ("departments", "jobs")]
    return parts[0].unionByName(parts[1])



def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, lines, verdicts = _parsed(spark, tables_dir)
    return fs.rejects(lines, verdicts, ["file_id"])


def reject_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, verdicts = _parsed(spark, tables_dir)
    return verdicts.select("file_id", "table_name", "line_count", "bad_lines",
                           F.when(F.col("line_count") > 0, F.col("bad_lines") / F.col("line_count"))
                           .cast("double").alias("bad_share"))


def unknown_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = fs.classify(_files(spark, tables_dir)).filter(F.col("table_name") == "unknowns")
    return files.groupBy("filename").agg(F.count(F.lit(1)).alias("files"),
                                         F.sum(F.octet_length("content")).cast("long").alias("bytes"),
                                         F.min("received_at").alias("first_received"),
                                         F.max("received_at").alias("last_received"))


def ingest_uploaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_files(spark, _files(spark, tables_dir), new_run_dir(spark, "ingest_uploaded_files"))


def parquet_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the good hires files as Parquet batches and read them back."""
    root = new_run_dir(spark, "parquet_stage")
    ingest.ingest_files(spark, _files(spark, tables_dir), root)
    staged = fs.read_staged_batches(spark, root, "hired_employees", "file_id bigint, line_no bigint")
    return staged.select("staged_key", "file_id", *HIRE_VALUES, "ingestion_datetime")


def upload_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.decode(_requests(spark, tables_dir))


def upload_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.validate(_requests(spark, tables_dir))


def upload_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.extract(_requests(spark, tables_dir))


def upload_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = _requests(spark, tables_dir)
    verdict = up.validate(requests).join(requests.select("request_id", "received_at"), "request_id")
    return verdict.groupBy(F.to_date("received_at").alias("day"), "status", "reason").agg(
        F.count(F.lit(1)).alias("requests"))


def ingest_upload_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_requests(spark, _requests(spark, tables_dir), new_run_dir(spark, "ingest_upload_requests"))


def archive_request_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the bytes and content type of every file sent in a request; the manifest."""
    parts = ingest.archive_request_parts(spark, _requests(spark, tables_dir), new_run_dir(spark, "archive_request_parts"))
    return parts.select("request_id", "part_no", "filename", "table_name", "archive_key", "content_type",
                        F.octet_length("content").cast("long").alias("bytes"), F.md5("content").alias("content_md5"))


def salvage_failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines of hires files refused for a few bad ones, unless an accepted file has the values."""
    return upkeep.salvage_failed_files(spark, _files(spark, tables_dir), new_run_dir(spark, "salvage_failed_files"))


def route_misnamed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage uploads with an unknown file name for the table that their content speaks for."""
    unknown = fs.classify(_files(spark, tables_dir)).where("table_name = 'unknowns'")
    return routing.stage_misnamed_files(spark, unknown, read_serving(spark, tables_dir, "departments"), read_serving(spark, tables_dir, "jobs"),
                                        new_run_dir(spark, "route_misnamed_files"))


def archive_distinct_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all uploaded files and request parts, each distinct content once; the manifest."""
    archive = ContentArchive(spark, new_run_dir(spark, "archive_distinct_contents"))
    files = _files(spark, tables_dir).select(F.lit("file").alias("source"), F.col("file_id").alias("source_id"), F.lit(0).alias("part_no"), "received_at", "content")
    parts = up.all_parts(_requests(spark, tables_dir)).where("filename IS NOT NULL")
    parts = parts.select(F.lit("request").alias("source"), F.col("request_id").alias("source_id"), "part_no", "received_at", "content")
    archive.add(files.unionByName(parts), "first")
    return archive.items()


def upload_metrics_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hires and upload lags of every month, quarter and year, from a stored summary per batch."""
    folder = new_run_dir(spark, "upload_metrics_by_period")
    summaries.batch_summaries(_staged(spark, tables_dir), HIRE_VALUES).write.parquet(folder)
    return summaries.period_metrics(spark.read.parquet(folder))


def reject_rate_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused files and bad lines per sending office."""
    return upkeep.reject_rate_by_sender(_files(spark, tables_dir), read_table(spark, tables_dir, "upload_senders"))


def csv_to_reports_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded files -> archive and stage -> load the star in arrival order -> both reports."""
    root = new_run_dir(spark, "csv_to_reports_end_to_end")
    ingest.ingest_files(spark, _files(spark, tables_dir), root)
    staged = ingest.staged_tables(spark, root)
    stores = loads.StarStores.at(spark, f"{root}/load")
    loads.load_star(spark, stores, staged["departments"], staged["jobs"], staged["hired_employees"])
    deps = loads.inserted_rows(stores.departments, DEPARTMENTS).select("id", "department")
    jbs = loads.inserted_rows(stores.jobs, JOBS).select("id", "job")
    hires = loads.inserted_rows(stores.hires, HIRED_EMPLOYEES).select(*HIRE_VALUES)
    return _both_reports(reports.hires_by_quarter(hires, deps, jbs, 2021), reports.departments_above_mean(hires, deps, 2021))


def _both_reports(by_quarter: DataFrame, above_mean: DataFrame) -> DataFrame:
    """Both yearly reports in one frame, a column that a report lacks left NULL."""
    none = {"department": "string", "job": "string", "id": "long", "hired": "long", "mean": "double",
            "q1": "long", "q2": "long", "q3": "long", "q4": "long"}

    def shape(df: DataFrame, report: str) -> DataFrame:
        return df.select(F.lit(report).alias("report"),
                         *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in none.items()])
    return shape(by_quarter, "hires_by_quarter").unionByName(shape(above_mean, "departments_above_mean"))


def serve_tables_for_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three tables into the catalog, run both yearly reports on them in SQL, empty and
    reload them, and run the reports again."""
    root = new_run_dir(spark, "serve_tables_for_sql")
    tables = catalog.ServedTables(spark, f"hiring_{root.rsplit('/', 1)[-1]}", f"{root}/database")
    stores = loads.StarStores.at(spark, f"{root}/load")
    staged = dict(zip(("departments", "jobs", "hired_employees"), _staged_star(spark, tables_dir)))
    phases = []
    for phase in ("loaded", "reloaded"):
        if phases:
            catalog.empty_served_tables(tables, stores)
        catalog.load_served_tables(spark, tables, stores, staged)
        both = _both_reports(tables.report(catalog.HIRES_BY_QUARTER), tables.report(catalog.DEPARTMENTS_ABOVE_MEAN))
        both.withColumn("phase", F.lit(phase)).write.parquet(f"{root}/reports/{phase}")  # before the tables are emptied
        phases.append(f"{root}/reports/{phase}")
    found = spark.read.parquet(*phases)
    return found.select("phase", *[c for c in found.columns if c != "phase"])


# ---------------------------------------------------------------- streams



def dedupe_notifications_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return notif.dedupe_notifications(spark, stream_table(spark, tables_dir, "object_events"),
                                      new_run_dir(spark, "dedupe_notifications_stream"))


def arrivals_per_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return notif.arrivals_per_hour(spark, stream_table(spark, tables_dir, "object_events"),
                                   new_run_dir(spark, "arrivals_per_hour_stream"))


def late_notifications_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return notif.late_notifications(spark, stream_table(spark, tables_dir, "object_events"),
                                    new_run_dir(spark, "late_notifications_stream"))


def ingest_files_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return stream_pipes.ingest_files_stream(spark, stream_table(spark, tables_dir, "upload_files"),
                                            new_run_dir(spark, "ingest_files_stream"))


def load_on_arrival_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    staged = {name: _staged(spark, tables_dir, name) for name in ("departments", "jobs", "hired_employees")}
    stores = stream_pipes.load_on_arrival(spark, stream_table(spark, tables_dir, "object_events"), staged,
                                          new_run_dir(spark, "load_on_arrival_stream"))
    return loads.star_rows(stores)


def load_order_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose load outcome differs between upload order and first-notification order.

    Both loads apply the same three-table rules; the second takes only notified batches, in the
    order their first creation notice arrived. Differences show batches never notified and ids
    that another batch would win when notices arrive out of upload order.
    """
    ensure_utc(spark)
    root = new_run_dir(spark, "load_order_differences")
    staged = dict(zip(("departments", "jobs", "hired_employees"), _staged_star(spark, tables_dir)))
    by_upload = loads.StarStores.at(spark, f"{root}/upload")
    loads.load_star(spark, by_upload, staged["departments"], staged["jobs"], staged["hired_employees"])
    events = read_table(spark, tables_dir, "object_events")
    order = stream_pipes.notification_order(stream_pipes.counted_notifications(events))
    retimed = stream_pipes.retime_by_notification(order, staged)
    by_notice = loads.StarStores.at(spark, f"{root}/notification")
    loads.load_star(spark, by_notice, retimed["departments"], retimed["jobs"], retimed["hired_employees"])
    return loads.outcome_differences(by_upload, by_notice, "upload", "notification")


def match_notifications_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged objects with the notice that announced them, and those of either side that lack the other."""
    ensure_utc(spark)
    root = new_run_dir(spark, "match_notifications_stream")
    names = ("staged_departments", "staged_jobs", "staged_hires")
    matching.match_stream(spark, {n: stream_table(spark, tables_dir, n) for n in names}, stream_table(spark, tables_dir, "object_events"), root)
    return matching.close_streams(spark, {n: read_table(spark, tables_dir, n) for n in names}, read_table(spark, tables_dir, "object_events"), root)


def running_hires_by_quarter_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    staged = stream_table(spark, tables_dir, "staged_hires")
    staged = staged.select(*[F.col(f.name).cast(f.dataType) for f in HIRED_EMPLOYEES.schema.fields],
                           F.col("ingestion_datetime").cast("timestamp_ntz"), "object_key")
    return stream_pipes.running_hires_by_quarter(spark, staged, read_serving(spark, tables_dir, "departments"),
                                                 read_serving(spark, tables_dir, "jobs"),
                                                 new_run_dir(spark, "running_hires_by_quarter_stream"))
