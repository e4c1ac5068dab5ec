"""Streams: restarts and micro-batch boundaries do not change the result."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeload import jobs
from lakeload.streaming import notifications as notif
from lakeload.streaming.source import stream_table


def _split_events(spark, src: str, dest: Path, parts: int = 3) -> None:
    """Copy object_events into ``dest`` as ``parts`` files appended one after another."""
    events = spark.read.parquet(f"{src}/object_events.parquet").withColumn(
        "_bucket", F.col("event_id") % parts)
    for i in range(parts):
        out = dest / f"tmp{i}"
        events.filter(F.col("_bucket") == i).drop("_bucket").coalesce(1).write.parquet(str(out))
        part = next(out.glob("part-*.parquet"))
        shutil.copy(part, dest / f"object_events_{i}.parquet")


def test_dedupe_survives_restarts(spark, sf001, tmp_path):
    batch = {r["event_id"]: r["deliveries"] for r in jobs.dedupe_notifications_stream(spark, sf001).collect()}
    src = tmp_path / "in"
    src.mkdir()
    _split_events(spark, sf001, tmp_path)
    root = str(tmp_path / "run")
    schema = spark.read.parquet(f"{sf001}/object_events.parquet").schema
    for i in range(3):
        shutil.copy(tmp_path / f"object_events_{i}.parquet", src / f"object_events_{i}.parquet")
        stream = spark.readStream.schema(schema).option("pathGlobFilter", "object_events_*.parquet").parquet(str(src))
        result = notif.dedupe_notifications(spark, stream, root)
    got = {r["event_id"]: r["deliveries"] for r in result.collect()}
    assert got == batch


def test_arrivals_equal_batch_count(spark, sf001):
    got = {(r["window_start"], r["table_name"]): r["events"] for r in jobs.arrivals_per_hour_stream(spark, sf001).collect()}
    ev = (spark.read.parquet(f"{sf001}/object_events.parquet").dropDuplicates(["event_id"])
          .filter(F.col("event_name").startswith("ObjectCreated")))
    assert sum(got.values()) == ev.count()


def test_late_events_made_up(spark):
    # made-up notifications: event 3 is 20 minutes behind, event 2 repeats, event 5 is 5 minutes behind
    t = dt.datetime
    rows = [(1, t(2021, 1, 1, 10, 0)), (2, t(2021, 1, 1, 10, 30)), (2, t(2021, 1, 1, 10, 30)),
            (3, t(2021, 1, 1, 10, 10)), (4, t(2021, 1, 1, 11, 0)), (5, t(2021, 1, 1, 10, 55))]
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp").coalesce(1)
    late, _ = notif.late_events(df, None, None)
    got = [(r["event_id"], r["lateness_seconds"]) for r in late.collect()]
    assert got == [(3, 1200)]


def test_streaming_load_equals_batch_load(spark, sf001):
    stream = {(r["table_name"], r["id"]): r["object_key"] for r in jobs.load_on_arrival_stream(spark, sf001).collect()}
    batch = {(r["table_name"], r["id"]): r["object_key"] for r in jobs.load_star_in_order(spark, sf001).collect()}
    assert stream == batch


def test_running_report_equals_report_on_loaded_rows(spark, sf001):
    from lakeload.operators import reports
    from lakeload.sources.tables import read_serving
    loaded = jobs.load_hires_incremental(spark, sf001)
    want = [tuple(r) for r in reports.hires_by_quarter(loaded, read_serving(spark, sf001, "departments"),
                                                       read_serving(spark, sf001, "jobs")).collect()]
    got = [tuple(r) for r in jobs.running_hires_by_quarter_stream(spark, sf001).collect()]
    assert got == want


def test_ingest_stream_equals_batch(spark, sf001):
    s = {r["file_id"]: (r["table_name"], r["status"], r["rows_staged"]) for r in jobs.ingest_files_stream(spark, sf001).collect()}
    b = {r["file_id"]: (r["table_name"], r["status"], r["rows_staged"]) for r in jobs.ingest_uploaded_files(spark, sf001).collect()}
    assert s == b


def test_stream_source_reads_table(spark, sf001):
    assert stream_table(spark, sf001, "object_events").isStreaming
    assert Path(sf001, "object_events.parquet").exists()


def test_late_events_across_micro_batches(spark, tmp_path):
    # made-up notifications in two files read as two micro-batches; event 2 is redelivered in the
    # second file, event 4 is late against the first file's newest event
    t = dt.datetime
    schema = "event_id long, event_time timestamp"
    parts = [[(1, t(2021, 1, 1, 10, 0)), (2, t(2021, 1, 1, 11, 0))],
             [(2, t(2021, 1, 1, 11, 0)), (3, t(2021, 1, 1, 10, 55)), (4, t(2021, 1, 1, 10, 40))]]
    src = tmp_path / "events"
    src.mkdir()
    root = str(tmp_path / "run")
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        shutil.copy(next((tmp_path / f"p{i}").glob("part-*.parquet")), src / f"events_{i}.parquet")
        stream = spark.readStream.schema(schema).option("pathGlobFilter", "events_*.parquet").parquet(str(src))
        late = notif.late_notifications(spark, stream, root)
    got = sorted((r["event_id"], r["lateness_seconds"]) for r in late.collect())
    assert got == [(4, 1200)]


def test_load_order_differences_agree_with_the_two_loads(spark, sf001):
    diffs = jobs.load_order_differences(spark, sf001).collect()
    upload = {(r["table_name"], r["id"]): r["object_key"] for r in jobs.load_star_in_order(spark, sf001).collect()}
    notice = {(r["table_name"], r["id"]): r["object_key"] for r in jobs.load_on_arrival_stream(spark, sf001).collect()}
    want = {k for k in set(upload) | set(notice) if upload.get(k) != notice.get(k)}
    assert {(r["table_name"], r["id"]) for r in diffs} >= want


@pytest.mark.parametrize("job", ["dedupe_notifications_stream", "arrivals_per_hour_stream", "late_notifications_stream",
                                 "ingest_files_stream", "load_on_arrival_stream", "running_hires_by_quarter_stream"])
def test_streams_read_folders_of_files(spark, data_root, tmp_path, job):
    given = data_root / "sf0.001"
    for table in ("departments", "jobs", "hired_employees", "staged_departments", "staged_jobs", "staged_hires", "upload_files", "object_events"):
        rows = spark.read.parquet(str(given / f"{table}.parquet"))
        rows.coalesce(1).write.option("maxRecordsPerFile", rows.count() // 3 + 1).parquet(str(tmp_path / f"{table}.parquet"))
    drop = ["staged_key", "archive_key"]
    rows = lambda tables: sorted(map(str, getattr(jobs, job)(spark, str(tables)).drop(*drop).collect()))
    assert rows(tmp_path) == rows(given)


def test_batch_split_over_micro_batches_is_loaded_whole(spark, tmp_path):
    from lakeload.streaming import pipelines
    t = dt.datetime
    key = "parquets/hired_employees/2021-01-01_00-00-00_a.csv.parquet"  # made-up batch
    schema = "id long, name string, datetime timestamp_ntz, department_id long, job_id long, ingestion_datetime timestamp_ntz, object_key string"
    deps, jbs = spark.createDataFrame([(1, "Audit")], "id long, department string"), spark.createDataFrame([(1, "Clerk")], "id long, job string")
    for i in (1, 2, 3):
        spark.createDataFrame([(i, "n", t(2021, i, 5), 1, 1, t(2021, 1, 1), key)], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        if i > 1:  # two files in two micro-batches, then a third in a later run
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
            report = pipelines.running_hires_by_quarter(spark, stream, deps, jbs, str(tmp_path / "run"))
            assert [tuple(r) for r in report.collect()] == [("Audit", "Clerk", i, 0, 0, 0)]


def test_notices_of_one_time_load_by_event_id(spark):
    from lakeload.streaming.pipelines import notification_order
    t = dt.datetime(2021, 1, 1)
    notices = spark.createDataFrame([("a", "jobs", t, 7), ("b", "jobs", t, 3), ("c", "departments", t, 5)],
                                    "object_key string, table_name string, event_time timestamp, event_id long")
    assert [r.object_key for r in notification_order(notices).orderBy("_order").collect()] == ["b", "c", "a"]
