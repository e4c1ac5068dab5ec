"""Stream-stream matches against plain comparisons, in one run and across restarts."""

import datetime as dt

import pytest

from lakeload import jobs
from lakeload.streaming.matching import close_streams, match_stream
from lakeload.streaming.pipelines import counted_notifications

HOUR = dt.timedelta(hours=1)


def by_hand(objects, told):
    """``objects`` maps keys to times, ``told`` event ids to (key, time)."""
    rows, used = set(), set()
    for key, at in objects.items():
        near = sorted((t, i) for i, (k, t) in told.items() if k == key and abs(t - at) <= HOUR)
        used |= {i for _, i in near}
        rows.add((key, "matched", at, near[0][1], near[0][0]) if near else (key, "not_notified", at, None, None))
    return rows | {(k, "not_staged", None, i, t) for i, (k, t) in told.items() if i not in used}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables(spark, data_root, scale):
    tables = str(data_root / scale)
    objects = {}
    for name in ("staged_departments", "staged_jobs", "staged_hires"):
        objects |= {r.object_key: r.ingestion_datetime for r in spark.read.parquet(f"{tables}/{name}.parquet").select("object_key", "ingestion_datetime").distinct().collect()}
    told = {r.event_id: (r.object_key, r.event_time) for r in counted_notifications(spark.read.parquet(f"{tables}/object_events.parquet")).collect()}
    found = jobs.match_notifications_stream(spark, tables).collect()
    assert objects and set(map(tuple, found)) == by_hand(objects, told) and len(found) == len(set(found))


def test_restarts_and_a_stream_that_runs_ahead(spark, tmp_path):
    start = dt.datetime(2021, 1, 1)
    key = lambda k: f"parquets/jobs/2021-01-{k:02d}_00-00-00_a.csv.parquet"
    # made-up objects, one a day; some notices are far off, missing, doubled or for other keys
    objects = {key(k): start + dt.timedelta(days=k) for k in range(1, 25)}
    told = {k: (key(k), objects[key(k)] + HOUR * (k % 4) / 2 - HOUR / 2) for k in range(1, 25) if k % 5} | {100 + k: (key(k), objects[key(k)] - HOUR) for k in (3, 4)} | {200: (key(28), start)}
    events = [(i, t, "ObjectCreated:Put", k) for i, (k, t) in told.items()]
    staged_schema, event_schema = "object_key string, ingestion_datetime timestamp_ntz", "event_id long, event_time timestamp, event_name string, object_key string"
    rows = list(objects.items())
    last = [e for e in events if e[0] == 24]
    steps = [(rows[:4] * 2, events), (rows[4:15], events[:2]), (rows[15:], last)]  # all notices come first, some again
    for staged_part, event_part in steps:
        for folder, part, schema in (("staged", staged_part, staged_schema), ("events", event_part, event_schema)):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / folder))
        match_stream(spark, {"jobs": spark.readStream.schema(staged_schema).parquet(str(tmp_path / "staged"))}, spark.readStream.schema(event_schema).parquet(str(tmp_path / "events")), str(tmp_path / "run"))
    found = close_streams(spark, {"jobs": spark.read.parquet(str(tmp_path / "staged"))}, spark.read.parquet(str(tmp_path / "events")), str(tmp_path / "run")).collect()
    assert set(map(tuple, found)) == by_hand(objects, told) and len(found) == len(set(found))
    early = spark.read.parquet(str(tmp_path / "run/pairs")).where("object_key IS NULL OR event_id IS NULL")
    assert not early.isEmpty()  # some are reported before the end
