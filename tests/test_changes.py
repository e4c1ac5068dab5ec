"""Changes of the served tables against loading everything again after each event."""

import datetime as dt
import random

import pytest

from lakeload.streaming.changes import ServedChanges

DAY = dt.datetime(2021, 1, 1)


def load(notices, staged):
    """Served rows after loading the noticed objects one by one in notice order."""
    first = {}
    for at, key in notices:
        first[key] = min(at, first.get(key, at))
    served = {"departments": {}, "jobs": {}, "hired_employees": {}}
    for key in sorted(first, key=first.get):
        table = key.split("/")[1]
        own = served[table]
        rows = {r for r in staged[table] if r[-1] == key}
        tuples = {r[:-1] for r in rows} - {(i, *v) for i, v in own.items()}
        good = []
        for i, *values in tuples:
            ok = i is not None and i not in own and sum(t[0] == i for t in tuples) == 1 and len(values[0] or "") <= 255
            if table == "hired_employees":
                ok = ok and (values[2] is None or values[2] in served["departments"]) and (values[3] is None or values[3] in served["jobs"])
            if ok:
                good.append((i, tuple(values)))
        own.update(good)
    return {(t, i): v for t, rows in served.items() for i, v in rows.items()}


def made_up(seed):
    """Small tables with clashing ids, and notices in any order, some of them repeated."""
    rng = random.Random(seed)
    keys = [f"parquets/{t}/2021-01-{k + 1:02d}_00-00-00_a.csv.parquet" for t in ("departments", "jobs", "hired_employees") for k in range(6)]
    staged = {"departments": [], "jobs": [], "hired_employees": []}
    for key in keys:
        table = key.split("/")[1]
        for _ in range(rng.randrange(1, 6)):
            row = (rng.choice([None, 1, 2, 3]), rng.choice(["a", "b", None, "x" * 256]))
            if table == "hired_employees":
                row += (rng.choice([None, DAY]), rng.choice([None, 1, 2]), rng.choice([None, 3]))
            staged[table].append((*row, key))
    events = [(n, DAY + dt.timedelta(hours=rng.randrange(8)), rng.choice(["ObjectCreated:Put"] * 6 + ["ObjectRemoved:Delete"]), rng.choice([*keys, "uploads/x"])) for n in range(40)]
    rng.shuffle(events)
    return staged, events


@pytest.mark.parametrize("seed, sizes", [(1, [40]), (2, [13, 1, 20, 6]), (3, [5] * 8)])
def test_changes_equal_full_loads_after_each_event(spark, tmp_path, seed, sizes):
    staged, events = made_up(seed)
    value = {"departments": "department string", "jobs": "job string", "hired_employees": "name string, datetime timestamp_ntz, department_id long, job_id long"}
    frames = {t: spark.createDataFrame(rows, f"id long, {value[t]}, object_key string") for t, rows in staged.items()}
    at, frames_of = 0, []
    for size in sizes:
        part = [(*e, at + k) for k, e in enumerate(events[at:at + size])]
        frames_of.append(spark.createDataFrame(part + part[:1], "event_id long, event_time timestamp, event_name string, object_key string, arrived long"))
        at += size
    for commit, frame in enumerate(frames_of):
        ServedChanges(spark, str(tmp_path / "run"), 4).take(frame, commit, frames)  # found again as after a restart
    tables = ServedChanges(spark, str(tmp_path / "run"), 4)
    tables.take(frames_of[-1], len(sizes) - 1, frames)  # a repeated micro-batch
    found = {(r.event_id, r.table_name, r.id): (r.change, r.name, r.datetime, r.department_id, r.job_id) for r in tables.changes().collect()}
    expected, before, notices = {}, {}, []
    for event_id, time, kind, key in events:
        if kind.startswith("ObjectCreated") and key.startswith("parquets"):
            notices.append(((time, event_id), key))
        after = load(notices, staged)
        for k, v in after.items():
            if before.get(k, 0) != v:
                expected[event_id, *k] = ("update" if k in before else "insert", *v, *[None] * (4 - len(v)))
        for k in set(before) - set(after):
            expected[event_id, *k] = ("delete", *before[k], *[None] * (4 - len(before[k])))
        before = after
    assert expected and found == expected


def test_served_rows_are_compared_where_they_lie(spark, tmp_path):
    """The table of served rows meets new offers bucket by bucket, without a shuffle of its own."""
    from lakeload.streaming import changes

    staged, events = made_up(5)
    value = {"departments": "department string", "jobs": "job string", "hired_employees": "name string, datetime timestamp_ntz, department_id long, job_id long"}
    frames = {t: spark.createDataFrame(rows, f"id long, {value[t]}, object_key string") for t, rows in staged.items()}
    rows = [(*e, k) for k, e in enumerate(events)]
    tables = ServedChanges(spark, str(tmp_path / "run"), 4)
    tables.take(spark.createDataFrame(rows, "event_id long, event_time timestamp, event_name string, object_key string, arrived long"), 0, frames)
    plan = changes._current(tables.served.rows(1))._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan
