"""The set-based incremental loads equal a literal batch-by-batch run."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from lakeload import jobs
from lakeload.functions.tuples import HIRE_VALUES
from lakeload.sources.tables import read_serving, read_staged
from lakeload.specs import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from tests.bruteforce import load_sequential


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def hires_expected(spark, sf001):
    staged = _rows(read_staged(spark, sf001, "hired_employees"))
    deps = {r["id"]: None for r in _rows(read_serving(spark, sf001, "departments"))}
    jbs = {r["id"]: None for r in _rows(read_serving(spark, sf001, "jobs"))}
    return load_sequential(staged, HIRE_VALUES, "name", {"department_id": deps, "job_id": jbs})


def test_hires_load_matches_sequential(spark, sf001, hires_expected):
    inserted, quarantine, metrics, _ = hires_expected
    got = {r["id"]: (tuple(r[c] for c in HIRE_VALUES), r["object_key"])
           for r in jobs.load_hires_incremental(spark, sf001).collect()}
    assert got == inserted


def test_quarantine_matches_sequential(spark, sf001, hires_expected):
    _, quarantine, _, _ = hires_expected
    got = Counter((r["object_key"], r["reason"], tuple(r[c] for c in HIRE_VALUES))
                  for r in jobs.quarantine_bad_rows(spark, sf001).collect())
    assert got == Counter(quarantine)


def test_metrics_match_sequential(spark, sf001, hires_expected):
    _, _, metrics, _ = hires_expected
    got = {r["object_key"]: (r["batch_rows"], r["state_rows"], r["delta_rows"], r["inserted_rows"],
                             r["quarantined_rows"]) for r in jobs.load_metrics(spark, sf001).collect()}
    assert got == metrics


def test_resume_equals_uninterrupted(spark, sf001, hires_expected):
    inserted, _, _, _ = hires_expected
    rows = jobs.resume_interrupted_load(spark, sf001).collect()
    assert len(rows) == len(inserted)
    assert {r["id"]: r["object_key"] for r in rows} == {k: v[1] for k, v in inserted.items()}


def test_star_load_matches_sequential(spark, sf001):
    dep_rows = _rows(read_staged(spark, sf001, "departments"))
    job_rows = _rows(read_staged(spark, sf001, "jobs"))
    hire_rows = _rows(read_staged(spark, sf001, "hired_employees"))
    dep_ins, _, _, dep_loaded = load_sequential(dep_rows, DEPARTMENTS.columns, "department")
    job_ins, _, _, job_loaded = load_sequential(job_rows, JOBS.columns, "job")
    hire_ins, _, _, _ = load_sequential(hire_rows, HIRE_VALUES, "name",
                                        {"department_id": dep_loaded, "job_id": job_loaded})
    got = Counter((r["table_name"], r["id"], r["object_key"]) for r in jobs.load_star_in_order(spark, sf001).collect())
    want = Counter([("departments", i, v[1]) for i, v in dep_ins.items()]
                   + [("jobs", i, v[1]) for i, v in job_ins.items()]
                   + [("hired_employees", i, v[1]) for i, v in hire_ins.items()])
    assert got == want


def test_export_equals_load(spark, sf001):
    exported = {tuple(r) for r in jobs.export_to_database(spark, sf001).collect()}
    loaded = {tuple(r[c] for c in HIRE_VALUES) for r in jobs.load_hires_incremental(spark, sf001).collect()}
    assert exported == loaded


def test_exported_star_equals_load(spark, sf001):
    columns = ["table_name", *HIRE_VALUES]
    exported = jobs.export_star_to_database(spark, sf001)
    assert exported.columns == columns
    loaded = jobs.load_star_in_order(spark, sf001).select(*columns)
    assert sorted(map(repr, exported.collect())) == sorted(map(repr, loaded.collect()))


def test_delta_preview_is_smallest_ids(spark, sf001, hires_expected):
    inserted, _, _, _ = hires_expected
    per_batch = {}
    for i, (_, key) in inserted.items():
        per_batch.setdefault(key, []).append(i)
    want = {(k, i) for k, ids in per_batch.items() for i in sorted(ids)[:20]}
    got = {(r["object_key"], r["id"]) for r in jobs.delta_preview(spark, sf001).collect()}
    assert got == want


def test_quarantine_reasons_by_batch(spark, sf001, hires_expected):
    _, quarantine, _, _ = hires_expected
    want = Counter((k, r) for k, r, _ in quarantine)
    got = {(r["object_key"], r["reason"]): r["candidates"] for r in jobs.quarantine_reasons_by_batch(spark, sf001).collect()}
    assert got == dict(want)


def test_orphans_resolved_later_matches_sequential(spark, sf001):
    dep_rows = _rows(read_staged(spark, sf001, "departments"))
    job_rows = _rows(read_staged(spark, sf001, "jobs"))
    hire_rows = _rows(read_staged(spark, sf001, "hired_employees"))
    _, _, _, dep_loaded = load_sequential(dep_rows, DEPARTMENTS.columns, "department")
    _, _, _, job_loaded = load_sequential(job_rows, JOBS.columns, "job")
    hire_ins, quarantine, _, _ = load_sequential(hire_rows, HIRE_VALUES, "name",
                                                 {"department_id": dep_loaded, "job_id": job_loaded})
    times = {r["object_key"]: r["ingestion_datetime"] for r in hire_rows}
    inserted = {v[0] for v in hire_ins.values()}
    first = {}
    for key, reason, tup in quarantine:
        if reason not in ("department_missing", "job_missing"):
            continue
        column = "department_id" if reason == "department_missing" else "job_id"
        missing = tup[3] if column == "department_id" else tup[4]
        k = (tup, column, missing)
        first[k] = min(first.get(k, times[key]), times[key])
    parents = {"department_id": dep_loaded, "job_id": job_loaded}
    want = Counter((tup[0], column, missing, at, parents[column][missing], tup in inserted)
                   for (tup, column, missing), at in first.items() if missing in parents[column])
    got = Counter((r["id"], r["column_name"], r["missing_id"], r["quarantined_at"], r["parent_loaded_at"],
                   r["loaded_later"]) for r in jobs.orphans_resolved_later(spark, sf001).collect())
    assert got == want and len(got) > 0


def test_full_reload_equals_fresh_load(spark, sf001):
    def rows(df):
        return Counter(tuple(r) for r in df.collect())
    assert rows(jobs.full_reload(spark, sf001)) == rows(jobs.load_star_in_order(spark, sf001))


def test_quarantine_resolution_matches_sequential(spark, sf001):
    dep_rows = _rows(read_staged(spark, sf001, "departments"))
    job_rows = _rows(read_staged(spark, sf001, "jobs"))
    hire_rows = _rows(read_staged(spark, sf001, "hired_employees"))
    _, _, _, dep_loaded = load_sequential(dep_rows, DEPARTMENTS.columns, "department")
    _, _, _, job_loaded = load_sequential(job_rows, JOBS.columns, "job")
    hire_ins, quarantine, _, _ = load_sequential(hire_rows, HIRE_VALUES, "name",
                                                 {"department_id": dep_loaded, "job_id": job_loaded})
    days = {r["object_key"]: r["ingestion_datetime"].date() for r in hire_rows}
    inserted = {v[0] for v in hire_ins.values()}
    want = {}
    for key, reason, tup in quarantine:
        q, done = want.get((days[key], reason), (0, 0))
        want[(days[key], reason)] = (q + 1, done + (tup in inserted))
    got = {(r["day"], r["reason"]): (r["quarantined"], r["loaded_later"])
           for r in jobs.quarantine_resolution_rate(spark, sf001).collect()}
    assert got == want


def test_pending_rows_are_shuffled_once(spark, sf001):
    from lakeload.operators.incremental import judge
    judged = judge(jobs._staged(spark, sf001), HIRED_EMPLOYEES, None, [])
    assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
