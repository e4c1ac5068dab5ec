"""Copies, distinct contents, summaries by period and misnamed files against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakeload import jobs
from lakeload.functions.tuples import HIRE_VALUES
from lakeload.operators.copies import copy_differences, differing_leaves, leaf_digests, rows_of
from lakeload.plans.contents import ContentArchive
from lakeload.sources.tables import read_staged


def test_copies_are_compared_where_their_digests_differ(spark, data_root):
    rows = read_staged(spark, str(data_root / "sf0.001"), "hired_employees").select("object_key", *HIRE_VALUES)
    first = rows.first()
    swapped = spark.createDataFrame([(first.object_key, -1, None, None, None, 5), (first.object_key, -1, None, None, 5, None)], rows.schema)
    whole, other = rows.unionByName(swapped.limit(1)).cache(), rows.where(F.col("id").isNull() | (F.col("id") != first.id)).unionByName(swapped.where("job_id IS NULL")).cache()
    leaves = differing_leaves(leaf_digests(whole, "object_key", HIRE_VALUES), leaf_digests(other.repartition(3), "object_key", HIRE_VALUES), "object_key")
    counts = [Counter(map(tuple, df.collect())) for df in (whole, other)]
    expected = {(*r, counts[0][r], counts[1][r]) for r in counts[0] | counts[1] if counts[0][r] != counts[1][r]}
    found = copy_differences(whole, other, leaves, "object_key", HIRE_VALUES, ("a", "b")).collect()
    assert expected and set(map(tuple, found)) == expected and len(found) == len(expected)
    assert rows_of(whole, leaves, "object_key", HIRE_VALUES).count() < whole.count() / 10
    same = leaf_digests(whole, "object_key", HIRE_VALUES)
    assert differing_leaves(same, same, "object_key").isEmpty()


def test_equal_contents_are_stored_once(spark, tmp_path):
    at = dt.datetime(2021, 1, 1)
    # made-up items: repeats within a run, across sources and across runs
    items = [("file", 1, 0, at, b"x"), ("file", 2, 0, at + dt.timedelta(1), b"x"), ("request", 1, 1, at - dt.timedelta(1), b"x"), ("file", 3, 0, at, b""), ("file", 4, 0, at, b"y")]
    schema = "source string, source_id long, part_no int, received_at timestamp, content binary"
    archive = ContentArchive(spark, str(tmp_path))
    archive.add(spark.createDataFrame(items, schema), "one")
    again = [("file", 9, 0, at, b"y"), ("file", 10, 0, at, b"z")]
    for _ in range(2):  # a repeated run changes nothing
        archive.add(spark.createDataFrame(again, schema), "two")
    stored = [(r.content_key, bytes(r.content)) for r in archive.contents().collect()]
    assert sorted(c for _, c in stored) == [b"", b"x", b"y", b"z"]
    content = dict(stored)
    found = {(r.source, r.source_id, r.part_no): (content[r.content_key], r.bytes, r.copies, r.first_received) for r in archive.items().collect()}
    every = items + again
    assert found == {(s, i, p): (c, len(c), sum(x[4] == c for x in every), min(x[3] for x in every if x[4] == c)) for s, i, p, _, c in every}


def test_archive_covers_files_and_request_parts(spark, data_root):
    tables = str(data_root / "sf0.001")
    found = jobs.archive_distinct_contents(spark, tables)
    parts = Counter(("request", r.request_id, r.part_no, r.bytes) for r in jobs.archive_request_parts(spark, tables).collect())
    files = Counter(("file", r.file_id, 0, r.bytes) for r in jobs.raw_archive(spark, tables).collect())
    assert Counter((r.source, r.source_id, r.part_no, r.bytes) for r in found.collect()) == parts + files


def test_periods_are_within_their_bounds(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = str(data_root / scale)
        tuples, lags, rows = defaultdict(set), defaultdict(list), Counter()
        for r in read_staged(spark, tables, "hired_employees").collect():
            t = r.ingestion_datetime
            for period in (("month", t.month), ("quarter", (t.month - 1) // 3 * 3 + 1), ("year", 1)):
                key = (period[0], dt.date(t.year, period[1], 1))
                rows[key] += 1
                tuples[key].add(tuple(r[c] for c in HIRE_VALUES))
                if r.datetime and r.datetime <= t:
                    lags[key].append(int((t - r.datetime) // dt.timedelta(seconds=1)))
        found = {(r.period_type, r.period_start): r for r in jobs.upload_metrics_by_period(spark, tables).collect()}
        assert set(found) == set(rows)
        for key, r in found.items():
            assert r.row_count == rows[key] and abs(r.distinct_est - len(tuples[key])) <= 0.05 * len(tuples[key])
            own = sorted(lags[key])
            for percent in (50, 90, 99):
                value = r[f"p{percent}_seconds"]
                if not own:
                    assert value is None
                    continue
                exact, slack = math.ceil(len(own) * percent / 100), max(1, len(own) / 100)
                places = [k for k, lag in enumerate(own, 1) if lag == value]
                assert places and places[0] - slack <= exact <= places[-1] + slack


def test_misnamed_files_go_where_their_content_belongs(spark, tmp_path):
    from lakeload.plans.routing import stage_misnamed_files
    from lakeload.sources.files import read_staged_batches
    departments, names = spark.createDataFrame([(1, "Audit"), (2, None), (3, "Both")], "id long, department string"), spark.createDataFrame([(1, "Clerk"), (2, "Both")], "id long, job string")
    # made-up uploads under other tables' names
    contents = {1: b"1,n,,1,2\n2,m,,,\n", 2: b"9,Audit\n8,New\n", 3: b"9,Clerk\n8,Audit\n", 4: b"1,Both\n", 5: b"", 6: b"\x1f\x8b\x00\xff\n", 7: b"5,Clerk\n6,Clerk\nx,y\n", 8: b'7,"Clerk"\r\n\r\n', 9: b"1,\n"}
    at = dt.datetime(2021, 1, 1)
    files = spark.createDataFrame([(i, "jobs_2.csv", at, None, c, "unknowns") for i, c in contents.items()],
                                  "file_id long, filename string, received_at timestamp, content_type string, content binary, table_name string")
    found = {r.file_id: tuple(r)[2:] for r in stage_misnamed_files(spark, files, departments, names, str(tmp_path)).collect()}
    assert found == {1: (2, 2, 0, 0, "hired_employees", "staged"), 2: (2, 0, 1, 0, "departments", "staged"), 3: (2, 0, 1, 1, None, "refused"), 4: (1, 0, 1, 1, None, "refused"),
                     5: (0, 0, 0, 0, None, "refused"), 6: (1, 0, 0, 0, None, "refused"), 7: (3, 0, 0, 2, "jobs", "refused"), 8: (1, 0, 0, 1, "jobs", "staged"), 9: (1, 0, 0, 0, None, "refused")}
    staged = {t: read_staged_batches(spark, str(tmp_path), t, "file_id long").collect() for t in ("hired_employees", "departments", "jobs")}
    assert {t: sorted((r.file_id, r.id) for r in rows) for t, rows in staged.items()} == {"hired_employees": [(1, 1), (1, 2)], "departments": [(2, 8), (2, 9)], "jobs": [(8, 7)]}
