"""Staged-batch analyses and constraint checks against DuckDB statements."""

import pytest

from lakeload import jobs
from lakeload.operators import batches
from lakeload.sources import staged


def test_json_fingerprint_keeps_null_positions(spark):
    df = spark.createDataFrame([(7, "x", None, 3, None), (7, "x", None, None, 3)],
                               "id long, name string, datetime timestamp_ntz, department_id long, job_id long")
    from lakeload.functions.tuples import HIRE_VALUES, json_fingerprint, pipe_fingerprint
    pipe = [r[0] for r in df.select(pipe_fingerprint(HIRE_VALUES)).collect()]
    js = [r[0] for r in df.select(json_fingerprint(HIRE_VALUES)).collect()]
    assert pipe[0] == pipe[1]
    assert js[0] != js[1] and all(len(h) == 32 for h in js)


def test_staged_scan_lineage(spark, sf001):
    df = jobs.staged_scan(spark, sf001)
    bad = df.filter("file_datetime <> date_trunc('second', ingestion_datetime) OR zone IS NULL").count()
    assert bad == 0


def test_replace_mode_matches_sequential(spark, sf001):
    from lakeload.functions.tuples import HIRE_VALUES
    from lakeload.sources.tables import read_staged
    rows = read_staged(spark, sf001, "hired_employees").withColumn(
        "md5", __import__("lakeload.functions.tuples", fromlist=["x"]).pipe_fingerprint(HIRE_VALUES)).collect()
    order = sorted({(r["ingestion_datetime"], r["object_key"]) for r in rows})
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["object_key"], []).append(r)
    prev, want = set(), []
    for _, key in order:
        delta = [r for r in by_batch[key] if r["md5"] not in prev]
        want += [(key, r["md5"]) for r in delta]
        prev = {r["md5"] for r in delta}
    got = [(r["object_key"], r["md5"]) for r in jobs.replace_mode_load(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_exact_percentiles_nearest_rank(spark):
    df = spark.createDataFrame([(1, v) for v in range(1, 11)] + [(2, 5)], "k long, lag long")
    got = {r["k"]: (r["p50_seconds"], r["p90_seconds"], r["p99_seconds"], r["row_count"])
           for r in batches.exact_percentiles(df, "k", "lag", [50, 90, 99]).collect()}
    assert got == {1: (5, 9, 10, 10), 2: (5, 5, 5, 1)}


def test_approx_within_bounds(spark, sf001):
    exact = {r["department_id"]: r["n"] for r in
             jobs._staged(spark, sf001).groupBy("department_id").agg(
                 __import__("pyspark.sql.functions", fromlist=["x"]).count_distinct("name").alias("n")).collect()}
    for r in jobs.approx_distinct_names_by_department(spark, sf001).collect():
        e = exact[r["department_id"]]
        assert abs(r["distinct_names_est"] - e) <= 0.05 * max(e, 1)


STAGED_SCHEMA = ("id long, name string, datetime timestamp_ntz, department_id long, job_id long, "
                 "ingestion_datetime timestamp_ntz, object_key string")


def test_resent_batches_made_up(spark):
    import datetime as dt
    from lakeload.functions.tuples import HIRE_VALUES
    t = dt.datetime
    # made-up batches: b repeats part of a, c repeats a and b entirely, d brings a new tuple
    rows = [(1, "x", None, 1, 1, t(2021, 1, 1), "a"), (2, "y", None, None, 2, t(2021, 1, 1), "a"),
            (3, "z", None, 1, None, t(2021, 1, 2), "b"), (1, "x", None, 1, 1, t(2021, 1, 2), "b"),
            (1, "x", None, 1, 1, t(2021, 1, 3), "c"), (3, "z", None, 1, None, t(2021, 1, 3), "c"),
            (3, "z", None, 1, None, t(2021, 1, 3), "c"), (4, "w", None, 2, 2, t(2021, 1, 4), "d")]
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    got = [(r["object_key"], r["row_count"], r["sources"]) for r in batches.resent_batches(df, HIRE_VALUES).collect()]
    assert got == [("c", 3, ["a", "b"])]


def test_exact_percentiles_across_buckets(spark):
    import math
    import random
    rnd = random.Random(7)
    rows = [(rnd.choice([1, 2, None]), rnd.randint(0, 40)) for _ in range(500)] + [(3, 5)]
    df = spark.createDataFrame(rows, "k long, lag long")
    got = {r["k"]: (r["row_count"], r["p50_seconds"], r["p90_seconds"], r["p99_seconds"])
           for r in batches.exact_percentiles(df, "k", "lag", [50, 90, 99], bucket_width=3).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        vals = sorted(v for kk, v in rows if kk == k)
        n = len(vals)
        want[k] = (n, *[vals[math.ceil(p * n / 100) - 1] for p in (50, 90, 99)])
    assert got == want


def test_keyed_merge_in_two_steps_equals_one(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from lakeload.plans.keyed import merge_latest_into_keyed_table
    from lakeload.sources.tables import read_staged
    staged = read_staged(spark, sf001, "hired_employees")
    attrs = ["name", "datetime", "department_id", "job_id"]
    cut = staged.select(F.percentile_approx("ingestion_datetime", 0.5)).first()[0]
    late, early = staged.filter(F.col("ingestion_datetime") > cut), staged.filter(F.col("ingestion_datetime") <= cut)
    root = str(tmp_path / "keyed")
    # later batches first, then the earlier ones and a replay of the later ones
    merge_latest_into_keyed_table(spark, late, "id", attrs, root)
    merge_latest_into_keyed_table(spark, early, "id", attrs, root)
    two = merge_latest_into_keyed_table(spark, late, "id", attrs, root)
    one = jobs.latest_hire_per_id(spark, sf001)
    assert sorted(map(tuple, two.collect()), key=repr) == sorted(map(tuple, one.collect()), key=repr)


def test_distinct_tuples_by_batch_bounds(spark, data_root):
    from pyspark.sql import functions as F
    from lakeload.functions.tuples import HIRE_VALUES, json_fingerprint
    for scale in ("sf0.01", "odd"):
        tables = str(data_root / scale)
        staged = jobs._staged(spark, tables)
        exact = {r["object_key"]: (r["n"], r["d"]) for r in staged.groupBy("object_key").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct(json_fingerprint(HIRE_VALUES)).alias("d")).collect()}
        for r in jobs.approx_distinct_tuples_by_batch(spark, tables).collect():
            n, d = exact[r["object_key"]]
            assert r["row_count"] == n
            if n < 1000:
                assert r["distinct_est"] == d
            else:
                assert abs(r["distinct_est"] - d) <= 0.05 * d


def test_top_departments_bounds(spark, sf001):
    from pyspark.sql import functions as F
    staged = jobs._staged(spark, sf001).filter(F.col("department_id").isNotNull())
    counts = {r["department_id"]: r["n"] for r in staged.groupBy("department_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    top20 = set(sorted(counts, key=lambda k: -counts[k])[:20])
    got = jobs.approx_top_departments(spark, sf001).collect()
    assert len(got) == 10
    for r in got:
        assert r["department_id"] in top20 and abs(r["est_rows"] - counts[r["department_id"]]) <= 0.01 * counts[r["department_id"]]
    listed = {r["department_id"] for r in got}
    assert all(k in listed for k, n in counts.items() if n > 0.05 * total)


def test_lag_percentile_estimates_near_exact(spark, sf001):
    exact = {r["department_id"]: r for r in jobs.ingestion_lag_by_department(spark, sf001).collect()}
    for r in jobs.approx_ingestion_lag_percentiles(spark, sf001).collect():
        e = exact[r["department_id"]]
        assert r["row_count"] == e["row_count"]
        for p in (50, 90, 99):
            assert abs(r[f"p{p}_seconds"] - e[f"p{p}_seconds"]) <= 0.05 * max(e[f"p{p}_seconds"], 1)
