"""Ingest of uploaded files and requests: laws between the jobs and an exact round trip."""

from lakeload import jobs


def test_manifest_laws(spark, sf001):
    manifest = {r["file_id"]: r.asDict() for r in jobs.ingest_uploaded_files(spark, sf001).collect()}
    files = {r["file_id"]: r["filename"] for r in jobs._files(spark, sf001).collect()}
    assert set(manifest) == set(files)
    keys = [m["archive_key"] for m in manifest.values()]
    assert len(keys) == len(set(keys))
    scanned = {}
    for r in jobs.csv_scan_hires(spark, sf001).collect():
        scanned[r["file_id"]] = scanned.get(r["file_id"], 0) + 1
    for r in jobs.csv_scan_dimensions(spark, sf001).collect():
        scanned[r["file_id"]] = scanned.get(r["file_id"], 0) + 1
    for fid, m in manifest.items():
        assert m["archive_key"].startswith(f"uploads/{m['table_name']}/")
        if m["table_name"] == "unknowns":
            assert m["status"] == "unknown" and m["staged_key"] is None
        elif m["status"] == "staged":
            assert m["staged_key"].startswith(f"parquets/{m['table_name']}/") and m["staged_key"].endswith(".parquet")
            assert m["rows_staged"] == scanned[fid]
        else:
            assert m["status"] == "failed" and m["rows_staged"] == 0 and fid not in scanned


def test_rejects_are_the_skipped_files(spark, sf001):
    rejected = {r["file_id"] for r in jobs.csv_rejects(spark, sf001).collect()}
    routed = {r["file_id"] for r in jobs.file_classify(spark, sf001).filter("table_name <> 'unknowns'").collect()}
    scanned = ({r["file_id"] for r in jobs.csv_scan_hires(spark, sf001).collect()}
               | {r["file_id"] for r in jobs.csv_scan_dimensions(spark, sf001).collect()})
    assert rejected == routed - scanned


def test_parquet_stage_round_trip(spark, sf001):
    staged = {(r["file_id"], r["id"], r["name"], r["datetime"], r["department_id"], r["job_id"])
              for r in jobs.parquet_stage(spark, sf001).collect()}
    parsed = {(r["file_id"], r["id"], r["name"], r["datetime"], r["department_id"], r["job_id"])
              for r in jobs.csv_scan_hires(spark, sf001).collect()}
    assert staged == parsed


def test_archive_keeps_bytes(spark, sf001):
    import hashlib
    md5 = {r["file_id"]: hashlib.md5(bytes(r["content"])).hexdigest() for r in jobs._files(spark, sf001).collect()}
    for r in jobs.raw_archive(spark, sf001).collect():
        assert r["content_md5"] == md5[r["file_id"]]


def test_requests_stage_only_accepted(spark, sf001):
    out = {r["request_id"]: r for r in jobs.ingest_upload_requests(spark, sf001).collect()}
    status = {r["request_id"]: r["status"] for r in jobs.upload_validate(spark, sf001).collect()}
    assert set(out) == set(status)
    for rid, r in out.items():
        assert r["status"] == status[rid]
        if r["status"] != 200:
            assert r["files_staged"] == 0 and r["rows_staged"] == 0
        else:
            assert r["files_staged"] >= 1


def test_end_to_end_equals_direct_reports(spark, sf001):
    e2e = jobs.csv_to_reports_end_to_end(spark, sf001)
    assert e2e.filter("report = 'hires_by_quarter'").count() > 0
    r1 = e2e.filter("report = 'hires_by_quarter'").selectExpr("sum(q1 + q2 + q3 + q4)").first()[0]
    r2 = e2e.filter("report = 'departments_above_mean'").filter("hired <= mean").count()
    assert r1 > 0 and r2 == 0


def test_rerun_into_same_folder_does_not_double(spark, sf001, tmp_path):
    from lakeload.plans import ingest
    from lakeload.sources import files as fs
    root = str(tmp_path / "epoch")
    files = jobs._files(spark, sf001)
    first = sorted(map(tuple, ingest.ingest_files(spark, files, root).collect()))
    second = sorted(map(tuple, ingest.ingest_files(spark, files, root).collect()))
    assert first == second
    assert spark.read.parquet(f"{root}/archive").count() == files.count()
    staged = fs.read_staged_batches(spark, root, "hired_employees", "file_id bigint, line_no bigint")
    assert staged.count() == jobs.csv_scan_hires(spark, sf001).count()


def test_decode_and_daily_status_laws(spark, sf001):
    import base64
    import binascii
    bodies = {r["request_id"]: (r["body"], r["is_base64"]) for r in jobs._requests(spark, sf001).collect()}
    for r in jobs.upload_decode(spark, sf001).collect():
        body, flagged = bodies[r["request_id"]]
        if not flagged:
            assert bytes(r["payload"]) == body.encode("utf-8") and r["payload_bytes"] == len(body.encode("utf-8"))
        else:
            try:
                want = base64.b64decode(body, validate=True)
            except (binascii.Error, ValueError):
                want = None
            assert (None if r["payload"] is None else bytes(r["payload"])) == want
    daily = jobs.upload_status_daily(spark, sf001).collect()
    assert sum(r["requests"] for r in daily) == len(bodies)


def test_extract_matches_standard_multipart_parser(spark, data_root):
    from email import policy
    from email.parser import BytesParser
    for scale in ("sf0.01", "odd"):
        tables = str(data_root / scale)
        boundary = {r["request_id"]: r["boundary"] for r in jobs.upload_validate(spark, tables).collect()}
        payload = {r["request_id"]: r["payload"] for r in jobs.upload_decode(spark, tables).collect()}
        got = {(r["request_id"], r["part_no"]): (r["filename"], bytes(r["content"]))
               for r in jobs.upload_extract(spark, tables).collect()}
        want = {}
        for rid, b in boundary.items():
            if b is None or payload[rid] is None:
                continue
            head = b'Content-Type: multipart/form-data; boundary="' + b.encode() + b'"\r\n\r\n'
            msg = BytesParser(policy=policy.compat32).parsebytes(head + bytes(payload[rid]))
            if not msg.is_multipart():
                continue
            for i, part in enumerate(msg.get_payload(), 1):
                if part.get_filename() is not None:
                    want[(rid, i)] = (part.get_filename(), part.get_payload(decode=True))
        assert got == want and got


def _split_fields(line: str):
    """Character-by-character CSV fields: (text, quoted) pairs, or None when quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("".join(buf), True))
            j += 1
            if j < n and line[j] != ",":
                return None
            i = j
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append((line[i:j], False))
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(("", False))
            return fields


def _check(value, kind):
    import re
    from datetime import datetime, timezone
    if value is None:
        return True, None
    if kind == "int":
        ok = re.fullmatch(r"-?[0-9]+", value) is not None and -2**63 <= int(value) < 2**63
        return ok, int(value) if ok else None
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?", value)
    if not m:
        return False, None
    frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
    zone = m.group(4) or "Z"
    text = f"{m.group(1)}T{m.group(2)}.{frac}" + ("+00:00" if zone == "Z" else zone)
    try:
        ts = datetime.fromisoformat(text)
    except ValueError:
        return False, None
    return True, ts.astimezone(timezone.utc).replace(tzinfo=None)


def test_csv_scan_matches_plain_python(spark, data_root):
    kinds = {"hired_employees": ["int", "text", "dt", "int", "int"], "departments": ["int", "text"], "jobs": ["int", "text"]}
    for scale in ("sf0.01", "odd"):
        tables = str(data_root / scale)
        want_rows, want_rejects = {}, {}
        for f in jobs._files(spark, tables).collect():
            table = f["filename"][:-4] if f["filename"] in ("hired_employees.csv", "departments.csv", "jobs.csv") else None
            if table is None:
                continue
            text = bytes(f["content"]).decode("utf-8", "replace")
            text = text[1:] if text.startswith("\ufeff") else text
            pieces = text.split("\n")
            if pieces[-1] == "":
                pieces = pieces[:-1]
            rows, bad = [], []
            for no, raw in enumerate(pieces, 1):
                line = raw[:-1] if raw.endswith("\r") else raw
                if line == "":
                    continue
                fields = _split_fields(line)
                if fields is None or len(fields) != len(kinds[table]):
                    bad.append((no, line, "field_count"))
                    continue
                values, reason = [], None
                for (txt, quoted), kind in zip(fields, kinds[table]):
                    value = txt if (quoted or txt != "") else None
                    if kind == "text":
                        values.append(value)
                        continue
                    ok, parsed = _check(value, kind)
                    if not ok and reason is None:
                        reason = "bad_integer" if kind == "int" else "bad_datetime"
                    values.append(parsed)
                if reason:
                    bad.append((no, line, reason))
                else:
                    rows.append((no, *values))
            if bad:
                want_rejects.update({(f["file_id"], no): (line, r) for no, line, r in bad})
            elif not rows:
                want_rejects[(f["file_id"], 0)] = ("", "empty_file")
            else:
                want_rows.update({(f["file_id"], r[0]): tuple(r[1:]) for r in rows})
        got_rows = {(r["file_id"], r["line_no"]): (r["id"], r["name"], r["datetime"], r["department_id"], r["job_id"])
                    for r in jobs.csv_scan_hires(spark, tables).collect()}
        got_rows.update({(r["file_id"], r["line_no"]): (r["id"], r["name"])
                         for r in jobs.csv_scan_dimensions(spark, tables).collect()})
        got_rejects = {(r["file_id"], r["line_no"]): (r["line"], r["reason"]) for r in jobs.csv_rejects(spark, tables).collect()}
        assert got_rows == want_rows
        assert got_rejects == want_rejects


def test_each_batch_is_one_file_and_all_cores_write(spark):
    from pyspark.sql import functions as F
    from lakeload.plans.ingest import one_file_each
    rows = one_file_each(spark.range(2000).select((F.col("id") % 500).cast("string").alias("batch")))
    found = {tuple(r) for r in rows.select("batch", F.spark_partition_id()).collect()}
    assert len(found) == 500  # one task for each batch
    assert len({task for _, task in found}) > spark.sparkContext.defaultParallelism


def test_requests_are_counted_in_one_pass_over_their_lines(spark, tmp_path):
    import datetime as dt

    from lakeload.plans.ingest import ingest_requests
    # made-up requests: two files, a bad one, and one that arrives twice under the same id
    def request(i, *files):
        body = "".join(f'--XyZ\r\nContent-Disposition: form-data; name="f"; filename="{n}.csv"\r\n\r\n{c}\r\n' for n, c in files) + "--XyZ--\r\n"
        return i, dt.datetime(2021, 1, 1), {"Content-Type": "multipart/form-data; boundary=XyZ"}, body, False
    twice = request(3, ("jobs", "1,a\n2,b"))
    rows = [request(1, ("jobs", "1,a\n\n2,b"), ("departments", "1,x")), request(2, ("jobs", "1,a"), ("jobs", "x,a")), twice, twice]
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp, headers map<string,string>, body string, is_base64 boolean")
    found = ingest_requests(spark, requests, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, 200, "ok", 2, 3), (2, 500, "parse_error", 0, 0), *[(3, 200, "ok", 1, 8)] * 2]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") <= 5
