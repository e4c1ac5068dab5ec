"""Upkeep of the served tables on small rows made up for the tests, and laws on the given tables."""

from datetime import datetime

from lakeload import jobs
from lakeload.config import new_run_dir
from lakeload.plans.ingest import archive_request_parts

HIRE = "id long, name string, datetime timestamp_ntz, department_id long, job_id long"
AT = datetime(2021, 5, 1)


def keys(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id long")


def test_labels_keep_every_hire(spark, sf001):
    assert jobs.hires_labelled_as_of_upload(spark, sf001).count() == spark.read.parquet(f"{sf001}/staged_hires.parquet").count()


def test_request_parts_are_archived_unparsed_with_their_content_type(spark):
    kind = "multipart/form-data; boundary=B"
    part = lambda name, text: f'--B\r\nContent-Disposition: form-data; name="f"; filename="{name}"\r\n\r\n{text}\r\n'
    body = part("jobs.csv", "not,a,job") + part("año.bin", "") + "--B--\r\n"
    requests = spark.createDataFrame([(1, AT, {"Content-Type": kind}, body, False), (2, AT, {"Content-Type": kind}, body, False), (3, AT, {}, body, False), (4, AT, {"Content-Type": kind}, "?", True)],
                                     "request_id long, received_at timestamp, headers map<string,string>, body string, is_base64 boolean")
    found = archive_request_parts(spark, requests, new_run_dir(spark, "test-parts")).collect()
    assert sorted((r.request_id, r.part_no, r.filename, bytes(r.content), r.content_type) for r in found) == [
        (i, n, name, text, kind) for i in (1, 2) for n, name, text in ((1, "jobs.csv", b"not,a,job"), (2, "año.bin", b""))]
    assert len({r.archive_key for r in found}) == 4
