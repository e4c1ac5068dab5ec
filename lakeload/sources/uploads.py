"""Captured upload requests re-aimed as tables: decode, validate and extract file parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions import multipart as mp
from lakeload.sources.files import classify, file_verdicts, parsed_lines
from lakeload.specs import UNKNOWN_TABLE


def decode(requests: DataFrame) -> DataFrame:
    """request_id, payload (bytes; NULL for invalid base64) and payload_bytes."""
    payload = mp.decode_body(F.col("body"), F.col("is_base64"))
    return requests.select("request_id", payload.alias("payload")).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long"))


def with_boundary(requests: DataFrame) -> DataFrame:
    ctype = mp.content_type(F.col("headers"))
    return requests.withColumn("_ctype", ctype).withColumn("boundary", mp.boundary(F.col("_ctype")))


def all_parts(requests: DataFrame) -> DataFrame:
    """Every multipart section of decodable requests with a boundary: request_id, part_no,
    filename (NULL when none), the request's content type and content."""
    df = with_boundary(requests).withColumn("payload", mp.decode_body(F.col("body"), F.col("is_base64")))
    df = df.filter(F.col("payload").isNotNull() & F.col("boundary").isNotNull())
    exploded = df.select("request_id", "received_at", F.col("_ctype").alias("content_type"),
                         F.posexplode(mp.sections(F.col("payload"), F.col("boundary"))).alias("_pos", "_section"))
    headers = mp.section_headers(F.col("_section"))
    return exploded.select("request_id", "received_at", "content_type", (F.col("_pos") + 1).cast("int").alias("part_no"),
                           mp.section_filename(headers).alias("filename"),
                           mp.section_content(F.col("_section")).alias("content"))


def extract(requests: DataFrame) -> DataFrame:
    """One row per part that carries a filename: request_id, part_no, filename, content."""
    return all_parts(requests).filter(F.col("filename").isNotNull()).select(
        "request_id", "part_no", "filename", "content")


PART_IDS = ["request_id", "part_no"]


def validate(requests: DataFrame, parts: DataFrame | None = None, verdicts: DataFrame | None = None) -> DataFrame:
    """request_id, boundary, status and reason, as the upload endpoint would answer.

    File parts are parsed with the same CSV rules as uploaded files; all parts of all requests are
    judged in one pass and folded back per request with a group-by. ``parts`` and ``verdicts``
    are what ``all_parts`` and, for the file parts, ``file_verdicts`` gave, if they are at hand already.
    """
    base = with_boundary(requests).select(
        "request_id", "boundary", "_ctype", "is_base64",
        (F.col("is_base64") & ~mp.valid_base64(F.col("body"))).alias("_bad64"))
    parts = classify(all_parts(requests) if parts is None else parts)
    if verdicts is None:
        file_parts = parts.filter(F.col("filename").isNotNull())
        verdicts = file_verdicts(file_parts, parsed_lines(file_parts, PART_IDS), PART_IDS)
    per_part = parts.join(verdicts.select(*PART_IDS, "good"), PART_IDS, "left")
    per_request = per_part.groupBy("request_id").agg(
        F.count_if(F.octet_length("content") > 0).alias("_nonempty"),
        F.count_if(F.col("filename").isNotNull()).alias("_files"),
        F.count_if(F.col("filename").isNotNull() & (F.col("table_name") == UNKNOWN_TABLE)).alias("_unknown"),
        F.count_if(F.col("filename").isNotNull() & (F.col("table_name") != UNKNOWN_TABLE)
                   & ~F.coalesce(F.col("good"), F.lit(False))).alias("_bad"))
    j = base.join(per_request, "request_id", "left")
    zero = F.lit(0)
    outcomes = [
        (F.col("_ctype").isNull(), 400, "missing_content_type"),
        (F.col("boundary").isNull(), 400, "missing_boundary"),
        (F.col("_bad64"), 400, "bad_base64"),
        (F.coalesce("_nonempty", zero) == 0, 400, "no_content"),
        (F.coalesce("_files", zero) == 0, 500, "no_filename"),
        (F.col("_unknown") > 0, 500, "unknown_file"),
        (F.col("_bad") > 0, 500, "parse_error"),
    ]
    status, reason = F.when(F.lit(False), F.lit(None)), F.when(F.lit(False), F.lit(None))
    for cond, code, why in outcomes:
        status, reason = status.when(cond, F.lit(code)), reason.when(cond, F.lit(why))
    return j.select("request_id", "boundary", status.otherwise(F.lit(200)).cast("int").alias("status"),
                    reason.otherwise(F.lit("ok")).cast("string").alias("reason"))
