"""CSV, multipart and base64 parsing on small made-up inputs, odd rows included."""

import base64

from pyspark.sql import functions as F

from lakeload.functions.csvtext import parse_fields, text_lines
from lakeload.sources import uploads
from lakeload.specs import HIRED_EMPLOYEES, JOBS


def _lines(spark, text: bytes, schema):
    df = spark.createDataFrame([(1, bytearray(text))], "file_id long, content binary")
    lines = text_lines(df).filter("line <> ''")
    return [r.asDict() for r in lines.select("line_no", "line", *parse_fields(schema)).orderBy("line_no").collect()]


def test_csv_rules(spark):
    # made-up hire lines covering quoting, NULL versus empty text, zones and bad fields
    text = ('\ufeff1,"a, ""b""",2021-03-04T10:11:12+02:00,3,\r\n\r\n'
            '3,"",2021-03-04 10:11:12.5Z,-4,5\n4,x,04/03/2021 10:11,1,1\n5,y\n6,z,,1.0,2\n'
            '7,q,2021-02-30T00:00:00,1,1\n8,w,2021-01-01T00:00:00,99999999999999999999,1').encode()
    rows = {r["line_no"]: r for r in _lines(spark, text, HIRED_EMPLOYEES.schema)}
    assert set(rows) == {1, 3, 4, 5, 6, 7, 8}
    assert rows[1]["name"] == 'a, "b"' and rows[1]["job_id"] is None and rows[1]["reason"] is None
    assert str(rows[1]["datetime"]) == "2021-03-04 08:11:12"
    assert rows[3]["name"] == "" and rows[3]["department_id"] == -4
    assert rows[4]["reason"] == "bad_datetime"
    assert rows[5]["reason"] == "field_count"
    assert rows[6]["reason"] == "bad_integer"
    assert rows[7]["reason"] == "bad_datetime"
    assert rows[8]["reason"] == "bad_integer"


def test_dimension_lines(spark):
    rows = _lines(spark, b'4,"x, ""y"""\n3,""\n5,\n6,a,b', JOBS.schema)
    got = {r["line_no"]: (r["id"], r["job"], r["reason"]) for r in rows}
    assert got == {1: (4, 'x, "y"', None), 2: (3, "", None), 3: (5, None, None), 4: (None, None, "field_count")}


def _request(spark, rid, headers, body, b64=False):
    import datetime as dt
    return (rid, dt.datetime(2021, 1, 1), headers, body, b64)


def test_upload_requests(spark):
    # made-up multipart requests, one per outcome
    def body(*parts, bnd="XyZ"):
        out = ""
        for headers, content in parts:
            out += f"--{bnd}\r\n{headers}\r\n\r\n{content}\r\n"
        return out + f"--{bnd}--\r\n"
    ok = body(('Content-Disposition: form-data; name="file"; filename="jobs.csv"', "1,Analyst\n2,Clerk"))
    reqs = [
        _request(spark, 1, {"Content-Type": "multipart/form-data; boundary=XyZ"}, ok),
        _request(spark, 2, {"content-type": 'multipart/form-data; boundary="XyZ"'},
                 base64.b64encode(ok.encode()).decode(), True),
        _request(spark, 3, {"host": "h"}, ok),
        _request(spark, 4, {"Content-Type": "multipart/form-data"}, ok),
        _request(spark, 5, {"Content-Type": "multipart/form-data; boundary=XyZ"}, "YWJj*", True),
        _request(spark, 6, {"Content-Type": "multipart/form-data; boundary=XyZ"},
                 body(('Content-Disposition: form-data; name="file"; filename="jobs.csv"', ""))),
        _request(spark, 7, {"Content-Type": "multipart/form-data; boundary=XyZ"},
                 body(('Content-Disposition: form-data; name="note"', "hello"))),
        _request(spark, 8, {"Content-Type": "multipart/form-data; boundary=XyZ"},
                 body(('Content-Disposition: form-data; name="file"; filename="Jobs.csv"', "1,a"))),
        _request(spark, 9, {"Content-Type": "multipart/form-data; boundary=XyZ"},
                 body(('Content-Disposition: form-data; name="file"; filename="jobs.csv"', "1,a,b"))),
        _request(spark, 10, {"content-type": "", "Content-Type": "multipart/form-data; boundary=XyZ"}, ok),
    ]
    df = spark.createDataFrame(reqs, "request_id long, received_at timestamp, headers map<string,string>, "
                                     "body string, is_base64 boolean")
    got = {r["request_id"]: (r["status"], r["reason"]) for r in uploads.validate(df).collect()}
    assert got == {1: (200, "ok"), 2: (200, "ok"), 3: (400, "missing_content_type"), 4: (400, "missing_boundary"),
                   5: (400, "bad_base64"), 6: (400, "no_content"), 7: (500, "no_filename"),
                   8: (500, "unknown_file"), 9: (500, "parse_error"), 10: (200, "ok")}
    parts = {(r["request_id"], r["part_no"]): (r["filename"], bytes(r["content"]))
             for r in uploads.extract(df).collect()}
    assert parts[(1, 1)] == ("jobs.csv", b"1,Analyst\n2,Clerk")
    assert parts[(2, 1)] == parts[(1, 1)]
    decoded = {r["request_id"]: r["payload"] for r in uploads.decode(df).collect()}
    assert decoded[5] is None and bytes(decoded[2]) == ok.encode()


def test_base64_padding_is_strict(spark):
    from lakeload.functions.multipart import decode_body
    df = spark.createDataFrame([("YWJj",), ("YWI=",), ("YWI",), ("YW*j",), ("",)], "b string")
    got = [r[0] for r in df.select(decode_body(df.b, __import__("pyspark.sql.functions", fromlist=["x"]).lit(True))).collect()]
    assert [None if g is None else bytes(g) for g in got] == [b"abc", b"ab", None, None, b""]


def test_boundary_prefix_inside_content_is_not_a_delimiter(spark):
    import datetime as dt
    # made-up request whose file content has a line starting with the boundary text
    body = ('--XyZ\r\nContent-Disposition: form-data; name="file"; filename="jobs.csv"\r\n\r\n'
            '1,a\r\n--XyZextra,b\r\n--XyZ--\r\n')
    df = spark.createDataFrame([(1, dt.datetime(2021, 1, 1), {"Content-Type": "multipart/form-data; boundary=XyZ"},
                                 body, False)],
                               "request_id long, received_at timestamp, headers map<string,string>, body string, "
                               "is_base64 boolean")
    parts = [(r["part_no"], bytes(r["content"])) for r in uploads.extract(df).collect()]
    assert parts == [(1, b"1,a\r\n--XyZextra,b")]


def test_line_of_many_fields_and_second_carriage_return(spark):
    from lakeload.functions.csvtext import line_reason, text_lines
    from lakeload.specs import SPECS
    content = b"," * 100_000 + b"\n1,Audit\r\r\n"  # made-up dirty file
    lines = text_lines(spark.createDataFrame([(content,)], "content binary")).select("line", line_reason(SPECS["departments"].schema, F.col("line")).alias("reason")).collect()
    assert lines[0].reason == "field_count" and lines[1].line == "1,Audit\r"


def test_false_closing_line_and_accented_filename(spark):
    from lakeload.functions import multipart as mp
    body = ('--XyZ\r\nContent-Disposition: form-data; name="f"; filename="año.csv"\r\n\r\n1,a\r\n--XyZ--extra,b\r\n2,c\r\n--XyZ--\r\n').encode()
    parts = spark.createDataFrame([(body,)], "body binary").select(F.explode(mp.sections(F.col("body"), F.lit("XyZ"))).alias("s"))
    found = parts.select(mp.section_filename(mp.section_headers(F.col("s"))), mp.section_content(F.col("s"))).collect()
    assert [(r[0], bytes(r[1])) for r in found] == [("año.csv", b"1,a\r\n--XyZ--extra,b\r\n2,c")]


def test_long_ids_keep_their_own_names(spark):
    from lakeload.plans.ingest import _source_name
    ids = [7, 1234567890123456788, 1234567890123456789]
    assert [r[0] for r in spark.createDataFrame([(i,) for i in ids], "i long").select(_source_name(F.col("i"))).collect()] == ["000000000007", str(ids[1]), str(ids[2])]


def test_header_parameters_and_boundaries_of_any_text(spark):
    from lakeload.functions import multipart as mp
    values = ['form-data; name="a; filename=jobs.csv"', 'form-data; name="a; filename=x"; FILENAME="b;c.csv"', "filename=d.csv; x=1",
              'form-data; name="open; filename=e.csv', "form-data; xfilename=f.csv", "; " * 20_000 + "filename=g.csv"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(mp.parameter(F.col("v"), "filename")).collect()] == [None, "b;c.csv", "d.csv", "e.csv", None, "g.csv"]
    # made-up boundaries that hold pattern characters
    for boundary in (r"x\E(", r"\Q", "a.*[", r"\E\E"):
        body = f"--{boundary}\r\nh: 1\r\n\r\n1,a\r\n--{boundary}--\r\n".encode()
        row = spark.createDataFrame([(body, boundary)], "body binary, b string").select(mp.sections(F.col("body"), F.col("b")).alias("s")).first()
        assert row.s == ["\r\nh: 1\r\n\r\n1,a"]


def test_a_final_line_end_is_not_overlooked(spark):
    from lakeload.functions.csvtext import line_reason
    from lakeload.functions.multipart import valid_base64
    lines = spark.createDataFrame([("1,n,,2,3\r",), ("1,n,2021-01-01T00:00:00\r,2,3",), ("1,n,,2,3",)], "line string")
    assert [r[0] for r in lines.select(line_reason(HIRED_EMPLOYEES.schema, F.col("line"))).collect()] == ["bad_integer", "bad_datetime", None]
    bodies = spark.createDataFrame([("YWJj\n",), ("YWJj",)], "b string")
    assert [r[0] for r in bodies.select(valid_base64(F.col("b"))).collect()] == [False, True]


def test_archive_keys_differ_whatever_files_are_called(spark):
    import datetime as dt
    from lakeload.sources.files import archive_keys
    at = dt.datetime(2021, 1, 1)
    names = {1: "x", 2: "x", 3: "x.2", 4: "x..2", 5: "x...2", 6: "x", 7: "y.1", 8: ""}
    files = spark.createDataFrame([(i, n, at, "unknowns") for i, n in names.items()], "file_id long, filename string, received_at timestamp, table_name string")
    keys = {r.file_id: r.archive_key for r in archive_keys(files).collect()}
    assert len(set(keys.values())) == len(names)
    plain = "uploads/unknowns/2021-01-01_00-00-00_"
    assert {i: k for i, k in keys.items() if i not in (2, 6)} == {i: plain + n for i, n in names.items() if i not in (2, 6)}
    used = spark.createDataFrame([(k,) for k in keys.values()], "archive_key string")
    again = {r.archive_key for r in archive_keys(files, used=used).collect()}
    assert len(again) == len(names) and not again & set(keys.values())


def test_lines_end_alike_in_every_mix_of_line_ends(spark):
    import itertools
    # made-up contents: every short mix of line ends, text and byte-order marks
    contents = ["".join(c) for n in range(5) for c in itertools.product("\r\na﻿", repeat=n)]
    def expected(text):
        pieces = text.removeprefix("﻿").split("\n")
        return [p.removesuffix("\r") for p in (pieces if pieces[-1] else pieces[:-1])]
    files = spark.createDataFrame([(c, c.encode()) for c in contents] + [("nothing", None)], "name string, content binary")
    found = {}
    for r in text_lines(files).orderBy("line_no").collect():
        found.setdefault(r.name, []).append((r.line_no, r.line))
    assert found == {c: [*enumerate(expected(c), 1)] for c in contents if expected(c)}


def test_lines_of_all_tables_parse_in_code_that_java_compiles(spark, capsys):
    import re

    from lakeload.functions.csvtext import parse_lines
    from lakeload.sources.files import parsed_lines
    # made-up files, one id given twice, with lines of too few and too many fields
    files = spark.createDataFrame([(1, "hired_employees", b'1,a,2021-01-01T00:00:00,2,3\n2,b\n3,"c,",x,,\n,,,,'), (1, "jobs", b'5,"x"\n6,y,2021-01-01T00:00:00,2,3'),
                                   (2, "departments", b"x,y"), (3, "unknowns", b"1,a"), (4, "jobs", None)], "file_id long, table_name string, content binary")
    parsed = parsed_lines(files, ["file_id"])
    assert sorted((r.file_id, r.table_name, r.line_no, r.id, r.name, r.job_id, r.reason or "") for r in parsed.where("id IS NOT NULL OR reason IS NOT NULL").collect()) == [
        (1, "hired_employees", 1, 1, "a", 3, ""), (1, "hired_employees", 2, None, None, None, "field_count"), (1, "hired_employees", 3, 3, "c,", None, "bad_datetime"),
        (1, "jobs", 1, 5, "x", None, ""), (1, "jobs", 2, None, None, None, "field_count"), (2, "departments", 1, None, "y", None, "bad_integer")]
    lines = spark.createDataFrame([("1,a,,2,3",), ('"1","",2021-01-01 00:00:00Z,-2,',), ("1,a,,2",), ('1,"a,,2,3',), ("-,a,,2,3",), (None,)], "line string")
    assert parse_lines(lines, HIRED_EMPLOYEES.schema).collect() == lines.select("line", *parse_fields(HIRED_EMPLOYEES.schema)).collect()
    capsys.readouterr()
    parsed.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; Java interprets larger methods
