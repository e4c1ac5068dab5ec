"""Files read by path: split into lines where they lie, refused whole for one bad line."""

import datetime

from lakeload.sources.csvpaths import stage_csv_paths
from lakeload.specs import HIRED_EMPLOYEES, JOBS


def _write(folder, files: dict[str, bytes]) -> list[str]:
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return [str(folder / name) for name in files]


def test_good_files_are_staged_and_bad_ones_refused_whole(spark, tmp_path):
    # made-up files
    paths = _write(tmp_path, {
        "good.csv": '\ufeff1,"a ""b"", c",2021-03-04T10:11:12.5Z,3,\r\n\r\n2,"",,,7'.encode(),
        "bad.csv": b"3,x,,1,1\n4,y,,1\n",
        "empty.csv": b"",
        "mark_inside.csv": "5,x,,1,1\n\ufeff6,y,,1,1\n".encode()})
    rows = stage_csv_paths(spark, paths, HIRED_EMPLOYEES, str(tmp_path / "run"))
    found = sorted((r.path.rsplit("/", 1)[1], r.id, r.name, r.datetime, r.department_id, r.job_id) for r in rows.collect())
    assert found == [("good.csv", 1, 'a "b", c', datetime.datetime(2021, 3, 4, 10, 11, 12, 500000), 3, None),
                     ("good.csv", 2, "", None, None, 7)]
    reasons = spark.read.parquet(str(tmp_path / "run/lines")).where("reason IS NOT NULL")
    assert sorted(r.reason for r in reasons.collect()) == ["bad_integer", "field_count"]


def test_a_file_split_over_many_tasks_keeps_every_line(spark, tmp_path):
    paths = _write(tmp_path, {"jobs.csv": "".join(f'{i},"job {i}"\r\n' for i in range(20_000)).encode()})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = stage_csv_paths(spark, paths, JOBS, str(tmp_path / "run"))
        assert sorted((r.id, r.job) for r in rows.collect()) == [(i, f"job {i}") for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
