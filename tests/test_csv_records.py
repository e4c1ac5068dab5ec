"""Records with line ends inside quotes, from files cut into many splits, against a plain reader."""

import random

import pytest
from lakeload.sources.csvrecords import write_records
from lakeload.specs import JOBS


def plain_reader(text: str):
    """Records of a headerless CSV file, one character at a time; None if a quoted field stays open
    and ``False`` in place of a record with text behind a closing quote."""
    records, fields, field, state, good = [], [], "", "start", True
    for c in text + "\n":
        if state == "quoted":
            state, field = ("closing", field) if c == '"' else (state, field + c)
        elif state == "closing" and c == '"':
            state, field = "quoted", field + c
        elif c in ",\n":
            value = field if state != "start" else None
            if c == "\n" and state == "plain" and field.endswith("\r"):
                value = field[:-1] or None
            fields.append(value)
            field, state = "", "start"
            if c == "\n":
                if fields != [None]:
                    records.append(tuple(fields) if good else False)
                fields, good = [], True
        elif state == "closing":
            good = good and c == "\r"
        elif state == "start" and c == '"':
            state = "quoted"
        else:
            state, field = "plain", field + c
    return None if state == "quoted" else records


@pytest.fixture
def many_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = [spark.conf.get(n) for n in names]
    for n, value in zip(names, ("700", "1", "7")):
        spark.conf.set(n, value)
    yield
    for n, value in zip(names, before):
        spark.conf.set(n, value)


def made_up_file(seed: int, lines: int) -> str:
    rng = random.Random(seed)
    names = ["plain", "", '"quoted"', '"a\nb"', '"\n\n\r\n"', '"say ""hi""\n"', '"x,\n1,""y"""', 'in"side', '"' + "long\n" * 200 + '"', '""""', '"\r"']
    return "".join(f"{rng.randrange(10**6)},{rng.choice(names)}{rng.choice(['\n', '\r\n', '\n\n'])}" for _ in range(lines))


def test_splits_give_the_records_of_a_plain_reader(spark, tmp_path, many_splits):
    files = {f"f{k}.csv": made_up_file(k, 300) for k in range(3)}
    files |= {"none.csv": "", "plain.csv": "".join(f"{k},x{k}\n" for k in range(500)), "one.csv": '7,"' + "\n" * 3000 + '"'}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = write_records(spark, str(tmp_path / "*.csv"), JOBS, str(tmp_path / "run")).collect()
    assert not [r for r in rows if r.reason]
    for name, text in files.items():
        expected = sorted((int(i), job) for i, job in plain_reader(text))
        assert sorted(((r.id, r.job) for r in rows if r.path.endswith("/" + name)), key=str) == sorted(expected, key=str), name


def test_bad_files_are_refused_for_the_right_record(spark, tmp_path, many_splits):
    good = made_up_file(9, 100)
    # made-up damage: text behind a closing quote, a quote never closed, a field too many
    files = {"behind.csv": good + '5,"a"b\n' + good, "open.csv": good + '5,"a\n' + "6,b\n" * 400, "many.csv": good + "5,a,b\n", "good.csv": good}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = write_records(spark, str(tmp_path / "*.csv"), JOBS, str(tmp_path / "run")).where("reason IS NOT NULL").collect()
    found = {r.path.rsplit("/", 1)[1]: r.reason for r in rows}
    assert found == {"behind.csv": "field_count", "open.csv": "open_quote", "many.csv": "field_count"}
    assert plain_reader(files["open.csv"]) is None and False in plain_reader(files["behind.csv"])


def test_ends_of_splits_are_found_in_one_pass(spark):
    from lakeload.sources.csvrecords import _beginnings
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # made-up splits: b ends inside a quoted field, a closes the one it opens
    rows = [("b", 0, True, False), ("a", 20, True, False), ("a", 0, True, False), ("a", 100, False, True)]
    ends = spark.createDataFrame(rows, "path string, block long, from_outside boolean, from_inside boolean").repartition(3).mapInArrow(
        count, "path string, block long, from_outside boolean, from_inside boolean")
    assert _beginnings(ends) == ({("a", 0): False, ("a", 20): True, ("a", 100): False, ("b", 0): False}, ["b"])
    assert seen.value == len(rows)
