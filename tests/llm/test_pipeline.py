"""The pipeline keeps clean documents whole and applies each stage's decisions."""

import corpus_pipeline as pipeline
from lakeload.llm.stored import stored


def test_stages(spark, data_root):
    tables = str(data_root / "sf0.01")
    docs = given = spark.read.parquet(f"{tables}/documents.parquet")
    counts = [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "test")
        assert docs.columns == given.columns and docs.dtypes == given.dtypes
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[0] / 2
    assert docs.where("text RLIKE 'AKIA[A-Z0-9]{16}'").count() == 0
    clean = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1")
    kept = docs.join(clean, "doc_id").join(given.withColumnRenamed("text", "before"), "doc_id")
    assert kept.where("text = before OR text LIKE '%[secret]%'").count() == kept.count() > 0
    pieces = pipeline.run(spark, tables)
    assert pieces.select("doc_id").distinct().count() == counts[3]


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, "", "en", "s", 0), (1, "word " * 3, None, "s", 5), *[(i, " ".join(f"w{i % 3}x{k}" for k in range(80)), "en", "s", 9) for i in range(2, 9)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for given in (docs, docs.limit(0)):
        for _, stage in pipeline.STAGES:
            given = stored(stage(spark, given, ""), "test")
    assert given.count() == 0
