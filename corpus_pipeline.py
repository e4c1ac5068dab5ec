"""Prepare a document corpus for training: drop poor documents and near copies, mask secrets, pack.

Each stage takes the documents that the one before it kept and returns them with their columns;
the last returns the packed pieces. Between stages the documents are written as Parquet, so a
stage can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.packing import pack
from lakeload.llm.quality import judge_quality
from lakeload.llm.secrets import mask_secrets, train_string_models, training_documents
from lakeload.llm.simhash import near_duplicates
from lakeload.llm.stored import stored, table


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id, null included, is among ``ids``."""
    wanted = ids.select(F.col("doc_id").alias("kept_id"))
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["kept_id"]), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Rows with one id stay if any of them passes."""
    return _keep(docs, judge_quality(docs).where("kept"))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near copies. Rows without an id all stay, and rows
    that share an id stay or go together."""
    return _keep(docs, near_duplicates(docs).where("doc_id IS NULL OR doc_id = component_id"))


def secret_scan(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret and ``n_chars`` counted anew. Null and empty
    texts stay as they are."""
    masked = mask_secrets(docs, train_string_models(training_documents(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences. A null or empty text is its end token alone."""
    return pack(docs)


STAGES = [("quality rules", quality_rules), ("near copies", near_copies), ("secret scan", secret_scan), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
