"""Streaming ingest and streaming loads, built on the batch jobs' functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.config import path_exists
from lakeload.operators import reports
from lakeload.plans import ingest, loads
from lakeload.plans.loads import LoadStore
from lakeload.plans.store import _missing
from lakeload.specs import HIRED_EMPLOYEES, SPECS
from lakeload.streaming.source import run_available

MANIFEST_SCHEMA = ("file_id bigint, table_name string, status string, rows_staged bigint, "
                   "archive_key string, staged_key string")


def ingest_files_stream(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Each uploaded file arriving in the stream is routed, archived, parsed and staged once.

    A micro-batch works in its own folder ``epochs/<id>`` (overwritten on replay) and skips file
    ids already in an earlier micro-batch's manifest. Archive keys already used by earlier
    micro-batches get the same suffix rule as keys colliding inside a batch.
    """

    def handle(df: DataFrame, epoch: int) -> None:
        earlier = _read_manifests(spark, root, epoch)
        if earlier is not None:
            df = df.join(earlier.select("file_id"), "file_id", "left_anti")
        out = f"{root}/epochs/{epoch}"
        manifest = ingest.ingest_files(spark, df, out, used_archive_keys=earlier)
        manifest.write.mode("overwrite").parquet(f"{root}/manifest/epoch={epoch}")

    run_available(files, f"{root}/checkpoint", handle)
    return _read_manifests(spark, root, None) or spark.createDataFrame([], MANIFEST_SCHEMA)


def _read_manifests(spark: SparkSession, root: str, before_epoch: int | None) -> DataFrame | None:
    try:
        m = spark.read.schema(MANIFEST_SCHEMA + ", epoch bigint").parquet(f"{root}/manifest")
    except Exception as e:
        if _missing(e):
            return None
        raise
    if before_epoch is not None:
        m = m.filter(F.col("epoch") < before_epoch)
    return m.drop("epoch")


# a counted notification: a created staged object of one of the three tables
STAGED_OBJECT = (r"^parquets/(departments|jobs|hired_employees)/"
                 r"[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}_\w+\.csv\.parquet$")


def counted_notifications(events: DataFrame) -> DataFrame:
    """object_key (URL-decoded), table_name and the notification's order (event_time, event_id)."""
    key = F.try_url_decode(F.col("object_key"))
    return (events.filter(F.col("event_name").startswith("ObjectCreated"))
            .select(key.alias("object_key"), "event_time", "event_id")
            .filter(F.col("object_key").rlike(STAGED_OBJECT))
            .withColumn("table_name", F.regexp_extract("object_key", STAGED_OBJECT, 1)))


def notification_order(notified: DataFrame) -> DataFrame:
    """object_key, table_name and ``_order``: the first counted notification's time (UTC wall
    clock). Of objects first notified at one time, each later event id counts a microsecond more,
    so that the order is by time, then event id."""
    firsts = notified.groupBy("object_key", "table_name").agg(
        F.min(F.struct("event_time", "event_id")).alias("_first"))
    same_time = Window.partitionBy("_first.event_time").orderBy("_first.event_id")
    at = F.timestamp_micros(F.unix_micros("_first.event_time") + F.row_number().over(same_time) - 1)
    return firsts.select("object_key", "table_name",
                         F.to_utc_timestamp(at, F.current_timezone()).cast("timestamp_ntz").alias("_order"))


def retime_by_notification(order: DataFrame, staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The staged batches that were notified, with their first notification time standing in
    for the upload time (batches never notified are left out)."""
    out = {}
    for table in SPECS:
        notified = order.filter(F.col("table_name") == table).select("object_key", "_order")
        out[table] = (staged[table].join(notified, "object_key")
                      .drop("ingestion_datetime").withColumnRenamed("_order", "ingestion_datetime"))
    return out


def load_on_arrival(spark: SparkSession, events: DataFrame, staged: dict[str, DataFrame], root: str) -> loads.StarStores:
    """Load each notified staged batch once, in order of its first notification.

    Every micro-batch appends its counted notifications to a durable log, orders all notified
    batches by first notification and loads them with the star rules, that order standing in for
    the upload time. Usually the new batches sort after everything loaded, and only they are
    judged (committed batches are skipped, so a replayed micro-batch or a repeated notification
    loads nothing twice). When a late notification sorts a batch at or before one already loaded,
    or moves a loaded batch's first notification, the stores start a new generation and all
    notified batches are reloaded in one set-based pass, so the result always equals one run in
    notification order.
    """
    stores = loads.StarStores.at(spark, f"{root}/load")

    def handle(df: DataFrame, epoch: int) -> None:
        counted_notifications(df).write.mode("overwrite").parquet(f"{root}/notified/epoch={epoch}")
        notified = spark.read.parquet(f"{root}/notified").filter(F.col("epoch") <= epoch)
        order = notification_order(notified)
        batches = retime_by_notification(order, staged)
        with_rows = [staged[t].select("object_key").distinct().join(
            order.filter(F.col("table_name") == t).select("object_key", "_order"), "object_key") for t in SPECS]
        loadable = with_rows[0].unionByName(with_rows[1]).unionByName(with_rows[2])
        committed = None
        for store in (stores.departments, stores.jobs, stores.hires):
            if store.has_commits():
                c = store.commits().select("object_key", "ingestion_datetime")
                committed = c if committed is None else committed.unionByName(c)
        if committed is not None:
            check = loadable.join(committed, "object_key", "full")
            verdict = check.agg(
                F.max("ingestion_datetime").alias("loaded_max"),
                F.min(F.when(F.col("ingestion_datetime").isNull(), F.col("_order"))).alias("new_min"),
                F.count_if(F.col("ingestion_datetime").isNotNull()
                           & ~F.col("_order").eqNullSafe(F.col("ingestion_datetime"))).alias("moved")).first()
            late = verdict["new_min"] is not None and verdict["new_min"] <= verdict["loaded_max"]
            if late or verdict["moved"] > 0:
                stores.reset()
        loads.load_star(spark, stores, batches["departments"], batches["jobs"], batches["hired_employees"])

    run_available(events, f"{root}/checkpoint", handle)
    return stores


def running_hires_by_quarter(spark: SparkSession, staged_hires: DataFrame, departments: DataFrame,
                             jobs: DataFrame, root: str) -> DataFrame:
    """Keep report 1 current while staged hire batches stream in and are loaded.

    Micro-batches land the rows durably; once all that is available has landed, the new batches
    are loaded in upload order, so a batch whose rows arrive in several micro-batches is judged
    whole. If rows arrive for a batch loaded by an earlier run, the load starts a new generation
    and judges all landed batches again. The report state is a table of partial counts per
    (department_id, job_id) and load commit, kept with its generation.
    """
    store = LoadStore(spark, f"{root}/load")
    parents = loads.serving_parents(departments, jobs)

    def land(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/landed/epoch={epoch}")

    def load(landed: DataFrame) -> None:
        progress = f"{root}/loaded"
        through = spark.read.parquet(progress).select(F.max("through")).scalar() if path_exists(spark, progress) else F.lit(-1)
        fresh = landed.filter(F.col("epoch") > through)
        if store.has_commits() and not fresh.join(store.commits(), "object_key", "left_semi").isEmpty():
            store.reset()
        loads.load_table(spark, store, landed.drop("epoch"), HIRED_EMPLOYEES, parents)
        landed.agg(F.max("epoch").cast("long").alias("through")).write.mode("append").parquet(progress)
        commits = store.commits().select("commit").distinct()
        try:
            done = spark.read.parquet(f"{store.live_root()}/report").select("commit").distinct()
            commits = commits.join(done, "commit", "left_anti")
        except Exception as e:
            if not _missing(e):
                raise
        for row in commits.collect():
            commit = row["commit"]
            rows = spark.read.parquet(f"{store.live_root()}/state/commit={commit}")
            partial = (rows.filter(reports.year_range("datetime", 2021))
                       .groupBy("department_id", "job_id").agg(*reports.quarter_counts()))
            partial.write.mode("overwrite").parquet(f"{store.live_root()}/report/commit={commit}")

    run_available(staged_hires, f"{root}/checkpoint", land)
    if path_exists(spark, f"{root}/landed"):
        load(spark.read.parquet(f"{root}/landed"))
    try:
        partials = spark.read.parquet(f"{store.live_root()}/report")
        partials = partials.join(store.commits().select("commit").distinct(), "commit", "left_semi")
    except Exception as e:
        if not _missing(e):
            raise
        partials = spark.createDataFrame([], "department_id bigint, job_id bigint, q1 bigint, q2 bigint, "
                                             "q3 bigint, q4 bigint")
    by_ids = partials.groupBy("department_id", "job_id").agg(*[F.sum(q).alias(q) for q in reports.QUARTERS])
    labelled = (by_ids
                .join(reports.dimension_labels(departments, "department_id", "department"), "department_id", "left")
                .join(reports.dimension_labels(jobs, "job_id", "job"), "job_id", "left"))
    return (labelled.groupBy("department", "job").agg(*[F.sum(q).cast("long").alias(q) for q in reports.QUARTERS])
            .orderBy(F.asc_nulls_last("department"), F.asc_nulls_last("job")))

