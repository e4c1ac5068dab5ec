"""Every change of the served tables, as notices of new uploads arrive in any order.

A served id holds the row of the first batch, in notice order, that offers it soundly. New batches and
parents can only take an id over from a later batch, so a late notice touches nothing but the ids of
its own batch and the hires that waited for its parents. Each micro-batch reads the objects it was told
of and compares them with what is served.

One case takes more: a second notice can move a batch of hires ahead of their parents. The ids that lose
their place are then judged again among all noticed batches; still, no other id is.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.tuples import HIRE_VALUES
from lakeload.plans.tables import CommitTable
from lakeload.specs import SPECS, TableSpec
from lakeload.streaming.pipelines import counted_notifications
from lakeload.streaming.source import run_available

BUCKETS = 16
_VALUES = HIRE_VALUES[1:]
_ROW = "name string, datetime timestamp_ntz, department_id long, job_id long"
_AT = "at struct<event_time:timestamp,event_id:long>"
_NOTICED = f"object_key string, table_name string, {_AT}, arrived long, event_id long"
_WAITING = f"object_key string, id long, {_ROW}, {_AT}, arrived long, event_id long"
_SERVED = f"table_name string, id long, {_ROW}, {_AT}, arrived long, event_id long, change string"
PARENTS = {"department_id": "departments", "job_id": "jobs"}


class ServedChanges:
    """The tables behind the stream: notices taken, hires that wait for a parent, and every row served.

    The table of served rows is also the list of changes, so the two cannot differ; a micro-batch
    writes it last, in one commit."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root = spark, root
        name = f"changes_{md5(root.encode()).hexdigest()[:16]}"
        self.noticed = CommitTable(spark, f"{name}_noticed", f"{root}/noticed", _NOTICED)
        self.waiting = CommitTable(spark, f"{name}_waiting", f"{root}/waiting", _WAITING)
        self.served = CommitTable(spark, f"{name}_served", f"{root}/served", _SERVED, "id", buckets)

    def changes(self) -> DataFrame:
        """``event_id, table_name, id, change`` and the values served after the event, for 'delete' before
        it. A row that an earlier batch takes over unchanged is no change."""
        return self.served.rows().where("change IS NOT NULL").select("event_id", "table_name", "id", "change", *_VALUES)

    def take(self, events: DataFrame, commit: int, staged: dict[str, DataFrame]) -> None:
        """Serve what a micro-batch of events brings. Doing so again with the same events changes nothing."""
        self.noticed.write(commit, _earlier_notices(events, self.noticed.rows(commit)))
        notices = _with_end(self.noticed.rows(commit + 1))
        fresh = notices.where(F.col("commit") == commit)
        first, *tables = fresh.agg(F.min("arrived"), *(F.count_if(F.col("table_name") == t) for t in SPECS)).first()
        told = {t for t, n in zip(SPECS, tables) if n}
        if not told:
            return
        served = _current(self.served.rows(commit))
        parents = self.spark.createDataFrame([], _SERVED)
        for table in told - {"hired_employees"}:
            parents = parents.unionByName(_taken_over(_offers(staged[table], fresh, SPECS[table]), served))
        parents = self._aside(parents, f"parents-{commit}")

        hires = self.spark.createDataFrame([], _WAITING)
        if "hired_employees" in told:
            hires = _offers(staged["hired_employees"], fresh, SPECS["hired_employees"]).drop("table_name")
        if told - {"hired_employees"}:
            hires = hires.unionByName(_touched(self.waiting.rows(commit).drop("commit"), parents))
        known = self.served.rows(commit).where("table_name <> 'hired_employees'").drop("commit").unionByName(parents)
        ready = self._aside(_when_ready(hires, notices, known), f"hires-{commit}")
        self.waiting.write(commit, ready.where(F.col("since").isNull() & (F.col("arrived") >= first)))

        lost = ready.where("moved AND (since IS NULL OR since.arrived > arrived)").select("id").distinct()
        now = ready.where((F.col("since.arrived") >= first) & F.coalesce(F.col("since.arrived") < F.col("end.arrived"), F.lit(True)))
        now = now.select(F.lit("hired_employees").alias("table_name"), "id", *_VALUES, "at", "since.arrived", "since.event_id")
        changed = parents.unionByName(_taken_over(now.join(lost, "id", "left_anti"), served))
        if not lost.isEmpty():
            spec = SPECS["hired_employees"]
            offers = _offers(staged["hired_employees"].join(lost, "id", "left_semi"), notices, spec).drop("table_name")
            changed = changed.unionByName(_judged_again(_when_ready(offers, notices, known), served, first))
        self.served.write(commit, changed)

    def _aside(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.root}/work/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/work/{name}")


def _earlier_notices(events: DataFrame, known: DataFrame) -> DataFrame:
    """Counted notices that are the earliest of their object so far; all others move nothing."""
    arrivals = events.groupBy("event_id").agg(F.min("arrived").alias("arrived"))
    counted = counted_notifications(events).distinct().join(arrivals, "event_id").withColumn("at", F.struct("event_time", "event_id"))
    best = known.groupBy("object_key").agg(F.min("at").alias("best"))
    so_far = F.min("at").over(Window.partitionBy("object_key").orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1))
    earlier = counted.withColumn("so_far", so_far).join(best, "object_key", "left")
    return earlier.where(F.coalesce(F.col("at") < F.least("so_far", "best"), F.lit(True)))


def _with_end(notices: DataFrame) -> DataFrame:
    """Add ``moved``, whether the object was noticed before, and ``end``, the arrival and event that move it on."""
    own = Window.partitionBy("object_key").orderBy("arrived")
    return notices.select("*", (F.row_number().over(own) > 1).alias("moved"), F.lead(F.struct("arrived", "event_id")).over(own).alias("end"))


def _offers(staged: DataFrame, notices: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows that noticed objects offer: ids with one tuple in the object, its text not too long.

    Of the staged table only the range of keys that was noticed is read."""
    own = notices.where(F.col("table_name") == spec.name).select("object_key", "table_name", "at", "arrived", "event_id")
    low, high = own.agg(F.min("object_key"), F.max("object_key")).first()
    rows = staged.where(F.col("object_key").between(low, high) & F.col("id").isNotNull())
    present = [F.col(spec.text_column).alias("name"), *((F.col(c) if c in spec.columns else F.lit(None)).alias(c) for c in _VALUES[1:])]
    single = rows.select("object_key", "id", F.struct(*present).alias("row")).groupBy("object_key", "id").agg(F.min("row").alias("row"), F.max("row").alias("other"))
    single = single.where(F.col("row").eqNullSafe(F.col("other")) & ~F.coalesce(F.char_length("row.name") > spec.max_text_length, F.lit(False)))
    return single.join(own, "object_key").select("object_key", "table_name", "id", "row.*", "at", "arrived", "event_id")


def _touched(waiting: DataFrame, changed: DataFrame) -> DataFrame:
    """Waiting hires whose department or job is among the changed ones."""
    for column, table in PARENTS.items():
        ids = changed.where(F.col("table_name") == table).select(F.col("id").alias(column)).distinct().withColumn(f"new_{table}", F.lit(True))
        waiting = waiting.join(ids, column, "left")
    return waiting.where("new_departments OR new_jobs").drop("new_departments", "new_jobs")


def _when_ready(hires: DataFrame, notices: DataFrame, parents: DataFrame) -> DataFrame:
    """Add ``since``, the arrival and event from which a hire has all its parents, NULL while one is
    missing, with ``moved`` and ``end`` of its notice. A parent counts if a batch before the hire's own provides it."""
    since: list[Column] = [F.struct("arrived", "event_id")]
    missing = F.lit(False)
    for column, table in PARENTS.items():
        known = parents.where(F.col("table_name") == table).groupBy(F.col("id").alias(column)).agg(F.collect_list(F.struct("arrived", "event_id", "at")).alias(table))
        hires = hires.join(known, column, "left")
        before = F.filter(table, lambda p: p["at"] < F.col("at"))
        first = F.array_min(F.transform(before, lambda p: F.struct(p["arrived"].alias("arrived"), p["event_id"].alias("event_id"))))
        since.append(first)
        missing = missing | (F.col(column).isNotNull() & first.isNull())
    ready = hires.withColumn("since", F.when(~missing, F.greatest(*since))).drop(*PARENTS.values())
    return ready.join(notices.select("object_key", "at", "moved", "end"), ["object_key", "at"])


def _row() -> Column:
    return F.struct("at", F.struct(*_VALUES).alias("row"))


def _current(served: DataFrame) -> DataFrame:
    """``id, table_name, best``: the batch and row served last, NULL after a delete."""
    last = served.groupBy("id", "table_name").agg(F.max_by(_row(), "arrived").alias("best"))
    return last.withColumn("best", F.when(F.col("best.at").isNotNull(), F.col("best")))


def _taken_over(offers: DataFrame, served: DataFrame) -> DataFrame:
    """Offers that take their id over from a later batch, or are its first, with the change they make."""
    keys = ["id", "table_name"]
    each = offers.groupBy(*keys, "arrived", "event_id").agg(F.min(_row()).alias("offer"))
    so_far = F.min("offer").over(Window.partitionBy(*keys).orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1))
    judged = each.withColumn("so_far", so_far).join(served, keys, "left").withColumn("before", F.least("so_far", "best"))
    return _changes(judged.where(F.coalesce(F.col("offer.at") < F.col("before.at"), F.lit(True))))


def _judged_again(offers: DataFrame, served: DataFrame, first: int) -> DataFrame:
    """What ids of hires hold after each arrival from ``first`` on that begins or ends one of their offers."""
    offers = offers.where("since IS NOT NULL AND (end IS NULL OR since.arrived < end.arrived)").select("id", "since", "end", _row().alias("offer"))
    turns = offers.select("id", F.explode(F.array("since", "end")).alias("turn")).where(F.col("turn.arrived") >= first).distinct()
    valid = (F.col("since.arrived") <= F.col("turn.arrived")) & F.coalesce(F.col("turn.arrived") < F.col("end.arrived"), F.lit(True))
    held = turns.join(offers, "id").groupBy("id", "turn").agg(F.min(F.when(valid, F.col("offer"))).alias("offer"))
    own = Window.partitionBy("id").orderBy("turn.arrived")
    judged = held.withColumn("table_name", F.lit("hired_employees")).join(served, ["id", "table_name"], "left")
    before = F.when(F.row_number().over(own) == 1, F.col("best")).otherwise(F.lag("offer").over(own))
    judged = judged.withColumn("before", before).select("*", "turn.arrived", "turn.event_id")
    return _changes(judged.where(~F.col("offer").eqNullSafe(F.col("before"))))


def _changes(judged: DataFrame) -> DataFrame:
    """Served rows from ``offer``, what an id holds now, and ``before``; either may be NULL."""
    change = (F.when(F.col("before").isNull(), "insert").when(F.col("offer").isNull(), "delete")
              .when(~F.col("offer.row").eqNullSafe(F.col("before.row")), "update"))
    row = F.coalesce("offer.row", "before.row")
    return judged.select("table_name", "id", *(row[c].alias(c) for c in _VALUES), "offer.at", "arrived", "event_id", change.alias("change"))


def served_changes(spark: SparkSession, events: DataFrame, staged: dict[str, DataFrame], root: str) -> DataFrame:
    """Run the stream of ``events`` over all that is available and return every change so far.

    Events carry their place in the order of arrival as ``arrived``, which rises from one micro-batch to the
    next. Restarting from ``root`` continues where the last run stopped.
    """
    tables = ServedChanges(spark, root)
    run_available(events, f"{root}/checkpoint", lambda df, epoch: tables.take(df, epoch, staged))
    return tables.changes()
