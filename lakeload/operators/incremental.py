"""Rules of the insert-only incremental load, evaluated for many batches at once.

The load is defined batch by batch: a batch's candidates are its distinct tuples not already in
the state; a candidate is refused when its key is NULL, already loaded, or shared with another
candidate of the batch, when a foreign key has no parent loaded by then, or when its text is
too long; the others are inserted and join the state.

Evaluated literally that is one Spark job per batch. But the rules only interact through keys:
before a key is inserted no tuple of that key is in the state, so a key is inserted by the first
batch in which it has exactly one candidate tuple and that tuple passes the row checks, and after
that every other tuple of the key is refused as already loaded. ``judge`` computes exactly this
with one shuffle by key and windows over each key's (batch, tuple) rows, so any number of pending
batches is judged in one pass, with the same outcome as loading them one after another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.tuples import batch_order, json_fingerprint
from lakeload.specs import TableSpec

REASONS = ("null_id", "id_loaded", "id_in_batch", "department_missing", "job_missing", "name_too_long")
FK_REASON = {"department_id": "department_missing", "job_id": "job_missing"}


@dataclass
class Parent:
    """Parent rows for a foreign key: ``id`` and ``loaded_at`` (NULL when always present).

    A parent counts for a child batch when it was loaded no later than the batch: at equal
    times dimension batches load before fact batches.
    """

    column: str
    rows: DataFrame


def judge(pending: DataFrame, spec: TableSpec, state: DataFrame | None,
          parents: list[Parent]) -> DataFrame:
    """Judge every distinct tuple of every pending batch.

    ``pending``: staged rows of batches not yet committed (``spec.columns``,
    ``ingestion_datetime``, ``object_key``). ``state``: committed rows (``md5`` and
    ``spec.key``), or None. Returns one row per (batch, distinct tuple): ``md5``, the values,
    ``copies``, ``status`` ('inserted', 'quarantined', 'known' for a tuple inserted by an
    earlier pending batch, or 'seen' for a tuple already in the committed state) and ``reasons``
    (array, empty unless quarantined).

    Shuffles: one of the pending rows by key, without fingerprints, which the grouping into distinct
    tuples, the join with the state's (key, fingerprint) pairs and both key windows use; only the
    state's two narrow columns are shuffled to meet them, or broadcast when Spark measures them
    small, as it does parents.
    """
    key = spec.key
    vals = spec.columns
    # One exchange serves the grouping, the state join and both key windows: rows are partitioned by
    # ``_pk``, the key, or for a NULL key a hash of (tuple, batch), so NULL keys are refused in
    # the same pass without piling up in one partition.
    cand = (pending.withColumn("_pk", F.coalesce(F.col(key), F.xxhash64(*vals, "object_key")))
            .repartition("_pk")
            .groupBy("_pk", "object_key", "ingestion_datetime", *vals)
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("md5", json_fingerprint(vals)))
    # row checks that do not depend on other rows
    cand = cand.withColumn("_too_long", F.coalesce(F.char_length(spec.text_column) > spec.max_text_length,
                                                   F.lit(False)))
    fk_flags: list[tuple[str, Column]] = []
    for p in parents:
        flag = f"_missing_{p.column}"
        rows = p.rows.select(F.col("id").alias(f"_pid_{p.column}"), F.col("loaded_at").alias(f"_pat_{p.column}"))
        cand = cand.join(rows, cand[p.column] == rows[f"_pid_{p.column}"], "left")
        present = F.col(f"_pid_{p.column}").isNotNull() & (
            F.col(f"_pat_{p.column}").isNull() | (F.col(f"_pat_{p.column}") <= F.col("ingestion_datetime")))
        cand = cand.withColumn(flag, F.col(p.column).isNotNull() & ~present).drop(
            f"_pid_{p.column}", f"_pat_{p.column}")
        fk_flags.append((FK_REASON.get(p.column, f"{p.column}_missing"), F.col(flag)))
    row_ok = ~F.col("_too_long")
    for _, flag in fk_flags:
        row_ok = row_ok & ~flag

    def reasons(*extra: tuple[str, Column]) -> Column:
        pairs = list(extra) + fk_flags + [("name_too_long", F.col("_too_long"))]
        return F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in pairs]))

    # Loaded keys are unique in the state, so one join by key tells both whether the key is loaded
    # and whether this tuple is the loaded one (already seen, not a candidate).
    null_key = F.col(key).isNull()
    keyed = cand.withColumn("_nk", null_key)
    if state is not None:
        loaded = state.select(F.col(key).alias("_spk"), F.col("md5").alias("_smd5"))
        keyed = keyed.join(loaded, (keyed["_pk"] == loaded["_spk"]) & ~keyed["_nk"], "left").drop("_spk")
    else:
        keyed = keyed.withColumn("_smd5", F.lit(None).cast("string"))
    seen = F.col("_smd5") == F.col("md5")
    keyed = keyed.withColumn("_seen", F.coalesce(seen, F.lit(False)))
    keyed = keyed.withColumn("_in_state", F.col("_smd5").isNotNull())

    w_kb = Window.partitionBy("_pk", "_nk", "object_key")
    w_k = Window.partitionBy("_pk", "_nk")
    # tuples already in the state are not candidates
    keyed = keyed.withColumn("_n", F.count_if(~F.col("_seen")).over(w_kb))
    # rows are sorted for the first window only, so what later ones need besides is added after it
    keyed = keyed.withColumn("_b", batch_order())
    qualifies = ~null_key & ~F.col("_seen") & (F.col("_n") == 1) & row_ok & ~F.col("_in_state")
    keyed = keyed.withColumn("_ins_b", F.min(F.when(qualifies, F.col("_b"))).over(w_k))
    keyed = keyed.withColumn("_ins_md5", F.max(F.when(F.col("_b") == F.col("_ins_b"), F.col("md5"))).over(w_k))
    inserted = F.col("_b") == F.col("_ins_b")
    known = (F.col("_b") > F.col("_ins_b")) & (F.col("md5") == F.col("_ins_md5"))
    # candidates of the batch exclude a tuple inserted by an earlier batch
    keyed = keyed.withColumn("_known_here", F.max(F.when(known, 1).otherwise(0)).over(w_kb))
    id_loaded = F.col("_in_state") | (F.col("_b") > F.col("_ins_b"))
    id_in_batch = ~null_key & ((F.col("_n") - F.col("_known_here")) > 1)
    judged = keyed.select(
        "object_key", "ingestion_datetime", "md5", *vals, "copies",
        F.when(F.col("_seen"), "seen").when(inserted, "inserted").when(known, "known")
        .otherwise("quarantined").alias("status"),
        F.when(F.col("_seen") | inserted | known, F.array().cast("array<string>")).otherwise(
            reasons(("null_id", null_key), ("id_loaded", F.coalesce(id_loaded, F.lit(False))),
                    ("id_in_batch", id_in_batch))
        ).alias("reasons"))
    return judged
