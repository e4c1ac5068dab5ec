"""Session settings and durable working folders.

Every job that writes (archives, staged batches, load state, stream checkpoints) writes under
a shared folder. On a cluster that folder is the one named by ``spark.checkpoint.dir``; it must
be visible to every executor and survive executor loss. A temporary folder is only created when
the session names none and runs in one process, as in local tests; a cluster session without a
shared folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Upload times are instants and hire times are UTC wall clock; conversions between the two,
    calendar days and hour windows are all defined in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable output: ``spark.checkpoint.dir`` or the context's one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that every executor shares")
        key = id(spark.sparkContext)
        if key not in _LOCAL_ROOT:
            _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="lakeload-")
            spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[key])
        root = _LOCAL_ROOT[key]
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/lakeload/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system from the driver (no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
