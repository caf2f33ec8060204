"""Session settings the jobs rely on, and the shared folder for job output.

* ``spark.sql.session.timeZone=UTC``: clinical dates are stored as UTC.
* ``spark.sql.caseSensitive=true``: XML element names are case-sensitive
  (``Patient`` is not ``patient``); with case-insensitive resolution the XML
  reader would merge such elements into one field.
* Arrow batches of at most 16 MB: documents can be long.
* AQE on, so shuffle partition counts and skewed partitions are re-planned at
  run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.caseSensitive": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}

#: Folders named in this run, which may be deleted again.
_OWN: set[str] = set()

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "clinlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the settings parsing and date handling depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, stream checkpoints or snapshots put them under this
    folder.  The setting belongs to the cluster; it must be set before a job
    that writes is run.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-machine session shares its local disk with itself.
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="clinlake-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _OWN.add(path)
    return path


def store(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write a frame as Parquet in a fresh shared folder; the frame read back, and its folder.

    Cuts the lineage like a checkpoint, but computes the frame once and keeps
    columns prunable.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_dir` or :func:`store` named earlier in this run; refuse any other."""
    if path not in _OWN:
        raise ValueError(f"{path} was not made in this run")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Use ``fallback`` as checkpoint folder only when the session names none."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir():
        return
    if configured:
        sc.setCheckpointDir(configured)
        return
    os.makedirs(fallback, exist_ok=True)
    sc.setCheckpointDir(fallback)
