"""Publishing whole-table states from ``foreachBatch``.

A micro-batch writes the complete new state of a table into a folder named by
its batch id and only then creates a ``_COMMITTED`` marker in it.  Readers take
the highest committed folder, so they always see one complete state.  A
replayed batch rewrites its own folder - never the one being read - so replays
are harmless.  Folders are handled through Hadoop's FileSystem API, so any
store Spark can write to works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshot_dir(root: str, batch_id: int) -> str:
    return f"{root}/v{batch_id:012d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a committed snapshot under ``root``, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            marker = status.getPath().suffix("/" + MARKER)
            if fs.exists(marker):
                out.append(int(name[1:]))
    return sorted(out)


def latest_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest committed snapshot with an id below ``batch_id``."""
    older = [v for v in committed_versions(spark, root) if v < batch_id]
    return older[-1] if older else None


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> str:
    """Write ``df`` as the state after ``batch_id`` and commit it."""
    spark = df.sparkSession
    path = snapshot_dir(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    fs, p = _fs(spark, path + "/" + MARKER)
    fs.create(p, True).close()
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed state, or None when nothing is committed yet."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(snapshot_dir(root, versions[-1]))
