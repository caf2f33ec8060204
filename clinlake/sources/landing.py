"""Reading the landing area: raw XML files, or a listing table of file versions.

Two shapes of input carry the same columns:

* real files, read whole with their lineage from the scan's ``_metadata``
  (:func:`read_documents`, :func:`stream_documents`);
* a *listing* table in Parquet with one row per file version seen, as an
  upstream copy job records it (:func:`read_listing`, :func:`stream_listing`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

from clinlake.session import store

LISTING_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("file_name", StringType()),
    StructField("file_size", LongType()),
    StructField("file_block_start", LongType()),
    StructField("file_block_length", LongType()),
    StructField("file_modification_time", TimestampType()),
    StructField("value", StringType()),
])


LINEAGE = ["file_path", "file_name", "file_size", "file_block_start",
           "file_block_length", "file_modification_time"]


#: How many files to leave out are sent to every executor at most; more are joined by a shuffle.
BROADCAST_FILES = 500_000

#: For the file source, which otherwise skips files a week older than the newest.
ANY_AGE = "36500d"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """A listing table of file versions: lineage columns plus the whole text."""
    return spark.read.parquet(path).select(*LINEAGE, "value")


def stream_listing(spark: SparkSession, directory: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The listing as a stream: each new Parquet file in ``directory`` is new input.

    ``glob`` also fits folders, whose files are taken: a table may be one file or a folder of them.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces, a plain name is a pattern as well; Spark can't stream from the path of a single file.
    return reader.parquet(f"{directory.rstrip('/')}/{{{glob}}}").select(*LINEAGE, "value")


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Add path, name, size, block start/length and modification time of each row's file.

    ``file_path`` stays a URI (spaces as ``%20``); ``file_name`` is decoded.
    """
    cols = [F.col(f"_metadata.{c}").alias(c) for c in LINEAGE]
    cols[1] = decoded_name(F.col("_metadata.file_name")).alias("file_name")
    return df.select("value", *cols)


def decoded_name(name):
    """Percent-decoded file name (a literal ``+`` stays ``+``)."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``, listed once; content is read only where it is asked for."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    # Spark reckons with 4 MB for opening a file, which would make a task of every 32 small ones.
    return files.select("modificationTime", "content", "_metadata").coalesce(4 * spark.sparkContext.defaultParallelism)


def _lineage_pair(files: DataFrame) -> DataFrame:
    return files.select("_metadata.file_path", "_metadata.file_modification_time")


def empty_documents(files: DataFrame, read: DataFrame) -> DataFrame:
    """Those of ``files`` without content, in the columns of :func:`read_documents`.

    Spark lists them but its readers pass over them, so they are what the listing has more than
    ``read``, the paths that readers see; the store is asked for the modification time of each.
    """
    spark = files.sparkSession
    jvm, store_conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    listed = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files._jdf.inputFiles()),
        jvm.org.apache.spark.sql.Encoders.STRING()).toDF()
    as_read = lambda c: F.regexp_replace(c, "^file:/+", "file:/")
    read = read.select(as_read(F.col("file_path")).alias("value"))
    rows = []
    for row in DataFrame(listed, spark).select(as_read("value").alias("value")).join(read, "value", "left_anti").toLocalIterator():
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row["value"]))
        changed = file.getFileSystem(store_conf).getFileStatus(file).getModificationTime()
        rows.append((row["value"], file.getName(), changed))
    found = spark.createDataFrame(rows, "file_path string, file_name string, changed long")
    nothing = F.lit(0).cast("long")
    return found.select(F.lit("").alias("value"), "file_path", "file_name", nothing.alias("file_size"),
                        nothing.alias("file_block_start"), nothing.alias("file_block_length"),
                        F.timestamp_millis("changed").alias("file_modification_time"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` with its whole text in ``value``, empty files included.

    A file is one unsplittable row; names starting with ``_`` or ``.`` are
    skipped by the file source.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    files = _files(spark, path)
    return with_file_lineage(raw).unionByName(empty_documents(files, _lineage_pair(files)))


def stream_documents(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path`` as a stream, each path once, whole text per row.

    The file source remembers the paths it has listed in the query's
    checkpoint, so a restart picks up only unseen ones, however old.  A file
    overwritten in place is not read again and an empty one gives no row;
    :func:`changed_documents` finds both.
    """
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True).option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_file_lineage(reader.load(path))


def changed_documents(spark: SparkSession, path: str, bronze: DataFrame) -> DataFrame:
    """Files under ``path`` whose (path, modification time) bronze does not hold yet.

    New files and files overwritten in place both qualify.  Files are listed once,
    without reading their contents; only files as new as the oldest pending change
    are then read whole, without those among them that bronze holds.
    """
    pair = ["file_path", "file_modification_time"]
    held = bronze.select(*pair).distinct()
    files = _files(spark, path)
    listed, _ = store(_lineage_pair(files).join(held.withColumn("held", F.lit(True)), pair, "left"), "listed-files")
    empty = empty_documents(files, listed).join(held, pair, "left_anti")
    since = listed.filter("held is null").agg(F.min(F.unix_micros("file_modification_time"))).first()[0]
    if since is None:
        return empty
    since = F.timestamp_micros(F.lit(since))
    # Mostly none, so that no text is moved to leave them out.
    known = listed.filter(F.col("held") & (F.col("file_modification_time") >= since)).select(*pair)
    known = F.broadcast(known) if known.count() <= BROADCAST_FILES else known
    raw = files.filter(F.col("modificationTime") >= since).withColumn("value", F.col("content").cast("string"))
    return with_file_lineage(raw).join(known, pair, "left_anti").unionByName(empty)
