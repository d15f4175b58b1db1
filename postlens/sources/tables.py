"""Parquet tables of a data folder, their schemas, and the shared work folder.

A data folder holds one Parquet file or directory per table, named ``<table>.parquet``.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ARCHIVE_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "archive_files": ARCHIVE_FILES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


# Fixed word lists: small by construction, never spread.
WORD_LISTS = ("lexicon", "modifiers", "stop_words")


def read_table(spark: SparkSession, root: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read table ``name`` from the data folder ``root``.

    ``spread_rows`` is for row-local jobs; leave it off where a shuffle follows anyway.
    """
    df = spark.read.parquet(table_path(root, name))
    return df if name in WORD_LISTS or not spread_rows else spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's parallelism when its scan has only a few splits.

    A table stored as a few large row groups would otherwise run all its row-local work (scoring,
    parsing, regular expressions) in a handful of tasks.  From 64 splits on, a table is read as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(target, 64):
        return df
    return df.repartition(target)


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream with its fixed schema.

    A table may be one Parquet file or a directory of part files; either way the stream
    watches the data folder and picks up the table's files.  A micro-batch takes all files that are
    there, or ``max_files`` of them if it is given; files come in order of modification, so a job with
    a watermark then needs a delay that covers how far they are out of order.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory, on whatever file system it names."""
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return os.path.isdir(path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory); it must be set, because streaming checkpoints and written tables have to
    live on storage every executor and a restarted driver can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "postlens", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the cluster's shared ``spark.checkpoint.dir``.

    The setting is read from the session; the library never invents a folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        # A local-mode session has one machine, so a fresh local folder is shared by all tasks.
        base = tempfile.mkdtemp(prefix="postlens-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", base)
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    return stored_for_now(df, job)[0]


def stored_for_now(df: DataFrame, job: str) -> tuple[DataFrame, Callable[[], None]]:
    """:func:`stored`, and a function that deletes the table; call it when all that reads the table is stored itself."""
    spark, folder = df.sparkSession, work_dir(df.sparkSession, job)
    df.write.parquet(folder)

    def delete() -> None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    return spark.read.schema(df.schema).parquet(folder), delete
