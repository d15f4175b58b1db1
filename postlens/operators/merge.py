"""Keyed merge of arriving rows into a persistent current-state table.

The target is a Parquet table of numbered versions (``v=<n>``), each partitioned by a coarse span
of the key: post ids are time-ordered, so ``key >> SPAN_BITS`` groups posts written within about
18 hours.  A batch of arrivals touches the spans of recently written posts plus the few old posts
that were edited or arrived late.  A merge reads the newest folder of each touched span, keeps one
row per key, and writes those spans as a new version.  Readers take each span from its newest
committed version.

No folder is ever overwritten by its successor, so a merge that dies midway leaves the table as it
was, and a repeated batch writes its own version again from the versions before it.  Superseded
folders stay until the table's owner removes them.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.dedup import first_version, latest_version

SPAN_BITS = 48
SPAN = "_span"
# In each version's folder: the newest folder of every span, as JSON. Readers of Parquet skip its name.
SPAN_LIST = "_current_spans"


def version_path(table: str, version: int) -> str:
    return os.path.join(table, f"v={version:010d}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself, on whatever file system it is."""
    _, folder, fs = _fs(spark, path)
    fs.delete(folder, True)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbered folders of ``table`` whose write finished (``_SUCCESS``), oldest first."""
    jvm, root, fs = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def newest_version(spark: SparkSession, table: str) -> int:
    """The greatest version number in use, also by a merge that never finished; -1 for a new table."""
    _, root, fs = _fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return max((int(n[2:]) for n in names if n.startswith("v=")), default=-1)


def span_folders(spark: SparkSession, table: str, below: int | None = None) -> dict[str, str]:
    """The newest committed folder of each span, from versions under ``below`` if it is given.

    A version holds the list of all current folders, so one listing of the table and one file are read however many
    versions there are. Only if a merge ended before it wrote its list are the versions before it looked at.
    """
    jvm, root, fs = _fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    path = lambda *parts: jvm.org.apache.hadoop.fs.Path("/".join(parts))
    newer: dict[str, str] = {}
    for name in sorted((n for n in names if n.startswith("v=") and (below is None or int(n[2:]) < below)), reverse=True):
        if fs.exists(path(table, name, "_SUCCESS")):
            if fs.exists(path(table, name, SPAN_LIST)):
                stream = fs.open(path(table, name, SPAN_LIST))
                try:
                    return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")) | newer
                finally:
                    stream.close()
            newer = own_spans(spark, table, name) | newer
    return newer


def own_spans(spark: SparkSession, table: str, name: str) -> dict[str, str]:
    """The span folders that one version wrote itself."""
    _, folder, fs = _fs(spark, f"{table}/{name}")
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith(SPAN + "=")]
    return {p.getName().partition("=")[2]: p.toString() for p in found}


def read_current(spark: SparkSession, table: str, schema) -> DataFrame:
    """The merged table (empty with ``schema`` if never written)."""
    folders = list(span_folders(spark, table).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_batch(batch: DataFrame, table: str, version: int | None = None, key: str = "post_id",
                order: str = "received_at", newest: bool = True) -> None:
    """Merge ``batch`` into ``table``: per ``key`` the row with the greatest ``order`` wins.

    With ``newest=False`` the least one wins.  ``version`` numbers the merge; a stream passes its
    batch id, so that a replay replaces its own output.
    """
    spark = batch.sparkSession
    if version is None:
        version = newest_version(spark, table) + 1
    incoming = batch.withColumn(SPAN, F.shiftright(F.col(key), SPAN_BITS))
    spans = [str(r[SPAN]) for r in incoming.select(SPAN).distinct().collect()]
    folders = span_folders(spark, table, version)
    touched = [folders[s] for s in spans if s in folders]
    if touched:
        earlier = spark.read.schema(batch.schema).parquet(*touched)
        incoming = earlier.withColumn(SPAN, F.shiftright(F.col(key), SPAN_BITS)).unionByName(incoming)
    pick = latest_version if newest else first_version
    path = version_path(table, version)
    pick(incoming, key, order).write.mode("overwrite").partitionBy(SPAN).parquet(path)
    jvm, spans_file, fs = _fs(spark, os.path.join(path, SPAN_LIST))
    stream = fs.create(spans_file, True)
    stream.write(bytearray(json.dumps(folders | own_spans(spark, table, os.path.basename(path))).encode()))
    stream.close()
