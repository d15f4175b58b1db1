"""Running streaming jobs: triggers, per-batch outputs, snapshots and end-of-input closing.

Outputs written from ``foreachBatch`` go to a folder named after the micro-batch id and are
written with ``overwrite``, so a batch replayed after a failure replaces its own output
and nothing else: the write is idempotent on the batch id.  Snapshot tables (complete-mode
results) are read from their newest committed batch folder.

Windowed aggregations in append mode emit a window once the watermark passes its end, so
the windows still open when a finite input ends never leave the state store.
:func:`open_windows` reads them from the checkpoint with Spark's state data source, for
jobs that must report every window of a finished input.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlens.operators.merge import committed_versions, delete_folder, version_path

# The live jobs refresh every 3 seconds.
LIVE_TRIGGER = {"processingTime": "3 seconds"}
# Process everything available now, then stop (for jobs run to completion).
UNTIL_DONE = {"availableNow": True}


def checkpoint_of(base: str) -> str:
    return os.path.join(base, "checkpoint")


def output_of(base: str) -> str:
    return os.path.join(base, "output")


def start(writer: DataStreamWriter, base: str, trigger: dict, name: str | None = None,
          table: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint under ``base`` and the given trigger."""
    w = writer.option("checkpointLocation", checkpoint_of(base)).trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w.toTable(table) if table else w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_writer(out: str, fmt: str = "parquet", options: dict | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own versioned folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(fmt).options(**(options or {})) \
            .save(version_path(out, batch_id))

    return write


def snapshot_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces a snapshot table with each micro-batch's result.

    The new folder is committed first.  Then folders that this writer made are deleted, but for the
    one before, which readers may still have open.
    """
    write, made = batch_writer(out), []

    def replace(df: DataFrame, batch_id: int) -> None:
        write(df, batch_id)
        made.append(version_path(out, batch_id))
        while len(made) > 2:
            delete_folder(df.sparkSession, made.pop(0))

    return replace


def latest_values(log: DataFrame, key: str, value: str) -> DataFrame:
    """The value of each key in the latest batch ``v`` that holds it."""
    return log.groupBy(key).agg(F.max_by(value, "v").alias(value))


def folding_writer(out: str, key: str, value: str, every: int = 20) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for running totals: a log of changes that does not grow for ever.

    A batch's folder holds the totals that it changed; every so often one holds all totals instead. Folders from before
    the last but one of these are then no longer needed, and those that this writer made are deleted. A replayed batch
    still finds all it was made from.
    """
    write, made, full = batch_writer(out), [], []

    def log(df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % every == 0:
            earlier = read_batches(df.sparkSession, out).where(F.col("v") < batch_id)
            df = latest_values(earlier.unionByName(df.withColumn("v", F.lit(batch_id))), key, value)
            full.append(batch_id)
        write(df, batch_id)
        made.append(batch_id)
        while len(full) > 1 and made[0] < full[-2]:
            delete_folder(df.sparkSession, version_path(out, made.pop(0)))

    return log


def read_batches(spark: SparkSession, out: str, fmt: str = "parquet", schema=None,
                 options: dict | None = None) -> DataFrame:
    """All committed batch folders of ``out``, with the batch number as column ``v``."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    paths = [version_path(out, v) for v in committed_versions(spark, out)]
    if not paths:
        return spark.createDataFrame([], schema) if schema is not None else spark.createDataFrame([], "v long")
    df = reader.load(paths) if fmt != "parquet" else reader.option("basePath", out).parquet(*paths)
    if "v" not in df.columns:
        df = df.withColumn("v", F.regexp_extract(F.input_file_name(), r"/v=(\d+)/", 1).cast("long"))
    return df


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed batch folder of a snapshot table."""
    versions = committed_versions(spark, out)
    return spark.read.parquet(version_path(out, versions[-1]))


def open_windows(spark: SparkSession, base: str) -> DataFrame:
    """Rows still held in the state of a streaming aggregation: grouping keys and buffers."""
    state = spark.read.format("statestore").load(checkpoint_of(base))
    return state.select("key.*", "value.*")
