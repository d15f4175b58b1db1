"""Archive jobs: scan landed CSV archives, find their empty batches, write and re-read archives,
append, line sinks, merges.

Scanning parses each file's content in its own task.  Writing goes through Spark's CSV and
text writers into fresh folders under the shared work folder, and every result is the
written data read back, so the jobs check their own round trip.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.timeutil import utc_day, utc_format, window_end
from postlens.operators.merge import merge_batch, read_current
from postlens.operators.ranking import global_rank
from postlens.plans.common import posts
from postlens.sources import archive
from postlens.sources.tables import POSTS_SCHEMA, read_table, work_dir

ARCHIVE_BATCH_SECONDS = 2


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed (time, text) rows of every landed archive file, numbered within each file."""
    return archive.parse_archive_files(read_table(spark, root, "archive_files"))


def archive_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the scanned archive rows as CSV part files, then read them back."""
    out = work_dir(spark, "archive_roundtrip")
    archive.write_archive(archive_scan(spark, root), out, mode="errorifexists")
    return archive.read_archive(spark, out)


def stamped_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line-stream rows stamped with the end of their 2-second arrival batch."""
    lines = read_table(spark, root, "text_lines")
    return lines.select("line_id", window_end("arrived_at", ARCHIVE_BATCH_SECONDS).alias("time"),
                        F.col("value").alias("text"))


def archive_append(spark: SparkSession, root: str) -> DataFrame:
    """Append stamped line-stream rows to an archive holding the scanned rows.

    The old rows are written first, as an existing archive; the new rows go into their own
    part files with ``append``, so existing files are never rewritten.  Rows read back are
    tagged by the folder they came from.
    """
    base = work_dir(spark, "archive_append")
    old_dir, new_dir = os.path.join(base, "batch=old"), os.path.join(base, "batch=new")
    archive.write_archive(archive_scan(spark, root), old_dir, mode="errorifexists")
    archive.write_archive(stamped_lines(spark, root), new_dir, mode="append")
    source = F.regexp_extract(F.input_file_name(), r"/batch=(old|new)/", 1)
    return archive.read_archive(spark, base).select(source.alias("source"), "time", "text")


def archive_gaps(spark: SparkSession, root: str,
                 seconds: int = ARCHIVE_BATCH_SECONDS) -> DataFrame:
    """Runs of empty ``seconds`` windows inside each archive file's span of archived times.

    The archiver writes at most one row per batch, so an empty window between a file's first
    and last row is a batch that archived nothing.  Each gap is one row: the file, the start of
    its first empty window, the start of the next occupied window, and the number of empty
    windows.  Occupied windows are de-duplicated per (file, window) with partial aggregation;
    a gap opens after an occupied window whose successor is empty and closes at an occupied
    window whose predecessor is empty, both found by anti-joins on (file, window), so a very
    large file spreads over many tasks.  Within a file the edges alternate open, close, ...,
    so a distributed global rank over (file, window) pairs each opening with its closing.
    """
    rows = archive_scan(spark, root).where(F.col("time").isNotNull())
    occupied = rows.select(
        "file_id", F.floor(F.unix_seconds("time") / F.lit(seconds)).alias("w")).distinct()
    span = occupied.groupBy("file_id").agg(F.min("w").alias("w_min"), F.max("w").alias("w_max"))
    shifted = occupied.select("file_id", (F.col("w") - 1).alias("w"))
    opens = (occupied.join(shifted, ["file_id", "w"], "left_anti")
             .join(span, "file_id").where(F.col("w") < F.col("w_max"))
             .select("file_id", (F.col("w") + 1).alias("w")))
    raised = occupied.select("file_id", (F.col("w") + 1).alias("w"))
    closes = (occupied.join(raised, ["file_id", "w"], "left_anti")
              .join(span, "file_id").where(F.col("w") > F.col("w_min"))
              .select("file_id", "w"))
    ranked = global_rank(opens.unionByName(closes), [F.col("file_id"), F.col("w")], "_r")
    pair = F.floor((F.col("_r") + 1) / 2)
    starts = ranked.where(F.col("_r") % 2 == 1).select(pair.alias("_k"), "file_id",
                                                        F.col("w").alias("w_open"))
    ends = ranked.where(F.col("_r") % 2 == 0).select(pair.alias("_k"), F.col("w").alias("w_close"))
    gaps = starts.join(ends, "_k")
    paths = read_table(spark, root, "archive_files").select("file_id", "path")
    return gaps.join(paths, "file_id").select(
        "file_id", "path",
        F.timestamp_seconds(F.col("w_open") * seconds).alias("gap_start"),
        F.timestamp_seconds(F.col("w_close") * seconds).alias("gap_end"),
        (F.col("w_close") - F.col("w_open")).alias("missing_windows"))


def first_post_per_window(spark: SparkSession, root: str,
                          seconds: int = ARCHIVE_BATCH_SECONDS) -> DataFrame:
    """The smallest post_id of each ``seconds`` window of arrival time, stamped for the archive.

    One grouped ``min`` of a struct per window: partial aggregation keeps one candidate per
    window and task before the shuffle, however busy a window is.
    """
    p = posts(spark, root).select(window_end("received_at", seconds).alias("time"),
                                  "post_id", "received_at", "text")
    firsts = p.groupBy("time").agg(F.min(F.struct("post_id", "received_at", "text")).alias("_f"))
    return firsts.select("time", utc_format("time").alias("stamp"),
                         F.col("_f.post_id").alias("post_id"), F.col("_f.text").alias("text"))


FIRST_POST_PER_WINDOW_SQL = """
WITH w AS (SELECT *, epoch_us(received_at) // 2000000 * 2 + 2 AS ends FROM posts), t AS (
  SELECT *, make_timestamptz(ends * 1000000) AS time FROM w
  QUALIFY row_number() OVER (PARTITION BY ends ORDER BY post_id, received_at) = 1
)
SELECT time, strftime(time, '%Y-%m-%d %H:%M:%S') AS stamp, post_id, text FROM t
"""


def post_line_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write post texts as ``\\n``-terminated UTF-8 lines, then read the lines back.

    Rows are range-partitioned by (received_at, post_id), so each file holds a contiguous
    stretch of arrival order.  The text writer adds one ``\\n`` after each text and leaves
    embedded breaks alone; reading with ``\\n`` as the only separator keeps a ``\\r``.
    """
    out = work_dir(spark, "post_line_sink")
    texts = posts(spark, root).where(F.col("text").isNotNull()) \
        .orderBy("received_at", "post_id").select("text")
    texts.write.option("lineSep", "\n").text(out)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def posts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge posts into a keyed current-state table one UTC arrival day at a time.

    Each day is one merge that rewrites only the id spans the day touches (see
    :mod:`postlens.operators.merge`); the list of days is a small aggregate.  The merged
    table is returned.
    """
    table = work_dir(spark, "posts_upsert")
    p = read_table(spark, root, "posts", spread_rows=False)
    days = [r["day"] for r in p.select(utc_day("received_at").alias("day")).distinct().orderBy("day").collect()]
    for day in days:  # a plain range, so that the scan skips other days' row groups
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        merge_batch(p.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + timedelta(days=1)))), table)
    return read_current(spark, table, POSTS_SCHEMA)
