"""Streaming jobs run to the end of their input, each returning what its sink holds.

Every function starts the job from :mod:`postlens.streaming.jobs` on a fresh folder under
the shared work folder with an ``availableNow`` trigger, waits for it, and reads the sink
back.  Jobs whose result is a running aggregate read their newest snapshot; append-mode
windowed jobs add the windows that were still open when the input ended, read from the
state store.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.timeutil import utc_day
from postlens.operators.merge import read_current
from postlens.sources import archive
from postlens.sources.tables import POSTS_SCHEMA, read_stream, work_dir
from postlens.streaming import jobs
from postlens.streaming.answers import MENTION_SCHEMA, open_mentions, start_answered_mentions
from postlens.streaming.gaps import GAP_SCHEMA, start_stream_archive_gaps, waiting_gaps
from postlens.streaming.runner import (UNTIL_DONE, latest_values, open_windows, output_of, read_batches,
                                       read_snapshot, run_to_end)

def _run(spark: SparkSession, name: str, starter, **kw) -> str:
    base = work_dir(spark, name)
    run_to_end(starter(spark, kw.pop("root"), base, trigger=UNTIL_DONE, **kw))
    return base


def live_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Scored lines of the whole line stream, from a queryable live table of this run's own."""
    table = f"live_sentiment_{uuid.uuid4().hex}"
    _run(spark, "live_sentiment", jobs.start_live_sentiment, root=root, table=table)
    return spark.table(table)


def live_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the live table by line_id (a top-k over the table)."""
    return live_sentiment(spark, root).select("line_id", "text", "compound", "label") \
        .orderBy("line_id").limit(n)


def live_sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    base = _run(spark, "live_sentiment_counts", jobs.start_live_sentiment_counts, root=root)
    return read_snapshot(spark, output_of(base)).select(F.col("label").cast("int"), "n")


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    base = _run(spark, "dashboard_snapshot", jobs.start_dashboard_snapshot, root=root)
    return read_snapshot(spark, output_of(base)).select("labels", "data")


def stream_hashtag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final totals: per hashtag, the total logged by the latest batch that changed it."""
    base = _run(spark, "stream_hashtag_totals", jobs.start_stream_hashtag_totals, root=root)
    return latest_values(read_batches(spark, output_of(base)), "hashtag", "n")


def stream_trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    base = _run(spark, "stream_trending_hashtags", jobs.start_stream_trending_hashtags, root=root)
    return read_snapshot(spark, output_of(base))


def stream_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived rows with their line_id, from the archive's index."""
    base = _run(spark, "stream_archive", jobs.start_stream_archive, root=root)
    return read_batches(spark, os.path.join(output_of(base), "index")).drop("v")


def stream_archive_read_back(spark: SparkSession, base: str) -> DataFrame:
    """The (time, text) rows of the CSV archive a stream archiver wrote under ``base``."""
    return archive.read_archive(spark, os.path.join(output_of(base), "archive"))


def stream_archive_first_line(spark: SparkSession, root: str) -> DataFrame:
    """First line per 2-second window: windows closed by the watermark, then those left open."""
    base = _run(spark, "stream_archive_first_line", jobs.start_stream_archive_first_line, root=root)
    closed = read_batches(spark, os.path.join(output_of(base), "index")).drop("v")
    still_open = jobs.first_line_rows(open_windows(spark, base))
    return closed.unionByName(still_open).select("time", "line_id", "text")


def stream_archive_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Breaks of the whole line stream: those the job reported, and those still waiting when the input ended."""
    base = work_dir(spark, "stream_archive_gaps")
    run_to_end(start_stream_archive_gaps(read_stream(spark, root, "text_lines"), base, trigger=UNTIL_DONE))
    return spark.read.schema(GAP_SCHEMA).parquet(output_of(base)).unionByName(waiting_gaps(spark, base))


def answered_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Every mention of the feed with its answers: those reported, and those still open when the input ended."""
    base = work_dir(spark, "answered_mentions")
    run_to_end(start_answered_mentions(read_stream(spark, root, "feed_lines"), base, trigger=UNTIL_DONE))
    return spark.read.schema(MENTION_SCHEMA).parquet(output_of(base)).unionByName(open_mentions(spark, base))


def stream_windowed_sentiment(spark: SparkSession, root: str) -> DataFrame:
    base = _run(spark, "stream_windowed_sentiment", jobs.start_stream_windowed_sentiment, root=root)
    closed = spark.read.parquet(output_of(base))
    still_open = open_windows(spark, base).select(
        F.col("window.start").alias("window_start"), "label", F.col("count").alias("n"))
    return closed.unionByName(still_open)


def stream_scored_posts(spark: SparkSession, root: str) -> DataFrame:
    base = _run(spark, "stream_scored_posts", jobs.start_stream_scored_posts, root=root)
    return spark.read.parquet(output_of(base))


def stream_hashtag_totals_windowed(spark: SparkSession, root: str) -> DataFrame:
    base = _run(spark, "stream_hashtag_totals_windowed", jobs.start_stream_hashtag_totals_windowed,
                root=root)
    closed = spark.read.parquet(output_of(base))
    still_open = open_windows(spark, base).select(
        utc_day(F.col("window.start")).alias("day"), "hashtag", F.col("count").alias("n"))
    return closed.unionByName(still_open)


def approx_distinct_posters_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _run(spark, "approx_distinct_posters_stream", jobs.start_approx_distinct_posters,
                root=root)
    return read_snapshot(spark, output_of(base)).select("hour", "posts", "users_est")


def stream_dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    base = _run(spark, "stream_dedup_posts", jobs.start_stream_dedup_posts, root=root)
    return read_current(spark, output_of(base), POSTS_SCHEMA)


def stream_posts_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = _run(spark, "stream_posts_upsert", jobs.start_stream_posts_upsert, root=root)
    return read_current(spark, output_of(base), POSTS_SCHEMA)


def stream_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = _run(spark, "stream_feed_ingest", jobs.start_stream_feed_ingest, root=root)
    return read_batches(spark, os.path.join(output_of(base), "posts")).drop("v")
