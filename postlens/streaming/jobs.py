"""Structured Streaming jobs over the line stream, the post stream and landed feed files.

Each ``start_*`` function builds the streaming plan from the same column expressions as
the batch jobs, starts it with a checkpoint under ``base`` and returns the query.  Sources
are file streams with fixed schemas, so a restart resumes from the checkpointed offsets:
file and table sinks commit each batch once, and ``foreachBatch`` outputs overwrite a folder
named after the batch id, so a replayed batch neither loses nor repeats rows.  ``max_files`` bounds the
files that a micro-batch takes, so that a backlog is worked off in portions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import scoring
from postlens.functions import text as T
from postlens.functions.timeutil import utc_day, utc_hour, window_end
from postlens.operators.filters import FeedFilter
from postlens.operators.merge import merge_batch, version_path
from postlens.operators.ranking import top_k_per_group
from postlens.plans.common import lexicon
from postlens.plans.feed_jobs import INGEST_COLUMNS, LINE_KEY
from postlens.sources import archive, feed
from postlens.sources.tables import read_stream
from postlens.streaming.runner import LIVE_TRIGGER, folding_writer, output_of, snapshot_writer, start

ARCHIVE_SECONDS = 2


def text_lines(spark: SparkSession, root: str, lines: DataFrame | None = None, max_files: int | None = None) -> DataFrame:
    """The line stream: ``lines`` if given (see :mod:`postlens.sources.lines`), else the table."""
    return lines if lines is not None else read_stream(spark, root, "text_lines", max_files)


def scored_lines(spark: SparkSession, root: str, lines: DataFrame | None = None, max_files: int | None = None) -> DataFrame:
    """The line stream scored on raw text, with the live job's rounded label."""
    lines = text_lines(spark, root, lines, max_files).select("line_id", F.col("value").alias("text"))
    scored = scoring.score(lines, lexicon(spark, root), "text")
    return scored.withColumn("label", scoring.rounded_label("compound")) \
        .select("line_id", "text", "neg", "neu", "pos", "compound", "label")


def start_live_sentiment(spark: SparkSession, root: str, base: str, table: str = "live_sentiment",
                         trigger: dict = LIVE_TRIGGER, lines: DataFrame | None = None, max_files: int | None = None) -> StreamingQuery:
    """Append scored lines to the queryable table ``table`` (Parquet files under ``base``)."""
    w = scored_lines(spark, root, lines, max_files).writeStream.format("parquet").option("path", output_of(base))
    return start(w, base, trigger, name=table, table=table)


def label_counts_stream(spark: SparkSession, root: str, lines: DataFrame | None = None, max_files: int | None = None) -> DataFrame:
    return scored_lines(spark, root, lines, max_files).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def start_live_sentiment_counts(spark: SparkSession, root: str, base: str,
                                trigger: dict = LIVE_TRIGGER,
                                lines: DataFrame | None = None, max_files: int | None = None) -> StreamingQuery:
    """Running line counts per rounded label, complete mode, one snapshot per trigger."""
    w = label_counts_stream(spark, root, lines, max_files).writeStream.outputMode("complete") \
        .foreachBatch(snapshot_writer(output_of(base)))
    return start(w, base, trigger)


def dashboard_row(counts: DataFrame) -> DataFrame:
    """One row of parallel arrays: labels as strings in ascending order and their counts.

    The input holds one row per label, and labels are whole numbers in [-1, 1], so the
    collected list has at most three entries.
    """
    pairs = F.array_sort(F.collect_list(F.struct("label", "n")))
    return counts.agg(pairs.alias("_p")).select(
        F.transform("_p", lambda p: p["label"].cast("string")).alias("labels"),
        F.transform("_p", lambda p: p["n"]).alias("data"))


def start_dashboard_snapshot(spark: SparkSession, root: str, base: str,
                             trigger: dict = LIVE_TRIGGER,
                             lines: DataFrame | None = None, max_files: int | None = None) -> StreamingQuery:
    """Replace the dashboard snapshot after every micro-batch."""
    write = snapshot_writer(output_of(base))
    w = label_counts_stream(spark, root, lines, max_files).writeStream.outputMode("complete") \
        .foreachBatch(lambda df, b: write(dashboard_row(df), b))
    return start(w, base, trigger)


def start_stream_hashtag_totals(spark: SparkSession, root: str, base: str,
                                trigger: dict = LIVE_TRIGGER,
                                lines: DataFrame | None = None, max_files: int | None = None) -> StreamingQuery:
    """Running hashtag totals, update mode: each batch logs the totals it changed; the log is folded now and then."""
    lines = text_lines(spark, root, lines, max_files)
    totals = lines.select(F.explode(T.hashtags("value")).alias("hashtag")) \
        .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    w = totals.writeStream.outputMode("update").foreachBatch(folding_writer(output_of(base), "hashtag", "n"))
    return start(w, base, trigger)


def start_stream_trending_hashtags(spark: SparkSession, root: str, base: str, k: int = 10,
                                   trigger: dict = LIVE_TRIGGER, max_files: int | None = None) -> StreamingQuery:
    """Top ``k`` lower-cased hashtags per sliding hour (every 10 minutes) of arrival time.

    No line may be dropped, so the windowed counts run in complete mode without a
    watermark; each micro-batch ranks them per window and replaces the result.
    """
    lines = read_stream(spark, root, "text_lines", max_files)
    counts = (lines.select(F.window("arrived_at", "1 hour", "10 minutes").alias("w"),
                           F.explode(F.transform(T.hashtags("value"), F.lower)).alias("tag"))
              .groupBy("w", "tag").agg(F.count(F.lit(1)).alias("n")))
    write = snapshot_writer(output_of(base))

    def rank(df: DataFrame, batch_id: int) -> None:
        ranked = top_k_per_group(df.withColumn("window_start", F.col("w.start")), ["window_start"],
                                 [F.col("n").desc(), F.col("tag").asc()], k)
        write(ranked.select("window_start", F.col("rank").cast("int"), "tag", "n"), batch_id)

    return start(counts.writeStream.outputMode("complete").foreachBatch(rank), base, trigger)


def stamped_line_stream(spark: SparkSession, root: str, lines: DataFrame | None = None, max_files: int | None = None) -> DataFrame:
    lines = text_lines(spark, root, lines, max_files)
    return lines.select("line_id", window_end("arrived_at", ARCHIVE_SECONDS).alias("time"),
                        F.col("value").alias("text"))


def start_stream_archive(spark: SparkSession, root: str, base: str,
                         trigger: dict = LIVE_TRIGGER,
                         lines: DataFrame | None = None, max_files: int | None = None) -> StreamingQuery:
    """Archive every line as a (time, text) CSV row; an index keeps line_id beside it.

    Each batch writes CSV part files with a header into its own folder under
    ``output/archive`` and the same rows with line_id under ``output/index``.
    """
    out = output_of(base)

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        archive.write_archive(df, version_path(os.path.join(out, "archive"), batch_id), "overwrite")
        df.write.mode("overwrite").parquet(version_path(os.path.join(out, "index"), batch_id))
        df.unpersist()

    return start(stamped_line_stream(spark, root, lines, max_files).writeStream.foreachBatch(write), base, trigger)


def first_line_windows(spark: SparkSession, root: str, late: str = "10 minutes", max_files: int | None = None) -> DataFrame:
    """The first line (smallest line_id) of each 2-second arrival window.

    A window closes once lines that arrived ``late`` after its end were read, so files may be read in
    another order than they were written in, within that span.
    """
    lines = read_stream(spark, root, "text_lines", max_files).withWatermark("arrived_at", late)
    return lines.groupBy(F.window("arrived_at", f"{ARCHIVE_SECONDS} seconds").alias("window")) \
        .agg(F.min(F.struct("line_id", "value")).alias("min"))


def first_line_rows(windows: DataFrame) -> DataFrame:
    return windows.select(F.col("window.end").alias("time"), F.col("min.line_id").alias("line_id"),
                          F.col("min.value").alias("text"))


def start_stream_archive_first_line(spark: SparkSession, root: str, base: str,
                                    trigger: dict = LIVE_TRIGGER, late: str = "10 minutes", max_files: int | None = None) -> StreamingQuery:
    """Append the first line of each closed 2-second window to the CSV archive."""
    out = output_of(base)

    def write(df: DataFrame, batch_id: int) -> None:
        rows = first_line_rows(df).persist()
        archive.write_archive(rows, version_path(os.path.join(out, "archive"), batch_id), "overwrite")
        rows.write.mode("overwrite").parquet(version_path(os.path.join(out, "index"), batch_id))
        rows.unpersist()

    w = first_line_windows(spark, root, late, max_files).writeStream.outputMode("append").foreachBatch(write)
    return start(w, base, trigger)


def scored_post_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    posts = read_stream(spark, root, "posts", max_files)
    scored = scoring.compound_only(posts, lexicon(spark, root), "text")
    return scored.withColumn("threshold", scoring.threshold_label("compound")) \
        .withColumn("rounded", F.when(F.col("compound").isNull(), F.lit(0))
                    .otherwise(scoring.rounded_label("compound")))


def start_stream_windowed_sentiment(spark: SparkSession, root: str, base: str,
                                    trigger: dict = LIVE_TRIGGER, late: str = "10 minutes", max_files: int | None = None) -> StreamingQuery:
    """Per-minute counts by threshold label with a watermark ``late`` behind, append mode."""
    s = scored_post_stream(spark, root, max_files).where(F.col("created_at").isNotNull()) \
        .withColumnRenamed("threshold", "label").withWatermark("created_at", late)
    counts = s.groupBy(F.window("created_at", "1 minute").alias("window"), "label") \
        .agg(F.count(F.lit(1)).alias("count"))
    w = counts.select(F.col("window.start").alias("window_start"), "label",
                      F.col("count").alias("n")).writeStream.outputMode("append") \
        .format("parquet").option("path", output_of(base))
    return start(w, base, trigger)


def start_stream_scored_posts(spark: SparkSession, root: str, base: str,
                              trigger: dict = LIVE_TRIGGER, max_files: int | None = None) -> StreamingQuery:
    """Append every post row with compound and the threshold and rounded labels."""
    rows = scored_post_stream(spark, root, max_files).select("post_id", "received_at", "compound",
                                                   "threshold", "rounded")
    w = rows.writeStream.format("parquet").option("path", output_of(base))
    return start(w, base, trigger)


def start_stream_hashtag_totals_windowed(spark: SparkSession, root: str, base: str,
                                         trigger: dict = LIVE_TRIGGER, late: str = "1 day", max_files: int | None = None) -> StreamingQuery:
    """Hashtag counts per UTC day with a watermark ``late`` behind; closed days leave the state."""
    posts = read_stream(spark, root, "posts", max_files).where(F.col("created_at").isNotNull()) \
        .withWatermark("created_at", late)
    counts = posts.select(F.window("created_at", "1 day").alias("window"),
                          F.explode(T.hashtags("text")).alias("hashtag")) \
        .groupBy("window", "hashtag").agg(F.count(F.lit(1)).alias("count"))
    w = counts.select(utc_day(F.col("window.start")).alias("day"), "hashtag",
                      F.col("count").alias("n")).writeStream.outputMode("append") \
        .format("parquet").option("path", output_of(base))
    return start(w, base, trigger)


def start_approx_distinct_posters(spark: SparkSession, root: str, base: str,
                                  trigger: dict = LIVE_TRIGGER, max_files: int | None = None) -> StreamingQuery:
    """Per UTC hour: exact rows and HyperLogLog++ distinct authors, complete mode."""
    posts = read_stream(spark, root, "posts", max_files).where(
        F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    agg = posts.groupBy(utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.approx_count_distinct("user_id", 0.01).alias("users_est"))
    w = agg.writeStream.outputMode("complete").foreachBatch(snapshot_writer(output_of(base)))
    return start(w, base, trigger)


def start_stream_dedup_posts(spark: SparkSession, root: str, base: str,
                             trigger: dict = LIVE_TRIGGER, max_files: int | None = None) -> StreamingQuery:
    """Keep the first arrival of each post_id; other deliveries are dropped.

    A keyed merge in which the earliest ``received_at`` wins, so the result does not depend on how
    deliveries fall into micro-batches, and a batch reads only the id spans it touches.
    """
    out = output_of(base)
    posts = read_stream(spark, root, "posts", max_files)
    return start(posts.writeStream.foreachBatch(lambda df, b: merge_batch(df, out, b, newest=False)), base, trigger)


def start_stream_posts_upsert(spark: SparkSession, root: str, base: str,
                              trigger: dict = LIVE_TRIGGER, max_files: int | None = None) -> StreamingQuery:
    """Merge each micro-batch into a keyed current-state table; a replayed batch changes nothing."""
    out = output_of(base)
    posts = read_stream(spark, root, "posts", max_files)
    return start(posts.writeStream.foreachBatch(lambda df, b: merge_batch(df, out, b)), base, trigger)


def start_stream_feed_ingest(spark: SparkSession, root: str, base: str,
                             rule: FeedFilter = FeedFilter(), trigger: dict = LIVE_TRIGGER,
                             lines: DataFrame | None = None, max_files: int | None = None) -> StreamingQuery:
    """Ingest landed feed lines continuously: quarantine and kept posts per batch folder.

    ``lines`` is a stream in the shape of the feed line table, such as ``feed.landed_lines``.
    """
    out = output_of(base)
    lines = lines if lines is not None else read_stream(spark, root, "feed_lines", max_files)

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        feed.rejected(df, [*LINE_KEY, "received_at", "value"]).write.mode("overwrite") \
            .parquet(version_path(os.path.join(out, "quarantine"), batch_id))
        feed.parse_posts(df, LINE_KEY).where(rule.condition()).select(*INGEST_COLUMNS) \
            .write.mode("overwrite").parquet(version_path(os.path.join(out, "posts"), batch_id))
        df.unpersist()

    return start(lines.writeStream.foreachBatch(write), base, trigger)
