"""Feed jobs: parse landed JSON lines, quarantine bad ones, filter and ingest posts.

The remote feed's filter (language, box, keyword) is evaluated here as one boolean
Column, so Catalyst pushes the simple comparisons on ``lang``, ``lon`` and ``lat`` into the
Parquet scan.  Ingestion writes two tables: kept posts, and rejected lines with a reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.timeutil import utc_day
from postlens.operators.filters import Box, FeedFilter, inside_box, keyword_match, language_in
from postlens.plans.common import posts
from postlens.sources import feed
from postlens.sources.tables import read_table, work_dir

LINE_KEY = ["file_name", "line_no"]
INGEST_COLUMNS = ["file_name", "line_no", "post_id", "user_id", "time", "text", "lang",
                  "lon", "lat"]


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def parse_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed post fields of every line holding a JSON object with string text."""
    return feed.parse_posts(feed_lines(spark, root), [*LINE_KEY, "received_at"])


def rejected_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines without usable text: malformed, missing_text or non_string_text."""
    return feed.rejected(feed_lines(spark, root), [*LINE_KEY, "value"])


def language_filter(spark: SparkSession, root: str, langs: tuple[str, ...] = ("en",)) -> DataFrame:
    """Posts whose ``lang`` equals one of ``langs`` exactly."""
    return posts(spark, root).where(language_in(list(langs)))


def bbox_filter(spark: SparkSession, root: str, west: float = -74.0, south: float = 40.0,
                east: float = -73.0, north: float = 41.0) -> DataFrame:
    """Posts whose point lies in the box, edges included."""
    return posts(spark, root).where(inside_box(Box(west, south, east, north)))


def keyword_filter(spark: SparkSession, root: str,
                   keywords: tuple[str, ...] = ("Kelsar",)) -> DataFrame:
    """Posts with a word equal to a keyword ignoring case."""
    return posts(spark, root).where(keyword_match(list(keywords)))


def feed_filter_any(spark: SparkSession, root: str, rule: FeedFilter = FeedFilter()) -> DataFrame:
    """Requested language and (inside the box or mentioning a keyword)."""
    return posts(spark, root).where(FeedFilter(rule.langs, rule.box, rule.keywords,
                                               "any").condition())


def feed_filter_all(spark: SparkSession, root: str, rule: FeedFilter = FeedFilter()) -> DataFrame:
    """Requested language, inside the box and mentioning a keyword."""
    return posts(spark, root).where(FeedFilter(rule.langs, rule.box, rule.keywords,
                                               "all").condition())


def reply_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of posting: feed posts, how many carry a reply count, and its mean.

    Every line holding a post object with string text counts (redeliveries included, as
    landed); posts without a posting time are left out.  One partial aggregation by day.
    """
    parsed = feed.with_parsed(feed_lines(spark, root))
    posts_ = parsed.where(feed.is_post(parsed)).select(
        feed.post_time().alias("time"),
        feed.reply_count().alias("reply_count"))
    return (posts_.where(F.col("time").isNotNull())
            .groupBy(utc_day("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count("reply_count").alias("with_reply_count"),
                 F.avg("reply_count").alias("mean_reply_count")))


def current_feed(lines: DataFrame) -> DataFrame:
    """The state of every post id in the feed: its latest line's fields, or ``removed``.

    A delete notice removes its post wherever it stands in the feed. ``versions`` counts the distinct
    texts of an id. Lines are parsed once and grouped once.
    """
    parsed = feed.with_parsed(lines)
    number = feed.whole_number("$.id")
    posted = feed.is_post(parsed) & number.isNotNull()
    notice = F.when(F.col("_object"), feed.whole_number("$.delete.id"))
    rows = parsed.select(*LINE_KEY, "received_at", *feed.post_fields(), posted.alias("posted"), notice.alias("gone"))
    line = F.struct("received_at", *LINE_KEY, "user_id", "time", "text", "lang")
    states = rows.where("posted or gone is not null").select(
        F.when(F.col("posted"), F.col("post_id")).otherwise(F.col("gone")).alias("post_id"),
        F.when(F.col("posted"), line).alias("line"), "posted")
    each = states.groupBy("post_id").agg(F.max("line").alias("line"), F.countDistinct("line.text").alias("versions"), F.bool_and("posted").alias("stands"))
    return each.select("post_id", "line.user_id", "line.time", "line.received_at", "line.text", "line.lang", "versions", (~F.col("stands")).alias("removed"))


def feed_current_posts(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed's current state, removed ids in a folder of their own, and return the posts that stand."""
    path = work_dir(spark, "feed_current_posts")
    states = current_feed(feed_lines(spark, root))
    states.write.partitionBy("removed").parquet(path)
    return spark.read.schema(states.schema).parquet(path).where("not removed").drop("removed")


def ingest(lines: DataFrame, out_dir: str, rule: FeedFilter = FeedFilter()) -> dict[str, str]:
    """Parse ``lines``, write rejected lines and kept, filtered posts under ``out_dir``.

    The parse runs once per output; each output is a plain append of row-local work, so
    no shuffle is involved and a lost executor only recomputes its own file splits.
    Returns the paths of the ``posts`` and ``quarantine`` tables.
    """
    paths = {"posts": os.path.join(out_dir, "posts"),
             "quarantine": os.path.join(out_dir, "quarantine")}
    feed.rejected(lines, [*LINE_KEY, "received_at", "value"]) \
        .write.mode("overwrite").parquet(paths["quarantine"])
    kept = feed.parse_posts(lines, LINE_KEY).where(rule.condition())
    kept.select(*INGEST_COLUMNS).write.mode("overwrite").parquet(paths["posts"])
    return paths


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed feed lines with the default filter; the kept posts as written."""
    paths = ingest(feed_lines(spark, root), work_dir(spark, "feed_ingest"))
    return spark.read.parquet(paths["posts"])
