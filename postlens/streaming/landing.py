"""Ingesting the JSON files that a feed client lands in a folder: each file once, into one table.

The stream's checkpoint records which files were read, so a job that is started again goes on with the new ones.
Files are read by line, and large ones by several tasks. The table is partitioned by ``rejected``: one part holds
the typed posts, the other the lines that carry none, each with a reason. Both parts of a micro-batch are
committed together, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.sources import feed
from postlens.streaming.runner import LIVE_TRIGGER, output_of, start

LANDED_SCHEMA = ("post_id long, user_id long, time timestamp, text string, lang string, lon double, lat double, "
                 "file_name string, line string, reason string, rejected boolean")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Each line (file_name, value) as a post or, with ``line`` and ``reason``, as a rejected line."""
    fields = feed.with_parsed(lines).withColumn("reason", feed.reject_reason())
    rejected = F.col("reason").isNotNull()
    return fields.select(*(F.when(~rejected, c).alias(name) for c, name in zip(feed.post_fields(needs_zone=True), POST_FIELDS)),
                         "file_name", F.when(rejected, F.col("value")).alias("line"), "reason", rejected.alias("rejected"))


POST_FIELDS = ["post_id", "user_id", "time", "text", "lang", "lon", "lat"]


def start_landed_feed_ingest(spark: SparkSession, folder: str, base: str, trigger: dict = LIVE_TRIGGER,
                             max_files: int | None = None) -> StreamingQuery:
    """Ingest all files under ``folder``, now and as they land, into the table under ``base``.

    A file must be complete when it appears there; files of folders below count too. ``max_files`` bounds a
    micro-batch. Lines end at a line feed, a carriage return or both.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.text(folder).select(F.col("_metadata.file_path").alias("file_name"), "value")
    writer = parsed_lines(lines).writeStream.format("parquet").partitionBy("rejected").option("path", output_of(base))
    return start(writer, base, trigger)


def landed_posts(spark: SparkSession, base: str) -> DataFrame:
    """The posts ingested so far; lines without a post are left in the table's other part."""
    return spark.read.schema(LANDED_SCHEMA).parquet(output_of(base)).where("not rejected").select(*POST_FIELDS)


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """(file_name, line, reason) of the lines that carry no post."""
    return spark.read.schema(LANDED_SCHEMA).parquet(output_of(base)).where("rejected").select("file_name", "line", "reason")
