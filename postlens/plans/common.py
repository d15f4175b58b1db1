"""Shared inputs of the batch jobs: posts, current posts, word lists and scored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import scoring
from postlens.functions.text import clean_text
from postlens.operators.dedup import latest_version
from postlens.operators.ranking import bounded_broadcast
from postlens.sources.tables import read_table


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def current(spark: SparkSession, root: str) -> DataFrame:
    """Latest-received row per post_id."""
    return latest_version(read_table(spark, root, "posts", spread_rows=False))


def lexicon(spark: SparkSession, root: str) -> scoring.Lexicon:
    """The folder's ``lexicon`` table; a folder without one is an error, not another word list."""
    return scoring.Lexicon.from_table(read_table(spark, root, "lexicon"))


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lower-cased stop words, broadcast after a size check."""
    words = read_table(spark, root, "stop_words").select(
        F.lower("term").alias("_stop")).where(F.col("_stop").isNotNull()).distinct()
    return bounded_broadcast(words)


def labelled(df: DataFrame, lex: scoring.Lexicon, clean: bool) -> DataFrame:
    """Add ``clean_text`` (when ``clean``), ``compound`` and the threshold ``label``.

    ``clean`` scores the report's cleaned text; otherwise the raw text is scored.
    """
    if clean:
        df = df.withColumn("clean_text", clean_text("text"))
    scored = scoring.compound_only(df, lex, "clean_text" if clean else "text")
    return scored.withColumn("label", scoring.threshold_label("compound"))


def without_stop_words(exploded: DataFrame, stops: DataFrame, term: str = "term") -> DataFrame:
    """Drop rows whose ``term`` is a stop word ignoring case (an anti-join on lower(term))."""
    return exploded.join(stops, F.lower(F.col(term)) == F.col("_stop"), "left_anti")
