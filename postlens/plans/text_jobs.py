"""Text jobs: cleaning stages, hashtags, mentions, links, terms and line framing.

All per-row work is a native expression; the only shuffles are the post de-duplication
and the final counts, which aggregate partially before shuffling so that a hot hashtag
or handle never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators.ranking import global_rank
from postlens.plans.common import current, posts, stop_words, without_stop_words


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaning stage of the batch report as its own column, one row per post row."""
    p = posts(spark, root)
    return (p.select("post_id", "received_at", "text")
            .withColumn("no_rt", T.strip_retweet_markers("text"))
            .withColumn("no_mention", T.strip_mentions("no_rt"))
            .withColumn("no_url", T.strip_urls("no_mention"))
            .withColumn("clean_text", F.col("no_url")))


def strip_retweet_markers(spark: SparkSession, root: str) -> DataFrame:
    """Text without ``RT @handle:`` markers."""
    return posts(spark, root).select("post_id", "received_at",
                                     T.strip_retweet_markers("text").alias("out"))


def strip_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Text without ``@handle`` runs."""
    return posts(spark, root).select("post_id", "received_at",
                                     T.strip_mentions("text").alias("out"))


def strip_urls(spark: SparkSession, root: str) -> DataFrame:
    """Text without ``http(s)://`` links, cut as the report's pattern cuts them."""
    return posts(spark, root).select("post_id", "received_at",
                                     T.strip_urls("text").alias("out"))


def letters_only_clean(spark: SparkSession, root: str) -> DataFrame:
    """The intended cleaning step: every non-letter other than ``#`` becomes a space."""
    return posts(spark, root).select("post_id", "received_at",
                                     T.letters_only("text").alias("out"))


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """One row per hashtag occurrence, with its position among the post's hashtags."""
    return posts(spark, root).select(
        "post_id", "received_at",
        F.posexplode(T.hashtags("text")).alias("position", "hashtag"))


def tokenize_terms(spark: SparkSession, root: str) -> DataFrame:
    """One row per term of the cleaned text, as counted for term clouds."""
    return posts(spark, root).select(
        "post_id", "received_at",
        F.posexplode(T.terms(T.clean_text("text"))).alias("position", "term"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Terms without stop words (ignoring case); kept terms keep their positions."""
    return without_stop_words(tokenize_terms(spark, root), stop_words(spark, root)) \
        .select("post_id", "received_at", "position", "term")


def split_post_lines(spark: SparkSession, root: str) -> DataFrame:
    """Frame posts as a line stream does: one row per line of the text."""
    return posts(spark, root).where(F.col("text").isNotNull()).select(
        "post_id", "received_at",
        F.posexplode(T.split_lines("text")).alias("line_no", "line"))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and posts per hashtag over current posts, case-sensitively.

    The per-post count groups by (post_id, hashtag), which the de-duplication's
    partitioning on post_id already satisfies; the per-tag total aggregates partially.
    """
    per_post = (current(spark, root)
                .select("post_id", F.explode(T.hashtags("text")).alias("hashtag"))
                .groupBy("post_id", "hashtag").agg(F.count(F.lit(1)).alias("k")))
    return per_post.groupBy("hashtag").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("posts"))


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Handles mentioned or retweeted in current posts, ranked by occurrences."""
    cur = current(spark, root).select("post_id", "text")
    mentioned = cur.select("post_id", F.explode(T.mentions("text")).alias("h"),
                           F.lit(0).alias("rt"))
    retweeted = cur.select("post_id", F.explode(T.retweet_handles("text")).alias("h"),
                           F.lit(1).alias("rt"))
    # Every handle inside a marker is also a mention; the marker rows only add retweets.
    both = mentioned.unionByName(retweeted).withColumn("handle", F.lower("h"))
    per_post = both.groupBy("post_id", "handle").agg(
        F.sum(1 - F.col("rt")).alias("n"), F.sum("rt").alias("retweets"))
    totals = per_post.groupBy("handle").agg(
        F.sum("n").alias("n"), F.sum("retweets").alias("retweets"),
        F.count(F.lit(1)).alias("posts"))
    ranked = global_rank(totals, [F.col("n").desc(), F.col("handle").asc()], rank_type="int")
    return ranked.select("handle", "n", "retweets", "posts", "rank")


def url_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Link hosts of current posts: links, posts and distinct authors per host."""
    links = current(spark, root).select(
        "post_id", "user_id", F.explode(T.link_hosts("text")).alias("host"))
    per_post = links.groupBy("post_id", "host").agg(
        F.first("user_id").alias("user_id"), F.count(F.lit(1)).alias("k"))
    per_user = per_post.groupBy("host", "user_id").agg(
        F.sum("k").alias("links"), F.count(F.lit(1)).alias("posts"))
    return per_user.groupBy("host").agg(
        F.sum("links").alias("links"), F.sum("posts").alias("posts"),
        F.count("user_id").alias("users"))


# Reference SQL (DuckDB) for the counting jobs, used by the tests as an independent check.
CURRENT_POSTS_CTE = """
WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC) = 1
)"""

HASHTAG_COUNTS_SQL = CURRENT_POSTS_CTE + r"""
, tags AS (
  SELECT post_id, unnest(regexp_extract_all(text, '#([\p{L}\p{N}_]+)', 1)) AS hashtag FROM cur
)
SELECT hashtag, count(*) AS n, count(DISTINCT post_id) AS posts FROM tags GROUP BY hashtag
"""

MENTION_COUNTS_SQL = CURRENT_POSTS_CTE + r"""
, m AS (
  SELECT post_id, lower(unnest(regexp_extract_all(text, '@([\p{L}\p{N}_]+)', 1))) AS handle,
         0 AS rt FROM cur
  UNION ALL
  SELECT post_id, lower(unnest(regexp_extract_all(text, 'RT @([\p{L}\p{N}_]+):', 1))), 1
  FROM cur
), t AS (
  SELECT handle, sum(1 - rt) AS n, sum(rt) AS retweets, count(DISTINCT post_id) AS posts
  FROM m GROUP BY handle
)
SELECT handle, n::BIGINT AS n, retweets::BIGINT AS retweets, posts,
       (row_number() OVER (ORDER BY n DESC, handle ASC))::INTEGER AS rank
FROM t
"""

URL_HOST_COUNTS_SQL = CURRENT_POSTS_CTE + r"""
, l AS (
  SELECT post_id, user_id,
         regexp_replace(lower(unnest(regexp_extract_all(text, '(?i)https?://([A-Za-z0-9.\-]+)', 1))),
                        '^www\.', '') AS host
  FROM cur
)
SELECT host, count(*) AS links, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS users
FROM l GROUP BY host
"""
