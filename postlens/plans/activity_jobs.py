"""Jobs about when authors post: bursts of activity and their tone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.plans.report_jobs import SCORED_CURRENT_SQL, scored_current


def sessions(posts: DataFrame, minutes: int = 30) -> DataFrame:
    """Split each author's posts (user_id, created_at, post_id, compound) into sessions.

    A post that comes ``minutes`` or more after the one before starts a new session. Posts within one span of that
    length always belong together, so they are summed up first; what then goes to one task for an author grows with
    time and not with posts.
    """
    gap = minutes * 60_000_000
    scored = F.when(F.col("compound").isNotNull(), F.struct("created_at", "post_id", "compound"))
    # Scores have four decimals: as decimals their sum does not depend on the order of rows.
    spans = posts.groupBy("user_id", F.floor(F.unix_micros("created_at") / gap).alias("span")).agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("compound").cast("decimal(9,4)")).alias("total"), F.count("compound").alias("scored"), F.min(scored).alias("first"), F.max(scored).alias("last"))
    by_author = Window.partitionBy("user_id").orderBy("span")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_author))
    numbered = spans.withColumn("starts", F.coalesce((pause >= gap).cast("int"), F.lit(0))).withColumn("session", F.sum("starts").over(by_author))
    return numbered.groupBy("user_id", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("posts").alias("posts"),
        (F.sum("total").cast("double") / F.nullif(F.sum("scored"), F.lit(0))).alias("mean_compound"),
        F.min("first")["compound"].alias("first_compound"), F.max("last")["compound"].alias("last_compound")).drop("session")


def author_sessions(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Each author's bursts of activity, with the tone at their start, at their end and on average."""
    return sessions(scored_current(spark, root, F.col("user_id").isNotNull() & F.col("created_at").isNotNull()), minutes)


AUTHOR_SESSIONS_SQL = SCORED_CURRENT_SQL + """
, marked AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER w >= INTERVAL 30 MINUTE, false)::INT AS starts
  FROM scored WHERE user_id IS NOT NULL AND created_at IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY created_at, post_id)
), numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY created_at, post_id) AS session FROM marked)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS posts, avg(compound) AS mean_compound,
       first(compound ORDER BY created_at, post_id) FILTER (WHERE compound IS NOT NULL) AS first_compound,
       last(compound ORDER BY created_at, post_id) FILTER (WHERE compound IS NOT NULL) AS last_compound
FROM numbered GROUP BY user_id, session
"""
