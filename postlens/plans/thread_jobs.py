"""Reply threads: the tone of answers against the post they answer, and by depth in their thread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import scoring
from postlens.plans.common import current, lexicon
from postlens.plans.report_jobs import SCORED_CURRENT_SQL
from postlens.sources.tables import ensure_checkpoint_dir, read_table


def reply_links(spark: SparkSession, root: str) -> DataFrame:
    """(post_id, reply_to_id) of every answer whose answered post is known."""
    return read_table(spark, root, "replies", spread_rows=False).where(F.col("reply_to_id").isNotNull())


def post_scores(spark: SparkSession, root: str) -> DataFrame:
    """Author and compound score of each current post, scored once and kept for later joins."""
    ensure_checkpoint_dir(spark)
    scored = scoring.compound_only(current(spark, root), lexicon(spark, root), "text")
    return scored.select("post_id", "user_id", "compound").checkpoint()


def reply_thread_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per answered post: its replies, their authors and mean tone, and the gap to its own tone.

    Replies are summed per answered post inside each task first, so one that draws a tenth of all
    replies is no burden to the task that receives it.
    """
    scores = post_scores(spark, root)
    answers = (reply_links(spark, root).where("post_id <> reply_to_id").join(scores, "post_id")
               .groupBy("reply_to_id").agg(
                   F.count(F.lit(1)).alias("replies"), F.countDistinct("user_id").alias("repliers"),
                   F.avg("compound").alias("reply_compound"),
                   F.count_if(F.col("compound") <= -scoring.THRESHOLD).alias("negative_replies")))
    answered = scores.select("post_id", F.col("compound").alias("post_compound"))
    return answers.join(answered, F.col("reply_to_id") == F.col("post_id")).select(
        "post_id", "replies", "repliers", "post_compound", "reply_compound",
        F.round(F.col("reply_compound") - F.col("post_compound"), 10).alias("tone_gap"), "negative_replies")


def thread_depths(links: DataFrame) -> DataFrame:
    """(post_id, root_id, depth) of every linked post, by pointer doubling.

    Each round replaces a post's pointer by that of the post it points to, so a thread of depth d
    takes log2(d) rounds. Every depth on the way to a root occurs, so a round that brings no post to
    its root leaves only links that run into a circle; these are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    inner = links.select(F.col("post_id").alias("linked"))
    state = links.join(inner, F.col("reply_to_id") == F.col("linked"), "left").select(
        "post_id", F.col("reply_to_id").alias("up"), F.lit(1).alias("depth"), F.col("linked").isNull().alias("done")).checkpoint()
    arrived = state.where("done").count()
    while True:
        after = state.select(F.col("post_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        moved = state.where("not done").join(after, "up").select(
            "post_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"))
        state = state.where("done").unionByName(moved).checkpoint()
        before, arrived = arrived, state.where("done").count()
        if arrived == before:
            return state.where("done").select("post_id", F.col("up").alias("root_id"), "depth")


def thread_tone_by_depth(spark: SparkSession, root: str) -> DataFrame:
    """Replies and their mean compound per thread and depth below its first post."""
    placed = thread_depths(reply_links(spark, root))
    return placed.join(post_scores(spark, root), "post_id", "left").groupBy("root_id", "depth").agg(
        F.count(F.lit(1)).alias("replies"), F.avg("compound").alias("mean_compound"))


REPLY_THREAD_SENTIMENT_SQL = SCORED_CURRENT_SQL + """
SELECT p.post_id, count(*) AS replies, count(DISTINCT a.user_id) AS repliers, any_value(p.compound) AS post_compound,
       avg(a.compound) AS reply_compound, round(avg(a.compound) - any_value(p.compound), 10) AS tone_gap,
       count(*) FILTER (WHERE a.compound <= -0.05) AS negative_replies
FROM replies r JOIN scored a ON a.post_id = r.post_id JOIN scored p ON p.post_id = r.reply_to_id
WHERE r.post_id <> r.reply_to_id GROUP BY p.post_id
"""

THREAD_TONE_BY_DEPTH_SQL = SCORED_CURRENT_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, links AS (
  SELECT post_id, reply_to_id FROM replies WHERE reply_to_id IS NOT NULL
), thread AS (
  SELECT post_id, reply_to_id AS root_id, 1 AS depth FROM links WHERE reply_to_id NOT IN (SELECT post_id FROM links)
  UNION ALL
  SELECT l.post_id, t.root_id, t.depth + 1 FROM thread t JOIN links l ON l.reply_to_id = t.post_id
)
SELECT root_id, depth, count(*) AS replies, avg(compound) AS mean_compound
FROM thread LEFT JOIN scored USING (post_id) GROUP BY root_id, depth
"""
