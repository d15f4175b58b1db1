"""Beyond the given lexicon: one grown from the posts themselves, and a model that learns to do without."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import scoring
from postlens.operators.learned_labels import fit_labels, label_table, learned_labels
from postlens.plans.common import current, labelled, lexicon
from postlens.plans.report_jobs import SCORED_CURRENT_SQL
from postlens.sources.tables import read_table, work_dir


def grow_lexicon(posts: DataFrame, lexicon: DataFrame, factor: float = 4.0, least_posts: int = 2) -> DataFrame:
    """``lexicon`` (term, valence) and every other word that at least ``least_posts`` posts hold.

    A new word's valence is ``factor`` times the mean compound of the posts that hold it. Sums are
    decimal, so that they do not depend on the order of rows.
    """
    known = scoring.folded_terms(lexicon)
    first = scoring.score_by_join(posts, lexicon, "post_id").select("post_id", F.col("compound").cast("decimal(5,4)").alias("compound"))
    words = scoring.term_rows(posts, "post_id", once=True).join(first, "post_id").groupBy("term").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("compound").cast("double").alias("total"))
    new = words.where(F.col("posts") >= least_posts).join(known, "term", "left_anti")
    return known.unionByName(new.select("term", F.round(factor * F.col("total") / F.col("posts"), 6).alias("valence")))


def corpus_lexicon_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Current posts scored with the lexicon grown by all their words, which is written as a table."""
    posts = current(spark, root).where(F.col("text").isNotNull()).select("post_id", "text")
    path = work_dir(spark, "grown_lexicon")
    grow_lexicon(posts, read_table(spark, root, "lexicon")).write.parquet(path)
    scored = scoring.score_by_join(posts, spark.read.parquet(path), "post_id", share_digits=8, compound_digits=8)
    return scored.select("post_id", "neg", "neu", "pos", "compound")


def train_sentiment(posts: DataFrame, folder: str) -> DataFrame:
    """Learn the labels of ``posts`` (post_id, text, true_label), and write model, labels and their accuracy to ``folder``.

    Posts whose id is divisible by 5 are held out from training; the report is about them. Returns the labels.
    """
    posts = posts.withColumn("held_out", F.col("post_id") % 5 == 0)
    model = fit_labels(posts.where(~F.col("held_out")), label="true_label")
    if model:
        model.write().save(f"{folder}/model")
        found = learned_labels(posts, model)
    else:
        found = posts.withColumn("label", F.lit(0))
    found.select("post_id", "held_out", "true_label", "label").write.parquet(f"{folder}/labels")
    found = posts.sparkSession.read.parquet(f"{folder}/labels")
    label_table(found.where("held_out"), "true_label", "label").write.parquet(f"{folder}/report")
    return found


def learned_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Current posts labelled from their text alone, by a model of what the lexicon says about four fifths of them."""
    posts = labelled(current(spark, root).where(F.col("text").isNotNull()), lexicon(spark, root), clean=False)
    posts = posts.select("post_id", "text", F.col("label").alias("true_label"))
    return train_sentiment(posts, work_dir(spark, "learned_sentiment")).select("post_id", "held_out", "label")


CORPUS_LEXICON_POLARITY_SQL = SCORED_CURRENT_SQL + """
, seen AS (
  SELECT DISTINCT post_id, lower(tok) AS term FROM toks
), grown AS (
  SELECT term, coalesce(any_value(lex.v), CASE WHEN count(*) >= 2
    THEN round(4 * CAST(sum(CAST(compound AS DECIMAL(9, 4))) AS DOUBLE) / count(*), 6) END, 0) AS v
  FROM seen JOIN scored USING (post_id) LEFT JOIN lex USING (term) GROUP BY term
), parts AS (
  SELECT post_id, sum(v) AS s, sum(CASE WHEN v > 0 THEN v + 1 ELSE 0 END) AS p,
         sum(CASE WHEN v < 0 THEN 1 - v ELSE 0 END) AS n, count(*) FILTER (WHERE v = 0) AS z
  FROM toks JOIN grown ON lower(tok) = term GROUP BY post_id
)
SELECT post_id, coalesce(round(n / (p + n + z), 8), 0) AS neg, coalesce(round(z / (p + n + z), 8), 0) AS neu,
       coalesce(round(p / (p + n + z), 8), 0) AS pos, coalesce(round(s / sqrt(s * s + 15), 8), 0) AS compound
FROM cur LEFT JOIN parts USING (post_id) WHERE text IS NOT NULL
"""
