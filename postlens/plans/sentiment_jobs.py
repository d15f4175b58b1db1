"""Sentiment jobs: lexicon polarity, the three label rules and their distributions.

Scoring is a row-local expression (see :mod:`postlens.functions.scoring`), so it runs
inside whole-stage code generation with no shuffle; only the de-duplication to current
posts and the final counts shuffle, and the counts aggregate partially first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import scoring
from postlens.functions.adapters import Scorer, punctuation_scorer, scorer_udf
from postlens.functions.heuristics import Modifiers, full_score
from postlens.functions.text import clean_text as clean_expr
from postlens.operators.dedup import current_posts as collapse_versions
from postlens.plans.cloud_jobs import CLEAN_SCORED_CURRENT_SQL
from postlens.plans.common import current, lexicon, posts
from postlens.sources.tables import read_table

THRESHOLD_LABELS = (-1, 0, 1)


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """Latest-received row per post_id, with how many arrival times and rows it had."""
    return collapse_versions(posts(spark, root))


def lexicon_polarity(spark: SparkSession, root: str) -> DataFrame:
    """neg, neu, pos shares and compound of each post row's raw text."""
    scored = scoring.score(posts(spark, root).select("post_id", "received_at", "text"),
                           lexicon(spark, root), "text")
    return scored.select("post_id", "received_at", "neg", "neu", "pos", "compound")


def sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Compound of the cleaned text and the threshold, rounded and sign labels."""
    cleaned = posts(spark, root).select("post_id", "received_at",
                                        clean_expr("text").alias("clean_text"))
    scored = scoring.compound_only(cleaned, lexicon(spark, root), "clean_text")
    return scored.select(
        "post_id", "received_at", "compound",
        scoring.threshold_label("compound").alias("threshold"),
        scoring.rounded_label("compound").alias("rounded"),
        scoring.sign_label("compound").alias("sign"),
    )


def label_counts(labelled: DataFrame, label: str, labels: tuple) -> DataFrame:
    """Count rows per label, with a zero row for every expected label that is absent.

    The counts aggregate partially before the shuffle; the list of labels is a literal
    of a few rows joined on the tiny aggregate.
    """
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    spark = labelled.sparkSession
    all_labels = spark.createDataFrame([(v,) for v in labels], [label])
    full = all_labels.join(F.broadcast(counts), label, "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    total = F.sum("n").over(_everything())
    return full.withColumn("share", F.when(total > 0, F.col("n") / total).otherwise(0.0))


def _everything():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current posts per threshold label (-1, 0, 1) and the share of each."""
    cleaned = current(spark, root).select(clean_expr("text").alias("clean_text"))
    scored = scoring.compound_only(cleaned, lexicon(spark, root), "clean_text")
    labelled = scored.select(scoring.threshold_label("compound").alias("label"))
    out = label_counts(labelled, "label", THRESHOLD_LABELS)
    return out.select(F.col("label").cast("int"), "n", "share")



def full_polarity(spark: SparkSession, root: str) -> DataFrame:
    """neg, neu, pos and compound of each post row with the scorer's five heuristics.

    Capitals, boosters and dampeners, negation, contrast and punctuation emphasis shape the
    lexicon valences (see :mod:`postlens.functions.heuristics`); the modifier words come from
    the ``modifiers`` table.
    """
    mods = Modifiers.from_table(read_table(spark, root, "modifiers"))
    scored = full_score(posts(spark, root).select("post_id", "received_at", "text"),
                        lexicon(spark, root), mods, "text")
    return scored.select("post_id", "received_at", "neg", "neu", "pos", "compound")

def document_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon scores and token counts of every document, whatever its length.

    Documents of up to tens of thousands of words are scored by the same row-local
    expression as posts; each document is one row, so a long one costs one task a longer
    array, never a shuffle.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = scoring.score(docs, lexicon(spark, root), "text", with_tokens=True)
    return scored.select("doc_id", "tokens", "neg", "neu", "pos", "compound")


def conversation_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per conversation and role: scored turns, mean compound, turn range, last turn's score.

    One grouped aggregation on (conv_id, role) with partial combination; the last turn's
    compound is the minimum of (no turn, -turn, compound), so the largest turn wins, ties take the
    smallest compound, and rows without a turn count only if there are no others.
    """
    conv = read_table(spark, root, "conversations").where(F.col("text").isNotNull())
    scored = scoring.compound_only(conv, lexicon(spark, root), "text")
    return scored.groupBy("conv_id", "role").agg(
        F.count(F.lit(1)).alias("turns"), F.avg("compound").alias("mean_compound"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.min(F.struct(F.col("turn").isNull().alias("none"), (-F.col("turn")).alias("t"), F.col("compound").alias("c")))["c"]
        .alias("last_compound"))


CONVERSATION_SENTIMENT_SQL = r"""
WITH lex AS (SELECT lower(term) AS term, avg(valence) AS v FROM lexicon WHERE NOT regexp_matches(term, '\s') GROUP BY 1),
turns AS (SELECT row_number() OVER () AS id, * FROM conversations WHERE text IS NOT NULL), pieces AS (
  SELECT id, unnest(string_split_regex(text, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS t FROM turns
), toks AS (
  SELECT id, CASE WHEN length(s) <= 2 THEN t ELSE s END AS tok
  FROM (SELECT id, t, regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS s FROM pieces WHERE t <> '')
), sums AS (SELECT id, sum(coalesce(v, 0)) AS s FROM toks LEFT JOIN lex ON lower(tok) = term GROUP BY id),
scored AS (SELECT turns.*, round(coalesce(s, 0) / sqrt(coalesce(s, 0) ** 2 + 15), 4) AS compound FROM turns LEFT JOIN sums USING (id))
SELECT conv_id, role, count(*) AS turns, avg(compound) AS mean_compound, min(turn) AS first_turn, max(turn) AS last_turn,
       first(compound ORDER BY turn DESC NULLS LAST, compound) AS last_compound
FROM scored GROUP BY conv_id, role
"""


def custom_scorer(spark: SparkSession, root: str, fn: Scorer = punctuation_scorer) -> DataFrame:
    """Score post rows with a user-supplied scorer through the typed adapter, then label them."""
    scored = posts(spark, root).select("post_id", "received_at",
                                       scorer_udf(fn)("text").alias("_s"))
    return scored.select("post_id", "received_at", "_s.neg", "_s.neu", "_s.pos", "_s.compound",
                         scoring.threshold_label("_s.compound").alias("label"))


# Reference SQL (DuckDB) for current posts, used by the tests as an independent check.
CURRENT_POSTS_SQL = """
SELECT post_id, user_id, created_at, received_at, lang, lon, lat, text,
       count(DISTINCT received_at) OVER (PARTITION BY post_id) AS versions,
       count(*) OVER (PARTITION BY post_id) AS copies
FROM posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC) = 1
"""

# Reference SQL (DuckDB) for the distribution, on current posts labelled from cleaned text.
SENTIMENT_DISTRIBUTION_SQL = CLEAN_SCORED_CURRENT_SQL + """
, labels AS (SELECT unnest([-1, 0, 1]) AS label),
c AS (SELECT label, count(*) AS n FROM clab GROUP BY label)
SELECT CAST(labels.label AS INTEGER) AS label, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (SELECT count(*) FROM clab) AS share
FROM labels LEFT JOIN c USING (label)
"""
