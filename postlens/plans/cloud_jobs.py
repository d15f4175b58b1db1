"""Hashtags and terms by sentiment class: the data behind the report's bar charts and clouds.

Posts are labelled from the compound score of their cleaned text; positive (1) and
negative (-1) posts are kept.  Counts per (label, hashtag or term) aggregate partially
before their shuffle; the top-k steps rank inside each label with a window that Spark
plans with a per-task group limit, so only k rows per label and task leave each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import scoring
from postlens.functions import text as T
from postlens.operators.ranking import bounded_broadcast, top_k_per_group
from postlens.plans.common import (current, labelled, lexicon, stop_words,
                                   without_stop_words)
from postlens.plans.report_jobs import SCORED_CURRENT_SQL

TOP_HASHTAGS = 10
TOP_TERMS = 50


def polar_posts(spark: SparkSession, root: str) -> DataFrame:
    """Current posts with ``clean_text`` and threshold ``label``, neutral posts dropped."""
    cur = current(spark, root).select("post_id", "text")
    return labelled(cur, lexicon(spark, root), clean=True).where(F.col("label") != 0)


def hashtag_counts_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag occurrences (case kept, repeats counted) in positive and in negative posts."""
    tags = polar_posts(spark, root).select("label", F.explode(T.hashtags("clean_text")).alias("hashtag"))
    return tags.groupBy("label", "hashtag").agg(F.count(F.lit(1)).alias("n"))


def top_hashtags_by_sentiment(spark: SparkSession, root: str, k: int = TOP_HASHTAGS) -> DataFrame:
    """The ``k`` most frequent hashtags per label; ties go to the earliest first occurrence."""
    tags = polar_posts(spark, root).select(
        "label", "post_id", F.posexplode(T.hashtags("clean_text")).alias("pos", "hashtag"))
    counts = tags.groupBy("label", "hashtag").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("post_id", "pos")).alias("_first"))
    ranked = top_k_per_group(counts, ["label"], [F.col("n").desc(), F.col("_first").asc()], k)
    return ranked.select("label", F.col("rank").cast("int"), "hashtag", "n")


def term_counts_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Non-stop-word term occurrences (case kept) in positive and in negative posts."""
    terms = polar_posts(spark, root).select("label", F.explode(T.terms("clean_text")).alias("term"))
    kept = without_stop_words(terms, stop_words(spark, root))
    return kept.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))


def top_terms_by_sentiment(spark: SparkSession, root: str, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` most frequent terms per label, weighted by the label's most frequent term."""
    counts = term_counts_by_label(spark, root)
    ranked = top_k_per_group(counts, ["label"], [F.col("n").desc(), F.col("term").asc()], k)
    top = F.max("n").over(Window.partitionBy("label"))
    return ranked.select("label", F.col("rank").cast("int"), "term", "n",
                         (F.col("n") / top).alias("weight"))



def fold_terms(counts: DataFrame, group: str = "label") -> DataFrame:
    """Fold term counts as word clouds show them: case variants and plurals merge.

    Within each ``group``, terms equal ignoring case are one entry, shown in its most
    frequent spelling (ties: the smallest spelling); a lower-cased term ending in ``s`` but not
    ``ss`` whose singular also occurs is merged into the singular, its spellings losing the
    ``s``.  Everything is grouped aggregation on (group, term) keys, with one join against
    the distinct lower-cased terms to find the singulars.
    """
    low = counts.withColumn("_low", F.lower("term"))
    singulars = low.select(group, F.col("_low").alias("_single")).distinct()
    plural = F.col("_low").endswith("s") & ~F.col("_low").endswith("ss")
    stem = F.expr("substring(_low, 1, length(_low) - 1)")
    marked = low.withColumn("_stem", F.when(plural, stem)).join(
        singulars.withColumnRenamed("_single", "_stem").withColumn("_has", F.lit(True)),
        [group, "_stem"], "left")
    folded = marked.select(
        group, "n",
        F.when(F.col("_has"), F.col("_stem")).otherwise(F.col("_low")).alias("_key"),
        F.when(F.col("_has"), F.expr("substring(term, 1, length(term) - 1)"))
        .otherwise(F.col("term")).alias("_spelling"))
    spellings = folded.groupBy(group, "_key", "_spelling").agg(F.sum("n").alias("_n"))
    return spellings.groupBy(group, "_key").agg(
        F.sum("_n").alias("n"),
        F.min(F.struct((-F.col("_n")).alias("m"), F.col("_spelling").alias("s")))["s"].alias("term")
    ).select(group, "term", "n")


def term_cloud(spark: SparkSession, root: str, k: int = TOP_TERMS) -> DataFrame:
    """The word-cloud view per class: folded term counts, top ``k``, weighted by the largest."""
    folded = fold_terms(term_counts_by_label(spark, root))
    ranked = top_k_per_group(folded, ["label"], [F.col("n").desc(), F.col("term").asc()], k)
    top = F.max("n").over(Window.partitionBy("label"))
    return ranked.select("label", F.col("rank").cast("int"), "term", "n",
                         (F.col("n") / top).alias("weight"))

def bigram_collocations(spark: SparkSession, root: str, min_llr: float = 30.0) -> DataFrame:
    """Adjacent term pairs within posts whose log-likelihood ratio exceeds ``min_llr``.

    Terms are lower-cased with stop words removed; neighbours are found with ``lead`` over
    each post's terms, a window on post_id that reuses the de-duplication's partitioning.
    Row and column totals are aggregates joined back on the first and second word; the
    pair total is a scalar subquery.
    """
    cur = current(spark, root).select("post_id", T.clean_text("text").alias("clean_text"))
    terms = cur.select("post_id", F.posexplode(T.terms("clean_text")).alias("pos", "t")) \
        .withColumn("term", F.lower("t"))
    kept = without_stop_words(terms, stop_words(spark, root))
    nxt = F.lead("term").over(Window.partitionBy("post_id").orderBy("pos"))
    pairs = kept.select(F.col("term").alias("first"), nxt.alias("second")) \
        .where(F.col("second").isNotNull())
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.groupBy("first").agg(F.sum("n").alias("_r"))
    cols = counts.groupBy("second").agg(F.sum("n").alias("_c"))
    total = F.col("_total")
    k11 = F.col("n").cast("double")
    r, c = F.col("_r").cast("double"), F.col("_c").cast("double")
    cells = [(k11, r * c), (r - k11, r * (total - c)), (c - k11, (total - r) * c),
             (total - r - c + k11, (total - r) * (total - c))]

    def term(k, rc):
        return F.when(k > 0, k * F.log(k * total / rc)).otherwise(F.lit(0.0))

    llr = F.lit(2.0) * (term(*cells[0]) + term(*cells[1]) + term(*cells[2]) + term(*cells[3]))
    return (counts.join(rows, "first").join(cols, "second")
            .withColumn("_total", counts.select(F.sum("n")).scalar().cast("double"))
            .select("first", "second", "n", llr.alias("llr"))
            .where(F.col("llr") > min_llr))


def scorer_lexicon_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per single-word lexicon term seen in current posts: occurrences, posts, contribution.

    Tokens are joined to the folded lexicon, a fixed word list broadcast after a size check.
    Per-post counts group by (post_id, term), which the de-duplication's partitioning
    already satisfies; the result has at most one row per lexicon term, so its ranking
    window is bounded by the lexicon's size.
    """
    lex = bounded_broadcast(lexicon(spark, root).to_frame(spark))
    toks = current(spark, root).select(
        "post_id", F.explode(scoring.score_tokens("text")).alias("t")
    ).select("post_id", F.lower("t").alias("term"))
    matched = toks.join(lex, "term")
    per_post = matched.groupBy("post_id", "term", "valence").agg(F.count(F.lit(1)).alias("k"))
    per_term = per_post.groupBy("term", "valence").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("posts"))
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    return per_term.select("term", "valence", "n", "posts",
                           (F.col("valence") * F.col("n")).alias("contribution"),
                           F.row_number().over(w).cast("int").alias("rank"))


# Reference SQL (DuckDB) for lexicon coverage, built on the scoring tokens of current posts.
SCORER_LEXICON_COVERAGE_SQL = SCORED_CURRENT_SQL + """
, m AS (SELECT toks.post_id, lex.term, lex.v FROM toks JOIN lex ON lower(toks.tok) = lex.term),
c AS (SELECT term, v AS valence, count(*) AS n, count(DISTINCT post_id) AS posts FROM m GROUP BY 1, 2)
SELECT term, valence, n, posts, valence * n AS contribution,
       CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank
FROM c
"""

# Current posts labelled from their cleaned text (``clab``), for the reference SQL below.
CLEAN_TEXT_SQL = (r"regexp_replace(regexp_replace(regexp_replace(text, 'RT @[\p{L}\p{N}_]*:', '', 'g'),"
                  r" '@[\p{L}\p{N}_]*', '', 'g'), 'https?://[A-Za-z0-9./]*', '', 'g')")
CLEAN_SCORED_CURRENT_SQL = r"""
WITH cur AS (
  SELECT post_id, """ + CLEAN_TEXT_SQL + r""" AS clean_text FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC) = 1
), lex AS (
  SELECT lower(term) AS term, avg(valence) AS v FROM lexicon
  WHERE NOT regexp_matches(term, '\s') GROUP BY 1
), pieces AS (
  SELECT post_id, unnest(string_split_regex(clean_text, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS t
  FROM cur WHERE clean_text IS NOT NULL
), toks AS (
  SELECT post_id, CASE WHEN length(s) <= 2 THEN t ELSE s END AS tok
  FROM (SELECT post_id, t, regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS s
        FROM pieces WHERE t <> '')
), sums AS (
  SELECT post_id, sum(coalesce(lex.v, 0.0)) AS s FROM toks LEFT JOIN lex ON lower(toks.tok) = lex.term
  GROUP BY post_id
), clab AS (
  SELECT cur.*, CASE WHEN c >= 0.05 THEN 1 WHEN c <= -0.05 THEN -1 ELSE 0 END AS label
  FROM cur LEFT JOIN (
    SELECT post_id, round(s / sqrt(s * s + 15), 4) AS c FROM sums) USING (post_id)
)"""

HASHTAG_COUNTS_BY_LABEL_SQL = CLEAN_SCORED_CURRENT_SQL + r"""
SELECT CAST(label AS INTEGER) AS label, hashtag, count(*) AS n
FROM (SELECT label, unnest(regexp_extract_all(clean_text, '#([\p{L}\p{N}_]+)', 1)) AS hashtag
      FROM clab WHERE label <> 0)
GROUP BY 1, 2
"""

TOP_HASHTAGS_BY_SENTIMENT_SQL = CLEAN_SCORED_CURRENT_SQL + r"""
, occ AS (
  SELECT label, post_id, hashtag, pos FROM (
    SELECT label, post_id, unnest(regexp_extract_all(clean_text, '#([\p{L}\p{N}_]+)', 1)) AS hashtag,
           unnest(range(len(regexp_extract_all(clean_text, '#([\p{L}\p{N}_]+)', 1)))) AS pos
    FROM clab WHERE label <> 0)
), c AS (
  SELECT label, hashtag, count(*) AS n, min(post_id) AS fp FROM occ GROUP BY 1, 2
), f AS (
  SELECT c.label, c.hashtag, c.n, c.fp, min(o.pos) AS fpos
  FROM c JOIN occ o ON o.label = c.label AND o.hashtag = c.hashtag AND o.post_id = c.fp
  GROUP BY 1, 2, 3, 4
)
SELECT CAST(label AS INTEGER) AS label, rank, hashtag, n FROM (
  SELECT label, hashtag, n,
         CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, fp, fpos) AS INTEGER) AS rank
  FROM f)
WHERE rank <= 10
"""


def archive_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """The batch report over the CSV archive: distribution, top terms and top hashtags.

    Archive rows (see ``archive_scan``) are cleaned and labelled once; the labelled rows are
    checkpointed to the shared folder, so the three sections read them without re-parsing
    the archive and survive the loss of an executor.  Archive rows carry no post id, so
    "first occurrence" is file order: (file_id, row_no, position in the text).

    One long-format result, ``section`` being ``distribution`` (label, n, share),
    ``top_terms`` (label, rank, term, n, weight) or ``top_hashtags`` (label, rank, hashtag, n).
    """
    from postlens.plans.archive_jobs import archive_scan
    from postlens.plans.sentiment_jobs import THRESHOLD_LABELS, label_counts
    from postlens.sources.tables import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    rows = archive_scan(spark, root).select(F.struct("file_id", "row_no").alias("row"), "text")
    labelled = labelled_frame(rows, lexicon(spark, root)).checkpoint()
    dist = label_counts(labelled.select("label"), "label", THRESHOLD_LABELS)
    polar = labelled.where(F.col("label") != 0)
    terms = without_stop_words(polar.select("label", F.explode(T.terms("clean_text")).alias("term")),
                               stop_words(spark, root))
    term_counts = terms.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))
    top_terms = top_k_per_group(term_counts, ["label"], [F.col("n").desc(), F.col("term").asc()],
                                TOP_TERMS)
    top_terms = top_terms.withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy("label")))
    tags = polar.select("label", "row", F.posexplode(T.hashtags("clean_text")).alias("pos", "hashtag"))
    tag_counts = tags.groupBy("label", "hashtag").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "pos")).alias("_first"))
    top_tags = top_k_per_group(tag_counts, ["label"], [F.col("n").desc(), F.col("_first").asc()],
                               TOP_HASHTAGS)
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    return (dist.select(F.lit("distribution").alias("section"), F.col("label").cast("int").alias("label"),
                        null_int.alias("rank"), null_str.alias("item"), "n",
                        F.col("share").alias("value"))
            .unionByName(top_terms.select(F.lit("top_terms").alias("section"), "label",
                                          F.col("rank").cast("int").alias("rank"),
                                          F.col("term").alias("item"), "n", F.col("weight").alias("value")))
            .unionByName(top_tags.select(F.lit("top_hashtags").alias("section"), "label",
                                         F.col("rank").cast("int").alias("rank"),
                                         F.col("hashtag").alias("item"), "n",
                                         F.lit(None).cast("double").alias("value"))))


def labelled_frame(rows: DataFrame, lex: scoring.Lexicon) -> DataFrame:
    """Rows with ``text`` plus ``clean_text`` and the threshold ``label`` of the cleaned text."""
    return labelled(rows, lex, clean=True).drop("compound")
