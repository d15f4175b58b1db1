"""Approximate summaries: distinct authors per hashtag, heavy-hitter tags, compound quantiles.

Each uses a mergeable aggregate, so every task summarises its own rows and only the
summaries are shuffled: HyperLogLog++ for distinct counts, the Greenwald-Khanna style
``percentile_approx`` for quantiles, and for heavy hitters an exact count with partial
aggregation (per-task hash maps that spill to disk) cut to the tags above the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.plans.common import current, posts
from postlens.plans.report_jobs import scored_current

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_users_per_hashtag(spark: SparkSession, root: str, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct authors per lower-cased hashtag, within about 1 % (standard error).

    The sketches hold few values as a plain list, so the many rare tags stay small; ``log_buckets`` is
    the binary logarithm of a full sketch's buckets.
    """
    cur = current(spark, root).where(F.col("user_id").isNotNull())
    tags = cur.select("user_id", F.explode(T.tag_set("text")).alias("tag"))
    return tags.groupBy("tag").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).alias("users_est"))


def approx_top_hashtags(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Lower-cased hashtags holding more than ``support`` of all tag occurrences, ranked.

    Counts are exact (so they meet any error bound), built with partial aggregation; at most
    1/``support`` tags can pass the threshold, so the final ranking window sees a bounded
    number of rows.  The total is a scalar subquery over the same counts.
    """
    occ = posts(spark, root).select(F.explode(T.hashtags("text")).alias("h"))
    counts = occ.groupBy(F.lower("h").alias("tag")).agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.select(F.sum("n_est")).scalar()
    heavy = counts.where(F.col("n_est") > total * F.lit(support))
    w = Window.orderBy(F.col("n_est").desc(), F.col("tag").asc())
    return heavy.withColumn("rank", F.row_number().over(w).cast("int"))


def approx_compound_quantiles(spark: SparkSession, root: str,
                              quantiles: tuple[float, ...] = QUANTILES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate compound quantiles per threshold label and over all posts with text.

    ``rollup`` computes the per-label and overall summaries in one pass over the scored
    posts; each summary is a bounded sketch of relative rank error 1/``accuracy``.
    """
    s = scored_current(spark, root, F.col("text").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = s.rollup("label").agg(F.percentile_approx("compound", qs, accuracy).alias("_v"))
    return summary.select(
        F.coalesce(F.col("label").cast("string"), F.lit("all")).alias("group"),
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z")
    ).select("group", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))


# Reference SQL (DuckDB): exact tag counts meet the heavy-hitter bounds exactly.
APPROX_TOP_HASHTAGS_SQL = r"""
WITH o AS (SELECT lower(unnest(regexp_extract_all(text, '#([\p{L}\p{N}_]+)', 1))) AS tag FROM posts),
c AS (SELECT tag, count(*) AS n_est FROM o GROUP BY tag)
SELECT tag, n_est, CAST(row_number() OVER (ORDER BY n_est DESC, tag) AS INTEGER) AS rank
FROM c WHERE n_est > (SELECT sum(n_est) FROM c) * 0.001
"""
