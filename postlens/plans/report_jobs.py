"""Report jobs over current posts: trends by hour and day, hashtags, places, authors, delivery.

Every job starts from the latest-received row per ``post_id`` (one shuffle on ``post_id``),
scores text with the row-local lexicon expression, and ends in aggregations that combine
partially before their shuffle, so a hot hashtag, author or day is pre-summed in every
task and never reaches one task whole.  Later steps that group by ``post_id`` reuse the
de-duplication's partitioning and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import scoring
from postlens.functions import text as T
from postlens.functions.timeutil import utc_day, utc_hour
from postlens.operators.dedup import first_version
from postlens.operators.ranking import lower_median
from postlens.plans.common import current, lexicon, posts

TRACKED_KEYWORDS = ("Kelsar", "Tovrin", "Metroline", "Dunmere")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def scored_current(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Current posts (optionally filtered) with ``compound`` of the raw text and ``label``."""
    cur = current(spark, root)
    if where is not None:
        cur = cur.where(where)
    scored = scoring.compound_only(cur, lexicon(spark, root), "text")
    return scored.withColumn("label", scoring.threshold_label("compound"))


def _label_counts() -> list[Column]:
    return [_count_if(F.col("label") == 1).alias("positive"),
            _count_if(F.col("label") == 0).alias("neutral"),
            _count_if(F.col("label") == -1).alias("negative")]


def hourly_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Posts per UTC hour of posting, split by threshold label, with the mean compound."""
    s = scored_current(spark, root, F.col("created_at").isNotNull() & F.col("text").isNotNull())
    return s.groupBy(utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), *_label_counts(),
        F.avg("compound").alias("mean_compound"))


def hashtag_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and lower-cased hashtag: posts, distinct authors and mean compound."""
    s = scored_current(spark, root, F.col("created_at").isNotNull() & F.col("text").isNotNull())
    tags = s.select(utc_day("created_at").alias("day"), "user_id", "compound",
                    F.explode(T.tag_set("text")).alias("tag"))
    return tags.groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("users"),
        F.avg("compound").alias("mean_compound"))


def hashtag_sentiment_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per lower-cased hashtag and UTC day: mean compound, and its change since the tag's last day with posts.

    The window runs over daily means, at most one row per tag and day.
    """
    s = scored_current(spark, root, F.col("created_at").isNotNull() & F.col("text").isNotNull())
    daily = s.select(F.explode(T.tag_set("text")).alias("tag"), utc_day("created_at").alias("day"), "compound").groupBy("tag", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("compound").alias("mean_compound"))
    w = Window.partitionBy("tag").orderBy("day")
    return daily.withColumns({"previous_day": F.lag("day").over(w), "previous_compound": F.lag("mean_compound").over(w)}).withColumn(
        "shift", F.round(F.col("mean_compound") - F.col("previous_compound"), 10))


def daily_tag_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per (UTC day, lower-cased hashtag) over current posts with a posting time.

    Each post also adds one row with a null tag, so the result holds every posting day,
    including days whose posts carry no hashtag.
    """
    cur = current(spark, root).where(F.col("created_at").isNotNull())
    tags = F.concat(T.tag_set("text"), F.array(F.lit(None).cast("string")))
    return (cur.select(utc_day("created_at").alias("day"), F.explode(tags).alias("tag"))
            .groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts")))


def trending_hashtags(spark: SparkSession, root: str, min_posts: int = 20,
                      factor: float = 3.0, days: int = 7) -> DataFrame:
    """Days on which a hashtag's posts jump above ``factor`` times its trailing mean plus one.

    The trailing mean covers the ``days`` preceding days (absent days count 0) and exists only
    once ``days`` full days of data precede.  The window runs per tag over its daily counts,
    which hold at most one row per day, so even the busiest tag is a handful of rows.  The
    first posting day is a scalar subquery over the same daily counts, so both branches
    share one shuffle.
    """
    all_counts = daily_tag_posts(spark, root).withColumn("_d", F.unix_date("day"))
    first_day = all_counts.select(F.min("_d")).scalar()
    counts = all_counts.where(F.col("tag").isNotNull())
    w = Window.partitionBy("tag").orderBy("_d").rangeBetween(-days, -1)
    baseline = F.coalesce(F.sum("posts").over(w), F.lit(0)) / F.lit(float(days))
    return (counts.withColumn("baseline", baseline)
            .where(F.col("_d") - days >= first_day)
            .where((F.col("posts") >= min_posts) & (F.col("posts") >= F.lit(factor) * F.col("baseline") + 1))
            .select("day", "tag", "posts", "baseline",
                    (F.col("posts") / (F.col("baseline") + 1)).alias("ratio")))


def geo_cell_sentiment(spark: SparkSession, root: str, cell: float = 0.1) -> DataFrame:
    """Located posts on a grid of ``cell`` degrees, keyed by each cell's south-west corner."""
    valid = (F.col("text").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
             & ~((F.col("lon") == 0) & (F.col("lat") == 0))
             & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    s = scored_current(spark, root, valid)
    per = 1 / cell
    return s.groupBy((F.floor(F.col("lon") * per) / per).alias("cell_lon"),
                     (F.floor(F.col("lat") * per) / per).alias("cell_lat")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("compound").alias("mean_compound"),
        _count_if(F.col("label") == 1).alias("positive"),
        _count_if(F.col("label") == -1).alias("negative"))


def user_sentiment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per author: posts, retweets, mean compound, label mix and first and last posting time.

    A grouped aggregation with partial combination, so the automated account that writes a
    tenth of all posts is summed inside every task before one small row per task is shuffled.
    """
    s = scored_current(spark, root, F.col("user_id").isNotNull())
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        _count_if(T.is_retweet("text")).alias("retweets"),
        F.avg("compound").alias("mean_compound"),
        _count_if(F.col("label") == 1).alias("positive"),
        _count_if(F.col("label") == -1).alias("negative"),
        F.min("created_at").alias("first_post"), F.max("created_at").alias("last_post"))


def retweet_share_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Posts, retweets and the retweet share per UTC hour of posting."""
    cur = current(spark, root).where(F.col("created_at").isNotNull())
    return (cur.groupBy(utc_hour("created_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts"), _count_if(T.is_retweet("text")).alias("retweets"))
            .withColumn("share", F.col("retweets") / F.col("posts")))


def hashtag_cooccurrence(spark: SparkSession, root: str, min_posts: int = 2) -> DataFrame:
    """Unordered pairs of distinct lower-cased hashtags sharing at least ``min_posts`` posts.

    A pair can reach ``min_posts`` only if both tags do, so tags of fewer posts are dropped
    first (a semi-join against the per-tag counts).  Pairs are then formed by a self-join of
    (post_id, tag) on post_id, which the de-duplication already partitioned: a post's pairs
    are built inside the task holding the post, and only pair counts are shuffled.
    """
    tags = current(spark, root).select("post_id", F.explode(T.tag_set("text")).alias("tag"))
    tag_posts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_posts"))
    frequent = tag_posts.where(F.col("tag_posts") >= min_posts)
    kept = tags.join(frequent.select("tag"), "tag", "left_semi")
    a = kept.select("post_id", F.col("tag").alias("tag_a"))
    b = kept.select("post_id", F.col("tag").alias("tag_b"))
    pairs = (a.join(b, "post_id").where(F.col("tag_a") < F.col("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
             .where(F.col("posts") >= min_posts))
    na = frequent.select(F.col("tag").alias("tag_a"), F.col("tag_posts").alias("_na"))
    nb = frequent.select(F.col("tag").alias("tag_b"), F.col("tag_posts").alias("_nb"))
    return (pairs.join(na, "tag_a").join(nb, "tag_b")
            .select("tag_a", "tag_b", "posts",
                    (F.col("posts") / (F.col("_na") + F.col("_nb") - F.col("posts"))).alias("jaccard")))


def keyword_sentiment_daily(spark: SparkSession, root: str,
                            keywords: tuple[str, ...] = TRACKED_KEYWORDS) -> DataFrame:
    """Per UTC day and tracked keyword (as given): posts mentioning it and their mean compound."""
    s = scored_current(spark, root, F.col("created_at").isNotNull() & F.col("text").isNotNull())
    lowered = F.transform(T.words("text"), lambda w: F.lower(w))
    wanted = F.array(*[F.lit(k) for k in keywords])
    hits = F.filter(wanted, lambda k: F.array_contains(lowered, F.lower(k)))
    return (s.select(utc_day("created_at").alias("day"), "compound",
                     F.explode(hits).alias("keyword"))
            .groupBy("day", "keyword").agg(F.count(F.lit(1)).alias("posts"),
                                           F.avg("compound").alias("mean_compound")))


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC posting day: how far first deliveries lag behind posting, with the lower median."""
    first = first_version(posts(spark, root).where(F.col("created_at").isNotNull()))
    lag = first.select(
        utc_day("created_at").alias("day"),
        ((F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1e6)).alias("lag"))
    stats = lag.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        _count_if(F.col("lag") < 0).alias("negative"),
        _count_if(F.col("lag") > 60).alias("over_1m"),
        _count_if(F.col("lag") > 3600).alias("over_1h"),
        _count_if(F.col("lag") > 86400).alias("over_1d"),
        F.max("lag").alias("max_lag"))
    median = lower_median(lag, "day", "lag", "median_lag")
    return stats.join(median, "day", "left")


def delivery_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival day: rows, distinct posts, replays (exact copies) and edits.

    One shuffle on ``post_id`` serves every window below: identical rows share a post_id,
    and so do the rows of one post on one day, so the hash partitioning satisfies them all.
    An edit is a row with an earlier arrival of the same post holding a different text.
    """
    p = posts(spark, root).withColumn("day", utc_day("received_at")) \
        .withColumn("_t", F.unix_micros("received_at"))
    cols = [c for c in posts(spark, root).columns]
    earlier = Window.partitionBy("post_id").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    n_before = F.count(F.lit(1)).over(earlier)
    nulls_before = F.count(F.when(F.col("text").isNull(), 1)).over(earlier)
    lo, hi = F.min("text").over(earlier), F.max("text").over(earlier)
    same_as_before = F.when(F.col("text").isNull(), nulls_before == n_before).otherwise(
        (nulls_before == 0) & (lo == F.col("text")) & (hi == F.col("text")))
    flagged = (p.withColumn("_edit", (n_before > 0) & ~same_as_before)
               .withColumn("_copy", F.row_number().over(
                   Window.partitionBy(*cols).orderBy(F.lit(0))))
               .withColumn("_first_today", F.row_number().over(
                   Window.partitionBy("post_id", "day").orderBy(F.lit(0)))))
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("_first_today") == 1).alias("distinct_posts"),
        _count_if(F.col("_copy") > 1).alias("replays"),
        _count_if(F.col("_edit")).alias("edits"))


def sentiment_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Posts, mean compound and label mix per language, region suffixes and case folded."""
    s = scored_current(spark, root, F.col("text").isNotNull())
    lang_norm = F.coalesce(F.split(F.lower("lang"), "-", 2)[0], F.lit("und"))
    return s.groupBy(lang_norm.alias("lang_norm")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("compound").alias("mean_compound"),
        *_label_counts())


def sample_posts_per_day(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of current posts: each kept with probability ``fraction``.

    The decision hashes the post_id alone (64-bit xxhash, top 53 bits as a uniform number
    in [0, 1)), so it does not depend on partitioning, reruns or the Spark version's RNG.
    """
    cur = current(spark, root).where(F.col("created_at").isNotNull())
    u = F.shiftrightunsigned(F.xxhash64("post_id"), 11).cast("double") / F.lit(float(1 << 53))
    return cur.where(u < fraction).select(utc_day("created_at").alias("day"), "post_id", "user_id",
                                          "created_at", "received_at", "text")



def handle_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per lower-cased handle mentioned in current posts: posts, mean compound, label mix.

    A post counts once per distinct handle it mentions (retweet markers included, since their
    handle is a mention too).  The aggregation combines partially before its shuffle, so a
    handle mentioned in a third of all posts is pre-summed in every task.
    """
    s = scored_current(spark, root, F.col("text").isNotNull())
    handles = F.array_distinct(F.transform(T.mentions("text"), F.lower))
    return (s.select(F.explode(handles).alias("handle"), "compound", "label")
            .groupBy("handle").agg(F.count(F.lit(1)).alias("posts"),
                                   F.avg("compound").alias("mean_compound"),
                                   _count_if(F.col("label") == 1).alias("positive"),
                                   _count_if(F.col("label") == -1).alias("negative")))

# Reference SQL (DuckDB) for the report jobs, used by the tests as an independent check.
# SCORED_CURRENT_SQL defines ``cur`` (current posts), ``lex`` (the folded lexicon), ``toks``
# (scoring tokens per post) and ``lab`` (current posts with compound and threshold label).
SCORED_CURRENT_SQL = r"""
WITH cur AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC) = 1
), lex AS (
  SELECT lower(term) AS term, avg(valence) AS v FROM lexicon
  WHERE NOT regexp_matches(term, '\s') GROUP BY 1
), pieces AS (
  SELECT post_id, unnest(string_split_regex(text, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS t
  FROM cur WHERE text IS NOT NULL
), toks AS (
  SELECT post_id, CASE WHEN length(s) <= 2 THEN t ELSE s END AS tok
  FROM (SELECT post_id, t, regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS s
        FROM pieces WHERE t <> '')
), sums AS (
  SELECT post_id, sum(coalesce(lex.v, 0.0)) AS s FROM toks LEFT JOIN lex ON lower(toks.tok) = lex.term
  GROUP BY post_id
), scored AS (
  SELECT cur.*, CASE WHEN cur.text IS NULL THEN NULL
    ELSE round(coalesce(sums.s, 0.0) / sqrt(coalesce(sums.s, 0.0) * coalesce(sums.s, 0.0) + 15), 4)
    END AS compound
  FROM cur LEFT JOIN sums USING (post_id)
), lab AS (
  SELECT *, CASE WHEN compound >= 0.05 THEN 1 WHEN compound <= -0.05 THEN -1 ELSE 0 END AS label
  FROM scored
)"""

TAG_SET_SQL = r"list_distinct(list_transform(regexp_extract_all(text, '#([\p{L}\p{N}_]+)', 1), lambda x: lower(x)))"
RETWEET_SQL = r"coalesce(regexp_matches(text, 'RT @[\p{L}\p{N}_]+:'), false)"

HOURLY_SENTIMENT_TREND_SQL = SCORED_CURRENT_SQL + """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS posts,
       count(*) FILTER (WHERE label = 1) AS positive, count(*) FILTER (WHERE label = 0) AS neutral,
       count(*) FILTER (WHERE label = -1) AS negative, avg(compound) AS mean_compound
FROM lab WHERE created_at IS NOT NULL AND text IS NOT NULL GROUP BY 1
"""

HASHTAG_SENTIMENT_DAILY_SQL = SCORED_CURRENT_SQL + f"""
SELECT CAST(created_at AS DATE) AS day, tag, count(*) AS posts, count(DISTINCT user_id) AS users,
       avg(compound) AS mean_compound
FROM (SELECT *, unnest({TAG_SET_SQL}) AS tag FROM lab
      WHERE created_at IS NOT NULL AND text IS NOT NULL)
GROUP BY 1, 2
"""

HASHTAG_SENTIMENT_SHIFT_SQL = SCORED_CURRENT_SQL + f"""
, daily AS (
  SELECT tag, CAST(created_at AS DATE) AS day, count(*) AS posts, avg(compound) AS mean_compound
  FROM (SELECT *, unnest({TAG_SET_SQL}) AS tag FROM lab WHERE created_at IS NOT NULL AND text IS NOT NULL)
  GROUP BY 1, 2
)
SELECT *, lag(day) OVER w AS previous_day, lag(mean_compound) OVER w AS previous_compound,
       round(mean_compound - lag(mean_compound) OVER w, 10) AS shift
FROM daily WINDOW w AS (PARTITION BY tag ORDER BY day)
"""

GEO_CELL_SENTIMENT_SQL = SCORED_CURRENT_SQL + """
SELECT floor(lon * 10) / 10 AS cell_lon, floor(lat * 10) / 10 AS cell_lat, count(*) AS posts,
       avg(compound) AS mean_compound, count(*) FILTER (WHERE label = 1) AS positive,
       count(*) FILTER (WHERE label = -1) AS negative
FROM lab
WHERE text IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0)
  AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
GROUP BY 1, 2
"""

USER_SENTIMENT_PROFILE_SQL = SCORED_CURRENT_SQL + f"""
SELECT user_id, count(*) AS posts, count(*) FILTER (WHERE {RETWEET_SQL}) AS retweets,
       avg(compound) AS mean_compound, count(*) FILTER (WHERE label = 1) AS positive,
       count(*) FILTER (WHERE label = -1) AS negative,
       min(created_at) AS first_post, max(created_at) AS last_post
FROM lab WHERE user_id IS NOT NULL GROUP BY user_id
"""

RETWEET_SHARE_HOURLY_SQL = SCORED_CURRENT_SQL + f"""
SELECT date_trunc('hour', created_at) AS hour, count(*) AS posts,
       count(*) FILTER (WHERE {RETWEET_SQL}) AS retweets,
       count(*) FILTER (WHERE {RETWEET_SQL}) / count(*) AS share
FROM cur WHERE created_at IS NOT NULL GROUP BY 1
"""

KEYWORD_SENTIMENT_DAILY_SQL = SCORED_CURRENT_SQL + r"""
, kw AS (SELECT unnest(['Kelsar', 'Tovrin', 'Metroline', 'Dunmere']) AS keyword)
SELECT CAST(created_at AS DATE) AS day, keyword, count(*) AS posts, avg(compound) AS mean_compound
FROM lab, kw
WHERE created_at IS NOT NULL AND text IS NOT NULL
  AND list_contains(list_transform(regexp_extract_all(text, '[\p{L}\p{N}_]+'), lambda x: lower(x)),
                    lower(keyword))
GROUP BY 1, 2
"""

SENTIMENT_BY_LANGUAGE_SQL = SCORED_CURRENT_SQL + """
SELECT coalesce(split_part(lower(lang), '-', 1), 'und') AS lang_norm, count(*) AS posts,
       avg(compound) AS mean_compound, count(*) FILTER (WHERE label = 1) AS positive,
       count(*) FILTER (WHERE label = 0) AS neutral, count(*) FILTER (WHERE label = -1) AS negative
FROM lab WHERE text IS NOT NULL GROUP BY 1
"""

TRENDING_HASHTAGS_SQL = SCORED_CURRENT_SQL + f"""
, c AS (
  SELECT CAST(created_at AS DATE) AS day, tag, count(*) AS posts
  FROM (SELECT created_at, unnest({TAG_SET_SQL}) AS tag FROM cur WHERE created_at IS NOT NULL)
  GROUP BY 1, 2
), f AS (SELECT min(CAST(created_at AS DATE)) AS d0 FROM cur WHERE created_at IS NOT NULL),
b AS (
  SELECT c.day, c.tag, c.posts,
         coalesce((SELECT sum(c2.posts) FROM c c2
                   WHERE c2.tag = c.tag AND c2.day >= c.day - 7 AND c2.day < c.day), 0) / 7.0 AS baseline
  FROM c, f WHERE c.day - 7 >= f.d0
)
SELECT day, tag, posts, baseline, posts / (baseline + 1) AS ratio FROM b
WHERE posts >= 20 AND posts >= 3 * baseline + 1
"""

HASHTAG_COOCCURRENCE_SQL = SCORED_CURRENT_SQL + f"""
, t AS (SELECT post_id, unnest({TAG_SET_SQL}) AS tag FROM cur),
tp AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
pr AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
  FROM t a JOIN t b ON a.post_id = b.post_id AND a.tag < b.tag
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT tag_a, tag_b, posts, posts / (na.n + nb.n - posts) AS jaccard
FROM pr JOIN tp na ON na.tag = tag_a JOIN tp nb ON nb.tag = tag_b
"""

ARRIVAL_LAG_PROFILE_SQL = """
WITH first AS (
  SELECT * FROM posts WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
), l AS (
  SELECT CAST(created_at AS DATE) AS day, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag
  FROM first
)
SELECT day, count(*) AS posts, count(*) FILTER (WHERE lag < 0) AS negative,
       count(*) FILTER (WHERE lag > 60) AS over_1m, count(*) FILTER (WHERE lag > 3600) AS over_1h,
       count(*) FILTER (WHERE lag > 86400) AS over_1d, max(lag) AS max_lag,
       list_sort(list(lag))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_lag
FROM l GROUP BY day
"""

DELIVERY_QUALITY_DAILY_SQL = """
WITH p AS (SELECT *, CAST(received_at AS DATE) AS day FROM posts),
e AS (
  SELECT p.day, p.post_id,
         EXISTS (SELECT 1 FROM posts q WHERE q.post_id = p.post_id AND q.received_at < p.received_at
                 AND q.text IS DISTINCT FROM p.text) AS edit
  FROM p
), per_day AS (
  SELECT day, count(*) AS rows, count(DISTINCT post_id) AS distinct_posts,
         count(*) FILTER (WHERE edit) AS edits
  FROM e GROUP BY day
), rep AS (
  SELECT day, sum(k - 1) AS replays
  FROM (SELECT day, count(*) AS k FROM p
        GROUP BY post_id, user_id, created_at, received_at, lang, lon, lat, text, day)
  GROUP BY day
)
SELECT day, rows, distinct_posts, CAST(replays AS BIGINT) AS replays, edits
FROM per_day JOIN rep USING (day)
"""

HANDLE_SENTIMENT_SQL = SCORED_CURRENT_SQL + r"""
SELECT handle, count(*) AS posts, avg(compound) AS mean_compound,
       count(*) FILTER (WHERE label = 1) AS positive, count(*) FILTER (WHERE label = -1) AS negative
FROM (SELECT compound, label,
             unnest(list_distinct(list_transform(regexp_extract_all(text, '@([\p{L}\p{N}_]+)', 1),
                                                 lambda x: lower(x)))) AS handle
      FROM lab WHERE text IS NOT NULL)
GROUP BY handle
"""
