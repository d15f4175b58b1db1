"""Label boundaries, scorer properties (Hypothesis), partition independence and plan checks."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions import scoring
from postlens.functions.heuristics import Modifiers, full_score
from postlens.plans import sentiment_jobs, text_jobs
from tests.test_scoring import _lexicon, _score

WORDS = ["good", "bad", "GREAT", "awful", "very", "not", "but", "barely", ":)", ":-(", "ok", "the",
         "love", "hate", "!!!", "??", "wow!", "#tag", "@who", "naïve", "東京", "👍🏽", "", " ", "\t", "\n"]


def test_label_boundaries(spark):
    vals = [0.05, 0.0499, -0.05, -0.0499, 0.5, 0.5001, -0.5, -0.5001, 0.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "c double")
    got = [(r.t, r.r, r.s) for r in df.select(scoring.threshold_label("c").alias("t"),
                                              scoring.rounded_label("c").alias("r"),
                                              scoring.sign_label("c").alias("s")).collect()]
    assert got == [(1, 0, "positive"), (0, 0, "positive"), (-1, 0, "negative"), (0, 0, "negative"),
                   (1, 0, "positive"), (1, 1, "positive"), (-1, 0, "negative"), (-1, -1, "negative"),
                   (0, 0, "neutral"), (0, 0, "neutral")]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), min_size=1, max_size=40))
def test_scores_are_bounded_and_match_python(spark, data_root, texts):
    root = os.path.join(data_root, "sf0.001")
    lex = scoring.Lexicon(_lexicon(root))
    mods = Modifiers({"very": "booster", "barely": "dampener", "not": "negator", "but": "contrast"})
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    core = {r.id: r for r in scoring.score(df, lex, with_tokens=True).collect()}
    full = full_score(df, lex, mods).collect()
    for i, t in enumerate(texts):
        r = core[i]
        assert (r.neg, r.neu, r.pos, r.compound, r.tokens) == _score(t, lex.valences)
    for r in list(core.values()) + full:
        assert -1.0 <= r.compound <= 1.0
        total = r.neg + r.neu + r.pos
        assert total == 0.0 or abs(total - 1.0) <= 0.002


def test_results_do_not_depend_on_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in text_jobs.hashtag_counts(spark, sf01).collect())
        d3 = sorted(tuple(r) for r in sentiment_jobs.sentiment_distribution(spark, sf01).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in text_jobs.hashtag_counts(spark, sf01).collect())
        d11 = sorted(tuple(r) for r in sentiment_jobs.sentiment_distribution(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and d3 == d11
    assert sum(r[1] for r in d3) == sentiment_jobs.current_posts(spark, sf01).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_scoring_stay_in_the_jvm_without_shuffles(spark, sf001):
    for df in (text_jobs.clean_text(spark, sf001), sentiment_jobs.lexicon_polarity(spark, sf001),
               sentiment_jobs.sentiment_labels(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "ArrowEvalPython" in _plan(sentiment_jobs.custom_scorer(spark, sf001))


def test_socket_line_source_is_configured_without_connecting(spark):
    from postlens.sources.lines import line_stream

    lines = line_stream(spark, fmt="socket", host="localhost", port="9")
    assert lines.isStreaming and lines.columns == ["line_id", "arrived_at", "value"]


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    from postlens.plans import feed_jobs

    plan = feed_jobs.language_filter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(lang" in plan or "PushedFilters: [IsNotNull(lang), EqualTo(lang" in plan \
        or "PushedFilters: [EqualTo(lang" in plan
    plan = sentiment_jobs.lexicon_polarity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<post_id:bigint,received_at:timestamp,text:string>" in plan
