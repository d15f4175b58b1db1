"""Report, sketch and coverage jobs checked against independent DuckDB SQL over the tables."""

from __future__ import annotations

import os

import pytest

from postlens.plans import cloud_jobs, lexicon_jobs, report_jobs, sentiment_jobs, sketch_jobs, thread_jobs
from tests.oracle import assert_same

CASES = {
    "hourly_sentiment_trend": (report_jobs.hourly_sentiment_trend, report_jobs.HOURLY_SENTIMENT_TREND_SQL),
    "hashtag_sentiment_daily": (report_jobs.hashtag_sentiment_daily, report_jobs.HASHTAG_SENTIMENT_DAILY_SQL),
    "hashtag_sentiment_shift": (report_jobs.hashtag_sentiment_shift, report_jobs.HASHTAG_SENTIMENT_SHIFT_SQL),
    "reply_thread_sentiment": (thread_jobs.reply_thread_sentiment, thread_jobs.REPLY_THREAD_SENTIMENT_SQL),
    "thread_tone_by_depth": (thread_jobs.thread_tone_by_depth, thread_jobs.THREAD_TONE_BY_DEPTH_SQL),
    "corpus_lexicon_polarity": (lexicon_jobs.corpus_lexicon_polarity, lexicon_jobs.CORPUS_LEXICON_POLARITY_SQL),
    "geo_cell_sentiment": (report_jobs.geo_cell_sentiment, report_jobs.GEO_CELL_SENTIMENT_SQL),
    "user_sentiment_profile": (report_jobs.user_sentiment_profile, report_jobs.USER_SENTIMENT_PROFILE_SQL),
    "retweet_share_hourly": (report_jobs.retweet_share_hourly, report_jobs.RETWEET_SHARE_HOURLY_SQL),
    "keyword_sentiment_daily": (report_jobs.keyword_sentiment_daily, report_jobs.KEYWORD_SENTIMENT_DAILY_SQL),
    "sentiment_by_language": (report_jobs.sentiment_by_language, report_jobs.SENTIMENT_BY_LANGUAGE_SQL),
    "trending_hashtags": (report_jobs.trending_hashtags, report_jobs.TRENDING_HASHTAGS_SQL),
    "hashtag_cooccurrence": (report_jobs.hashtag_cooccurrence, report_jobs.HASHTAG_COOCCURRENCE_SQL),
    "arrival_lag_profile": (report_jobs.arrival_lag_profile, report_jobs.ARRIVAL_LAG_PROFILE_SQL),
    "delivery_quality_daily": (report_jobs.delivery_quality_daily, report_jobs.DELIVERY_QUALITY_DAILY_SQL),
    "handle_sentiment": (report_jobs.handle_sentiment, report_jobs.HANDLE_SENTIMENT_SQL),
    "approx_top_hashtags": (sketch_jobs.approx_top_hashtags, sketch_jobs.APPROX_TOP_HASHTAGS_SQL),
    "sentiment_distribution": (sentiment_jobs.sentiment_distribution, sentiment_jobs.SENTIMENT_DISTRIBUTION_SQL),
    "hashtag_counts_by_label": (cloud_jobs.hashtag_counts_by_label, cloud_jobs.HASHTAG_COUNTS_BY_LABEL_SQL),
    "top_hashtags_by_sentiment": (cloud_jobs.top_hashtags_by_sentiment, cloud_jobs.TOP_HASHTAGS_BY_SENTIMENT_SQL),
    "scorer_lexicon_coverage": (cloud_jobs.scorer_lexicon_coverage, cloud_jobs.SCORER_LEXICON_COVERAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), sql, root)
