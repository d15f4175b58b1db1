"""Counting jobs checked against independent DuckDB SQL over the same tables."""

from postlens.plans import sentiment_jobs, text_jobs
from tests.oracle import assert_same


def test_hashtag_counts(spark, sf01):
    assert_same(text_jobs.hashtag_counts(spark, sf01), text_jobs.HASHTAG_COUNTS_SQL, sf01)


def test_mention_counts(spark, sf01):
    assert_same(text_jobs.mention_counts(spark, sf01), text_jobs.MENTION_COUNTS_SQL, sf01)


def test_url_host_counts(spark, sf01):
    assert_same(text_jobs.url_host_counts(spark, sf01), text_jobs.URL_HOST_COUNTS_SQL, sf01)


def test_current_posts(spark, sf01):
    assert_same(sentiment_jobs.current_posts(spark, sf01), sentiment_jobs.CURRENT_POSTS_SQL, sf01)
