"""Hashtag spellings, changes of tone, author sessions and topic terms against plain versions. Built rows are made up."""

from __future__ import annotations

import collections
import datetime
import itertools
import math
import os
import random
import re

import numpy as np
import pytest

from postlens.plans import activity_jobs
from postlens.plans.archive_jobs import archive_scan
from postlens.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_author_sessions(spark, data_root, name):
    root = os.path.join(data_root, name)
    assert_same(activity_jobs.author_sessions(spark, root), activity_jobs.AUTHOR_SESSIONS_SQL, root)


def test_sessions_end_after_exactly_the_gap(spark):
    minutes = [0, 29, 58, 88, 1440, 1469.99, 1499.98, 1530]
    start = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
    rows = [(1, start + datetime.timedelta(minutes=m), k, None if k % 2 else k / 10) for k, m in enumerate(minutes)]
    posts = spark.createDataFrame(rows, "user_id long, created_at timestamp, post_id long, compound double")
    got = {r.started_at: (r.posts, r.first_compound, r.last_compound, r.mean_compound) for r in activity_jobs.sessions(posts).collect()}
    assert list(map(got.get, sorted(got))) == [(3, 0.0, 0.2, 0.1), (1, None, None, None), (3, 0.4, 0.6, 0.5), (1, None, None, None)]


def plain_runs(days, tie=1e-9):
    """Every way to cut a series of lists of scores, by its cost."""
    found = []
    for cuts in itertools.product((False, True), repeat=len(days) - 1):
        ends = [k for k, cut in enumerate(cuts) if cut] + [len(days) - 1]
        runs = [sum(days[a:b + 1], []) for a, b in zip([0, *(e + 1 for e in ends)], ends)]
        found.append((sum(sum((x - sum(r) / len(r)) ** 2 for x in r) + 1 for r in runs), ends))
    least = min(cost for cost, _ in found) + tie
    return min(((len(ends), ends) for cost, ends in found if cost <= least))[1]
