"""Answered mentions against a plain version over all lines. Built feed lines are made up."""

from __future__ import annotations

import collections
import datetime
import json
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from postlens.plans import stream_jobs
from postlens.sources.tables import read_stream
from postlens.streaming.answers import MENTION_SCHEMA, SHARES, open_mentions, start_answered_mentions
from postlens.streaming.runner import UNTIL_DONE, open_windows, output_of, run_to_end

COLUMNS = "post_id", "author", "unix_micros(time)", "handle", "answers", "unix_micros(answered_at)"


def plain(values):
    """Every mention of JSON lines with the number and the first time of its answers."""
    by_pair = collections.defaultdict(set)
    for value in values:
        try:
            doc = json.loads(value.strip().lstrip("﻿").strip())
            author, text, number = doc["user"]["handle"].lower(), doc["text"], doc["id"]
            at = datetime.datetime.fromisoformat(doc["created_at"])
            at = round((at - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) / datetime.timedelta(microseconds=1))
            for handle in {h.lower() for h in re.findall(r"(?<!\w)@(\w+)", text)} - {author}:
                by_pair[author, handle].add((at, number))
        except (ValueError, KeyError, TypeError, AttributeError):
            continue
    out = []
    for (author, handle), posts in by_pair.items():
        for at, number in posts:
            times = sorted(t for t, _ in by_pair.get((handle, author), ()) if at < t <= at + 3_600_000_000)
            out.append((number, author, at, handle, len(times), times[0] if times else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_mentions_of_the_feed(spark, data_root, name):
    root = os.path.join(data_root, name)
    values = pq.read_table(f"{root}/feed_lines.parquet", columns=["value"]).column(0).to_pylist()
    got = stream_jobs.answered_mentions(spark, root).selectExpr(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == plain(values) and got


def test_answers_over_batches_and_restarts(spark, tmp_path):
    """A few accounts over ten days, a day out of order, with posts delivered twice; each file is a micro-batch."""
    rng, day = random.Random(9), 86_400
    start = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
    posts = [(k, rng.choice("abc"), rng.choice("abc"), rng.randrange(300) * 3600 / 1.25 + rng.choice([0, 0, 1])) for k in range(900)]
    posts = sorted([*posts, *rng.sample(posts, 200)], key=lambda p: p[3] + rng.random() * day)
    lines = [json.dumps({"id": k, "text": f"hi @{b.upper()} and x@c", "user": {"handle": a}, "created_at": (start + datetime.timedelta(seconds=s)).isoformat()})
             for k, a, b, s in posts]
    base, told = str(tmp_path / "out"), []
    for k in range(0, len(lines), 220):
        for part in (lines[k:k + 110], lines[k + 110:k + 220]):
            rows = spark.createDataFrame([("f", n, start, v) for n, v in enumerate(part)], "file_name string, line_no int, received_at timestamp, value string")
            rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed_lines.parquet"))
        run_to_end(start_answered_mentions(read_stream(spark, str(tmp_path), "feed_lines", max_files=1), base, trigger=UNTIL_DONE))
        told.append(spark.read.schema(MENTION_SCHEMA).parquet(output_of(base)).count())
    waiting = open_mentions(spark, base).selectExpr(*COLUMNS).collect()
    done = spark.read.schema(MENTION_SCHEMA).parquet(output_of(base)).selectExpr(*COLUMNS).collect()
    assert sorted(map(tuple, [*done, *waiting]), key=str) == plain(lines)
    assert 0 < told[2] < told[-1] and 0 < len(waiting) < len(done)


def test_many_pairs_of_accounts_share_their_state(spark, tmp_path):
    """Twice as many pairs as shares, every third mention answered; state and calls are by share, not by pair."""
    start = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
    at = lambda s: (start + datetime.timedelta(seconds=s)).isoformat()
    posts = [(k, f"a{k}", f"b{k}", k) for k in range(2 * SHARES)] + [(9000 + k, f"b{k}", f"a{k}", k + 60) for k in range(0, 2 * SHARES, 3)]
    lines = [json.dumps({"id": k, "text": f"hi @{b}", "user": {"handle": a}, "created_at": at(s)}) for k, a, b, s in posts]
    rows = spark.createDataFrame([("f", n, start, v) for n, v in enumerate(lines)], "file_name string, line_no int, received_at timestamp, value string")
    rows.write.parquet(str(tmp_path / "feed_lines.parquet"))
    base = str(tmp_path / "out")
    run_to_end(start_answered_mentions(read_stream(spark, str(tmp_path), "feed_lines"), base, trigger=UNTIL_DONE))
    assert 0 < open_windows(spark, base).count() <= SHARES
    assert sorted(map(tuple, open_mentions(spark, base).selectExpr(*COLUMNS).collect()), key=str) == plain(lines)
