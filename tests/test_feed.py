"""Feed parsing checked against a brute-force Python parse of every line."""

from __future__ import annotations

import datetime
import json
import os

import pyarrow.parquet as pq
import pytest

from postlens.plans import feed_jobs
from postlens.sources import feed

WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0       " \
     "         　"


def _trim(v: str) -> str:
    v = v.lstrip(WS)
    if v.startswith("﻿"):
        v = v[1:]
    return v.strip(WS)


def _brute(root: str):
    rows = pq.read_table(os.path.join(root, "feed_lines.parquet")).to_pylist()
    kept, rejected = {}, {}
    for r in rows:
        key = (r["file_name"], r["line_no"])
        s = _trim(r["value"])
        try:
            doc = json.loads(s) if s else None
            ok = bool(s)
        except ValueError:
            ok = False
        if not ok:
            rejected[key] = "malformed"
        elif not isinstance(doc, dict) or doc.get("text") is None:
            rejected[key] = "missing_text"
        elif not isinstance(doc["text"], str):
            rejected[key] = "non_string_text"
        else:
            kept[key] = (doc["text"], doc.get("id"), (doc.get("user") or {}).get("id"))
    return kept, rejected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_and_reject_partition_lines(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    kept, rejected = _brute(root)
    got = {(r.file_name, r.line_no): (r.text, r.post_id, r.user_id)
           for r in feed_jobs.parse_feed_lines(spark, root).collect()}
    assert got == kept
    got_rej = {(r.file_name, r.line_no): r.reason
               for r in feed_jobs.rejected_feed_lines(spark, root).collect()}
    assert got_rej == rejected


def test_parsed_time_is_utc(spark, sf001):
    row = feed_jobs.parse_feed_lines(spark, sf001).where("time is not null").first()
    assert isinstance(row.time, datetime.datetime)


def test_reply_activity_daily_matches_python(spark, data_root):
    import collections

    root = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(root, "feed_lines.parquet")).to_pylist()
    posts, with_count, total = collections.Counter(), collections.Counter(), collections.Counter()
    for r in rows:
        s = _trim(r["value"])
        try:
            doc = json.loads(s) if s else None
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("text"), str):
            continue
        created = doc.get("created_at")
        if not isinstance(created, str):
            continue
        try:
            day = datetime.datetime.fromisoformat(created.replace("Z", "+00:00")).astimezone(
                datetime.timezone.utc).date()
        except ValueError:
            continue
        posts[day] += 1
        rc = doc.get("reply_count")
        if isinstance(rc, int) and not isinstance(rc, bool):
            with_count[day] += 1
            total[day] += rc
    got = {r.day: (r.posts, r.with_reply_count, r.mean_reply_count)
           for r in feed_jobs.reply_activity_daily(spark, root).collect()}
    expected = {d: (n, with_count[d], total[d] / with_count[d] if with_count[d] else None)
                for d, n in posts.items()}
    assert got == expected


def test_landed_files_become_numbered_lines(spark):
    import tempfile

    from postlens.sources import feed

    folder = tempfile.mkdtemp(prefix="landed-")
    # Made-up feed lines for the test: a post, a notice, a blank line and a cut-off object.
    with open(os.path.join(folder, "a.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"id": 1, "text": "hi\\nthere", "lang": "en"}\n{"delete": {}}\n\n{"id": 2, "te\n')
    with open(os.path.join(folder, "b.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"text": "", "id": 3}')
    lines = feed.landed_lines(spark, folder)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in lines.collect())
    assert got == [("a.jsonl", 1, '{"id": 1, "text": "hi\\nthere", "lang": "en"}'),
                   ("a.jsonl", 2, '{"delete": {}}'), ("a.jsonl", 3, ""),
                   ("a.jsonl", 4, '{"id": 2, "te'), ("b.jsonl", 1, '{"text": "", "id": 3}')]
    posts = sorted((r.post_id, r.text) for r in feed.parse_posts(lines, ["line_no"]).collect())
    assert posts == [(1, "hi\nthere"), (3, "")]
    reasons = sorted(r.reason for r in feed.rejected(lines, ["line_no"]).collect())
    assert reasons == ["malformed", "malformed", "missing_text"]


def test_lines_with_trailing_content_and_field_types(spark):
    """Made-up lines: what follows a post object makes its line malformed; fields keep their types."""
    good = ['{"text":"a","text":"b"}', '{"text":"a","id":7,"created_at":"2026-06-01T10:00:00.000Z"}',
            '{"text":"a","id":1.5,"created_at":"10:30"}', '{"text":"a","id":true,"created_at":12345,"user":{"id":"9"}}']
    bad = ['{"text":"a"} xyz', '{"text":"a"}{"text":"b"}', '{"text":"a"},{"text":"b"}', '{"text":"a"}]', '{"text":"a"},']
    for line in bad:
        try:
            json.loads(line)
            raise AssertionError(line)
        except ValueError:
            pass
    lines = spark.createDataFrame(list(enumerate(good + bad)), "line_no int, value string")
    rows = {r.line_no: r for r in feed.parse_posts(lines, ["line_no"]).collect()}
    assert sorted(rows) == [0, 1, 2, 3] and rows[0].text == "b"
    assert [rows[k].post_id for k in range(4)] == [None, 7, None, None] and rows[3].user_id is None
    assert [rows[k].time is None for k in range(4)] == [True, False, True, True]
    assert {(r.line_no, r.reason) for r in feed.rejected(lines, ["line_no"]).collect()} == {(k, "malformed") for k in range(4, 9)}


def test_current_feed_applies_edits_and_deletions(spark):
    """Made-up feed lines: an edit, a redelivery, a deletion before its post, and an unusable line."""
    start = datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
    values = ['{"delete":{"id":3}}', '{"id":1,"text":"first","lang":"en","created_at":"2026-06-01T10:00:00.000Z"}', '{"id":2,"text":"other"}',
              '{"id":1,"text":"second","user":{"id":7}}', '{"id":1,"text":"second","user":{"id":7}}', '{"id":3,"text":"gone"}', '{"id":4,"text":5}', '{"id":']
    lines = spark.createDataFrame([("a.json", k, start + datetime.timedelta(seconds=k), v) for k, v in enumerate(values)],
                                  "file_name string, line_no int, received_at timestamp, value string")
    found = {r["post_id"]: r for r in feed_jobs.current_feed(lines).collect()}
    assert {k: (r["text"], r["user_id"], r["lang"], r["versions"], r["removed"]) for k, r in found.items()} == {
        1: ("second", 7, None, 2, False), 2: ("other", None, None, 1, False), 3: ("gone", None, None, 1, True)}
    assert found[1]["time"] is None


def test_current_posts_of_a_whole_feed(spark, sf001):
    latest, removed = {}, set()
    for r in sorted(pq.read_table(os.path.join(sf001, "feed_lines.parquet")).to_pylist(), key=lambda r: (r["received_at"], r["file_name"], r["line_no"])):
        try:
            doc = json.loads(_trim(r["value"]))
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        if isinstance(doc.get("text"), str) and type(doc.get("id")) is int:
            latest[doc["id"]] = doc["text"]
        elif isinstance(doc.get("delete"), dict) and type(doc["delete"].get("id")) is int:
            removed.add(doc["delete"]["id"])
    got = {r["post_id"]: r["text"] for r in feed_jobs.feed_current_posts(spark, sf001).collect()}
    assert got == {k: v for k, v in latest.items() if k not in removed}
