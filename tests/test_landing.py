"""Landed JSON files: each read once, over several rounds and restarts. All feed lines are made up for the tests."""

from __future__ import annotations

import datetime
import os

import pytest

from postlens.plans.feed_jobs import current_feed
from postlens.sources import feed
from postlens.streaming.landing import landed_posts, quarantined_lines, start_landed_feed_ingest
from postlens.streaming.runner import UNTIL_DONE, run_to_end

NOON = datetime.datetime(2026, 6, 1, 12, tzinfo=datetime.timezone.utc)


def write(folder, name, text):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/.{os.path.basename(name)}", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.replace(f"{folder}/.{os.path.basename(name)}", f"{folder}/{name}")


def test_two_rounds_and_a_restart_read_each_file_once(spark, tmp_path):
    folder, base = str(tmp_path / "landed"), str(tmp_path / "out")
    ingest = lambda: run_to_end(start_landed_feed_ingest(spark, folder, base, trigger=UNTIL_DONE, max_files=1))
    write(folder, "a.jsonl", '{"id": 1, "text": "one"}\n{"id": 1, "text": "one"}\r\nnot json\r{"text": 5}\n\n')
    write(folder, "deep/er/b.jsonl", '﻿ {"id": 2, "text": ""}  ')
    ingest()
    ingest()
    write(folder, "c.jsonl", '{"id": 3, "text": "th\\nree"}\n{"id": 4, "text": "x"} {"id": 5, "text": "y"}\n[1]')
    ingest()
    assert sorted((r.post_id, r.text) for r in landed_posts(spark, base).collect()) == [(1, "one"), (1, "one"), (2, ""), (3, "th\nree")]
    bad = sorted((os.path.basename(r.file_name), r.line, r.reason) for r in quarantined_lines(spark, base).collect())
    assert bad == [("a.jsonl", "", "malformed"), ("a.jsonl", "not json", "malformed"), ("a.jsonl", '{"text": 5}', "non_string_text"),
                   ("c.jsonl", "[1]", "missing_text"), ("c.jsonl", '{"id": 4, "text": "x"} {"id": 5, "text": "y"}', "malformed")]


def test_fields_of_other_types_are_null(spark, tmp_path):
    lines = ['{"text": "a", "id": 7, "user": {"id": 8}, "created_at": "2026-06-01T14:00:00.000+02:00", "lang": "en", "coordinates": [1, 2.5]}',
             '{"text": "b", "id": "7", "user": 3, "created_at": "2026-06-01T12:00:00", "lang": 5, "coordinates": ["1.5", true]}',
             '{"text": "c", "id": 7.5, "user": {"id": true}, "created_at": "2026-06-01", "lang": null, "coordinates": {"0": 1}}',
             '{"text": "d", "text": "e", "id": 1, "id": 99999999999999999999, "created_at": "yesterday"}']
    write(str(tmp_path / "in"), "a", "\n".join(lines))
    run_to_end(start_landed_feed_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"), trigger=UNTIL_DONE))
    got = {r.text: tuple(r)[:3] + tuple(r)[4:] for r in landed_posts(spark, str(tmp_path / "out")).collect()}
    at = got["a"][2]
    assert got.pop("a") == (7, 8, at, "en", 1.0, 2.5) and at.astimezone(datetime.timezone.utc) == NOON
    assert got == dict.fromkeys("bce", (None,) * 6)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_without_a_zone_are_utc(spark, zone):
    values = ["2026-06-01T12:00:00", "2026-06-01 12:00", "2026-06-01T12:00:00,000Z", "2026-06-01T08:00-04:00"]
    rows = [("f", k, NOON, f'{{"id": {k}, "text": "x", "created_at": "{v}"}}') for k, v in enumerate([*values, "2026-06-01"])]
    before = spark.conf.get("spark.sql.session.timeZone")
    lines = spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, value string")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        noon = NOON.timestamp()
        expected = {**dict.fromkeys(range(4), noon), 4: noon - 12 * 3600}
        for posts in (feed.parse_posts(lines, ["line_no"]), current_feed(lines)):
            assert {r.post_id: r.s for r in posts.selectExpr("post_id", "unix_micros(time) / 1e6 s").collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
