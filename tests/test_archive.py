"""Archive parsing and writing checked against a character-by-character CSV reader."""

from __future__ import annotations

import collections
import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.plans import archive_jobs
from postlens.sources import archive


def _records(content: str):
    """Split CSV text into records of (value, was_quoted) fields."""
    rec, field, quoted, in_q, i = [], [], False, False, 0
    out = []
    while i < len(content):
        ch = content[i]
        if in_q:
            if ch == '"' and content[i + 1:i + 2] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                in_q = False
            else:
                field.append(ch)
        elif ch == '"' and not field:
            in_q, quoted = True, True
        elif ch == ",":
            rec.append(("".join(field), quoted))
            field, quoted = [], False
        elif ch == "\n" or (ch == "\r" and content[i + 1:i + 2] == "\n"):
            if ch == "\r":
                i += 1
            rec.append(("".join(field), quoted))
            out.append(rec)
            rec, field, quoted = [], [], False
        else:
            field.append(ch)
        i += 1
    if field or rec:
        rec.append(("".join(field), quoted))
        out.append(rec)
    return out


def _brute_scan(root: str):
    rows = {}
    for f in pq.read_table(os.path.join(root, "archive_files.parquet")).to_pylist():
        recs = _records(f["content"])
        n = 0
        for rec in recs[1:]:
            if [v for v, _ in rec] == ["time", "text"] and not any(q for _, q in rec):
                continue
            n += 1
            (t, _), (x, q) = rec
            text = x if q else (None if x in ("", "\\N") else x)
            ts = datetime.datetime.strptime(t.strip(" \t"), "%Y-%m-%d %H:%M:%S")
            rows[(f["file_id"], n)] = (ts, text)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_archive_scan_matches_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = {(r.file_id, r.row_no): (r.time, r.text)
           for r in archive_jobs.archive_scan(spark, root).collect()}
    assert got == _brute_scan(root)


def test_archive_roundtrip_keeps_every_row(spark, sf01):
    written = collections.Counter((r.time, r.text) for r in archive_jobs.archive_scan(spark, sf01).collect())
    back = collections.Counter((r.time, r.text) for r in archive_jobs.archive_roundtrip(spark, sf01).collect())
    assert back == written
    assert any(t is None for _, t in written) and any(t == "" for _, t in written)


def test_archive_append_holds_old_and_new(spark, sf001):
    got = archive_jobs.archive_append(spark, sf001).collect()
    old = collections.Counter((r.time, r.text) for r in archive_jobs.archive_scan(spark, sf001).collect())
    new = collections.Counter((r.time, r.text) for r in archive_jobs.stamped_lines(spark, sf001).collect())
    assert collections.Counter((r.time, r.text) for r in got if r.source == "old") == old
    assert collections.Counter((r.time, r.text) for r in got if r.source == "new") == new


def test_post_line_sink_writes_every_line(spark, data_root):
    root = os.path.join(data_root, "odd")
    texts = [t for t in pq.read_table(os.path.join(root, "posts.parquet"), columns=["text"])
             .column("text").to_pylist() if t is not None]
    expected = collections.Counter(line for t in texts for line in t.split("\n"))
    got = collections.Counter(r.line for r in archive_jobs.post_line_sink(spark, root).collect())
    assert got == expected


def test_posts_upsert_keeps_latest_arrival(spark, data_root):
    root = os.path.join(data_root, "odd")
    latest = {}
    for r in pq.read_table(os.path.join(root, "posts.parquet")).to_pylist():
        r = {k: v.replace(tzinfo=None) if isinstance(v, datetime.datetime) else v
             for k, v in r.items()}
        if r["post_id"] not in latest or r["received_at"] > latest[r["post_id"]]["received_at"]:
            latest[r["post_id"]] = r
    got = {r.post_id: r.asDict() for r in archive_jobs.posts_upsert(spark, root).collect()}
    assert got == latest


def test_merge_is_idempotent_and_split_free(spark, data_root):
    from pyspark.sql import functions as F

    from postlens.operators.merge import merge_batch, read_current
    from postlens.plans.common import posts
    from postlens.sources.tables import POSTS_SCHEMA, work_dir

    root = os.path.join(data_root, "odd")
    p = posts(spark, root)
    whole, halves = work_dir(spark, "test_merge_whole"), work_dir(spark, "test_merge_halves")
    merge_batch(p, whole)
    late = F.col("received_at") >= F.lit(datetime.datetime(2026, 6, 8))
    merge_batch(p.where(late), halves)
    merge_batch(p.where(~late), halves)
    merge_batch(p.where(~late), halves)

    def rows(t):
        return sorted(tuple(r) for r in read_current(spark, t, POSTS_SCHEMA).collect())

    assert rows(whole) == rows(halves)


def _brute_gaps(rows, seconds=2):
    """Runs of empty windows between each file's first and last occupied window."""
    per_file = collections.defaultdict(set)
    for (file_id, _), (ts, _) in rows.items():
        epoch = int(ts.replace(tzinfo=datetime.timezone.utc).timestamp())
        per_file[file_id].add(epoch // seconds)
    gaps = set()
    for file_id, occupied in per_file.items():
        w = min(occupied)
        while w < max(occupied):
            if w + 1 not in occupied:
                close = w + 1
                while close not in occupied:
                    close += 1
                gaps.add((file_id, (w + 1) * seconds, close * seconds, close - w - 1))
                w = close
            else:
                w += 1
    return gaps


def _gap_rows(spark, root):
    df = archive_jobs.archive_gaps(spark, root)
    return {(r.file_id, r.s, r.e, r.missing_windows) for r in df.select(
        "file_id", F.unix_seconds("gap_start").alias("s"), F.unix_seconds("gap_end").alias("e"),
        "missing_windows").collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_archive_gaps_match_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert _gap_rows(spark, root) == _brute_gaps(_brute_scan(root))


def test_archive_gaps_on_built_files(spark, tmp_path):
    # Made-up archive files: repeated windows, a lone row, several gaps, a header repeat.
    files = [
        (1, "a.csv", "time,text\n2026-01-01 00:00:00,x\n2026-01-01 00:00:01,y\n"
                     "2026-01-01 00:00:08,z\ntime,text\n2026-01-01 00:00:10,w\n"
                     "2026-01-01 00:00:20,v\n"),
        (2, "b.csv", "time,text\n2026-01-01 00:00:00,only\n"),
        (3, "c.csv", "time,text\n2026-01-01 00:00:03,p\n2026-01-01 00:00:02,q\n"
                     "2026-01-01 00:00:07,r\n"),
        (4, "d.csv", "time,text\n"),
    ]
    table = pa.table({
        "file_id": pa.array([f[0] for f in files], pa.int64()),
        "path": [f[1] for f in files],
        "written_at": pa.array([datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)] * 4,
                               pa.timestamp("us", tz="UTC")),
        "content": [f[2] for f in files],
    })
    pq.write_table(table, str(tmp_path / "archive_files.parquet"))
    t0 = int(datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc).timestamp())
    expected = {(1, t0 + 2, t0 + 8, 3), (1, t0 + 12, t0 + 20, 4), (3, t0 + 4, t0 + 6, 1)}
    assert _gap_rows(spark, str(tmp_path)) == expected
    assert _brute_gaps(_brute_scan(str(tmp_path))) == expected


def test_archive_keeps_records_with_stray_quotes(spark):
    content = 'time,text\n2026-01-01 00:00:02,a 5" pipe\n2026-01-01 00:00:04,"x ""y"", z"\nno comma\n2026-01-01 00:00:06,"open\n'
    rows = archive.parse_archive_files(spark.createDataFrame([(1, content)], "file_id long, content string")).orderBy("row_no").collect()
    assert [(r.row_no, r.text) for r in rows] == [(1, 'a 5" pipe'), (2, 'x "y", z'), (3, None), (4, '"open')]
