"""Text cleaning, extraction, terms, line framing and feed filters against plain Python."""

from __future__ import annotations

import collections
import datetime
import os

import pyarrow.parquet as pq
import pytest
import regex

from postlens.plans import feed_jobs, text_jobs

W = r"[\p{L}\p{N}_]"
FOLDERS = ["sf0.001", "odd"]


def _posts(root):
    rows = pq.read_table(os.path.join(root, "posts.parquet")).to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, datetime.datetime):
                r[k] = v.replace(tzinfo=None)
    return rows


def _clean(text):
    no_rt = regex.sub(r"RT @" + W + r"*:", "", text)
    no_mention = regex.sub(r"@" + W + r"*", "", no_rt)
    no_url = regex.sub(r"https?://[A-Za-z0-9./]*", "", no_mention)
    return no_rt, no_mention, no_url


def _terms(clean):
    out = []
    for run in regex.findall(r"[\p{L}\p{N}_'’]+", clean):
        t = run.strip("'’")
        if t.endswith(("'s", "’s")):
            t = t[:-2]
        if len(t) >= 2 and not regex.fullmatch(r"\p{N}+", t):
            out.append(t)
    return out


def _bag(rows):
    return collections.Counter(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_text_stages(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = _bag((r["post_id"], r["text"], *(_clean(r["text"]) if r["text"] is not None else (None,) * 3))
                    for r in _posts(root))
    got = _bag((r.post_id, r.text, r.no_rt, r.no_mention, r.no_url)
               for r in text_jobs.clean_text(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_letters_only(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = _bag((r["post_id"], None if r["text"] is None else regex.sub(r"[^a-zA-Z#]", " ", r["text"]))
                    for r in _posts(root))
    got = _bag((r.post_id, r.out) for r in text_jobs.letters_only_clean(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_hashtags(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = _bag((r["post_id"], r["received_at"], i, t) for r in _posts(root) if r["text"]
                    for i, t in enumerate(regex.findall("#(" + W + "+)", r["text"])))
    got = _bag((r.post_id, r.received_at, r.position, r.hashtag)
               for r in text_jobs.extract_hashtags(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_terms_and_stop_words(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    stops = {t.lower() for t in pq.read_table(os.path.join(root, "stop_words.parquet"))
             .column("term").to_pylist()}
    terms = [(r["post_id"], r["received_at"], i, t) for r in _posts(root) if r["text"] is not None
             for i, t in enumerate(_terms(_clean(r["text"])[2]))]
    got = _bag(tuple(r) for r in text_jobs.tokenize_terms(spark, root).collect())
    assert got == _bag(terms)
    got = _bag(tuple(r) for r in text_jobs.remove_stop_words(spark, root).collect())
    assert got == _bag(t for t in terms if t[3].lower() not in stops)


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_post_lines(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = _bag((r["post_id"], i, line) for r in _posts(root) if r["text"] is not None
                    for i, line in enumerate(r["text"].replace("\r\n", "\n").split("\n")))
    got = _bag((r.post_id, r.line_no, r.line) for r in text_jobs.split_post_lines(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_filters(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = _posts(root)

    def in_box(r):
        return r["lon"] is not None and r["lat"] is not None and \
            -74 <= r["lon"] <= -73 and 40 <= r["lat"] <= 41

    def has_kw(r):
        return r["text"] is not None and "kelsar" in {w.lower() for w in regex.findall(W + "+", r["text"])}

    def ids(df):
        return _bag(r.post_id for r in df.select("post_id").collect())

    assert ids(feed_jobs.language_filter(spark, root)) == _bag(r["post_id"] for r in rows if r["lang"] == "en")
    assert ids(feed_jobs.bbox_filter(spark, root)) == _bag(r["post_id"] for r in rows if in_box(r))
    assert ids(feed_jobs.keyword_filter(spark, root)) == _bag(r["post_id"] for r in rows if has_kw(r))
    assert ids(feed_jobs.feed_filter_any(spark, root)) == _bag(
        r["post_id"] for r in rows if r["lang"] == "en" and (in_box(r) or has_kw(r)))
    assert ids(feed_jobs.feed_filter_all(spark, root)) == _bag(
        r["post_id"] for r in rows if r["lang"] == "en" and in_box(r) and has_kw(r))
