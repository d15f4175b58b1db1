"""Sentiment-class counts, rankings, collocations and sketches checked against plain Python."""

from __future__ import annotations

import collections
import math
import os

import pyarrow.parquet as pq
import pytest
import regex

from postlens.plans import cloud_jobs, report_jobs, sentiment_jobs, sketch_jobs
from tests.test_scoring import _lexicon, _score
from tests.test_text import W, _clean, _posts, _terms


def _current(rows):
    latest = {}
    for r in rows:
        if r["post_id"] not in latest or r["received_at"] > latest[r["post_id"]]["received_at"]:
            latest[r["post_id"]] = r
    return list(latest.values())


def _threshold(c):
    return 0 if c is None else (1 if c >= 0.05 else (-1 if c <= -0.05 else 0))


def _labelled(root):
    lex = _lexicon(root)
    out = []
    for r in _current(_posts(root)):
        clean = None if r["text"] is None else _clean(r["text"])[2]
        out.append((r, clean, _threshold(_score(clean, lex)[3])))
    return out


def _stops(root):
    return {t.lower() for t in pq.read_table(os.path.join(root, "stop_words.parquet")).column("term").to_pylist()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_sentiment_distribution(spark, root):
    labels = collections.Counter(lab for _, _, lab in _labelled(root))
    total = sum(labels.values())
    got = {r.label: (r.n, r.share) for r in sentiment_jobs.sentiment_distribution(spark, root).collect()}
    assert got == {k: (labels[k], labels[k] / total) for k in (-1, 0, 1)}


def test_hashtags_by_label_and_top_ten(spark, root):
    counts, first = collections.Counter(), {}
    for r, clean, lab in _labelled(root):
        if lab != 0 and clean is not None:
            for i, h in enumerate(regex.findall("#(" + W + "+)", clean)):
                counts[(lab, h)] += 1
                first[(lab, h)] = min(first.get((lab, h), (r["post_id"], i)), (r["post_id"], i))
    got = {(r.label, r.hashtag): r.n for r in cloud_jobs.hashtag_counts_by_label(spark, root).collect()}
    assert got == dict(counts)
    expected = []
    for lab in (-1, 1):
        keys = sorted((k for k in counts if k[0] == lab), key=lambda k: (-counts[k], first[k]))[:10]
        expected += [(lab, i + 1, k[1], counts[k]) for i, k in enumerate(keys)]
    got = sorted(tuple(r) for r in cloud_jobs.top_hashtags_by_sentiment(spark, root).collect())
    assert got == sorted(expected)


def test_terms_by_label_and_top_fifty(spark, root):
    stops = _stops(root)
    counts = collections.Counter(
        (lab, t) for _, clean, lab in _labelled(root) if lab != 0 and clean is not None
        for t in _terms(clean) if t.lower() not in stops)
    got = {(r.label, r.term): r.n for r in cloud_jobs.term_counts_by_label(spark, root).collect()}
    assert got == dict(counts)
    expected = []
    for lab in (-1, 1):
        keys = sorted((k for k in counts if k[0] == lab), key=lambda k: (-counts[k], k[1].encode("utf-32-be")))[:50]
        top = counts[keys[0]]
        expected += [(lab, i + 1, k[1], counts[k], counts[k] / top) for i, k in enumerate(keys)]
    got = sorted(tuple(r) for r in cloud_jobs.top_terms_by_sentiment(spark, root).collect())
    assert got == sorted(expected)


def test_bigram_collocations(spark, root):
    stops = _stops(root)
    pairs = collections.Counter()
    for r in _current(_posts(root)):
        if r["text"] is None:
            continue
        kept = [t.lower() for t in _terms(_clean(r["text"])[2]) if t.lower() not in stops]
        pairs.update(zip(kept, kept[1:]))
    n = sum(pairs.values())
    rows, cols = collections.Counter(), collections.Counter()
    for (a, b), k in pairs.items():
        rows[a] += k
        cols[b] += k
    expected = {}
    for (a, b), k11 in pairs.items():
        r, c = rows[a], cols[b]
        cells = [(k11, r * c), (r - k11, r * (n - c)), (c - k11, (n - r) * c), (n - r - c + k11, (n - r) * (n - c))]
        llr = 2 * sum(k * math.log(k * n / e) for k, e in cells if k > 0)
        if llr > 30:
            expected[(a, b)] = (k11, llr)
    got = {(r.first, r.second): (r.n, r.llr) for r in cloud_jobs.bigram_collocations(spark, root).collect()}
    assert got.keys() == expected.keys()
    for k, (cnt, llr) in expected.items():
        assert got[k][0] == cnt and math.isclose(got[k][1], llr, rel_tol=1e-9)


def test_approx_distinct_users_per_hashtag(spark, root):
    users = collections.defaultdict(set)
    for r in _current(_posts(root)):
        if r["user_id"] is not None and r["text"]:
            for t in {h.lower() for h in regex.findall("#(" + W + "+)", r["text"])}:
                users[t].add(r["user_id"])
    got = {r.tag: r.users_est for r in sketch_jobs.approx_distinct_users_per_hashtag(spark, root).collect()}
    assert got.keys() == users.keys()
    ok = sum(1 for t, s in users.items()
             if (abs(got[t] - len(s)) <= 5 if len(s) <= 100 else abs(got[t] - len(s)) <= 0.05 * len(s)))
    assert ok >= 0.95 * len(users)


def test_approx_compound_quantiles(spark, root):
    lex = _lexicon(root)
    groups = collections.defaultdict(list)
    for r in _current(_posts(root)):
        if r["text"] is not None:
            c = _score(r["text"], lex)[3]
            groups["all"].append(c)
            groups[str(_threshold(c))].append(c)
    got = sketch_jobs.approx_compound_quantiles(spark, root).collect()
    assert {r.group for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[r.group])
        n = len(vals)
        lo = sum(1 for v in vals if v < r.value)
        hi = sum(1 for v in vals if v <= r.value)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_posts_per_day_is_stable_and_plausible(spark, root):
    a = {r.post_id for r in report_jobs.sample_posts_per_day(spark, root).collect()}
    b = {r.post_id for r in report_jobs.sample_posts_per_day(spark, root).repartition(3).collect()}
    assert a == b
    cur = [r for r in _current(_posts(root)) if r["created_at"] is not None]
    per_day = collections.Counter(r["created_at"].date() for r in cur)
    kept = collections.Counter(r["created_at"].date() for r in cur if r["post_id"] in a)
    for day, n in per_day.items():
        assert abs(kept[day] - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1e-9


def test_term_cloud_folds_case_and_plurals(spark, root):
    stops = _stops(root)
    counts = collections.Counter(
        (lab, t) for _, clean, lab in _labelled(root) if lab != 0 and clean is not None
        for t in _terms(clean) if t.lower() not in stops)
    expected = []
    for lab in (-1, 1):
        variants = collections.defaultdict(collections.Counter)
        for (g, t), n in counts.items():
            if g == lab:
                variants[t.lower()][t] += n
        for key in list(variants):
            if key.endswith("s") and not key.endswith("ss") and key[:-1] in variants:
                for word, n in variants.pop(key).items():
                    variants[key[:-1]][word[:-1]] += n
        folded = {min(v.items(), key=lambda kv: (-kv[1], kv[0]))[0]: sum(v.values())
                  for v in variants.values()}
        top = sorted(folded.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:50]
        expected += [(lab, i + 1, t, n, n / top[0][1]) for i, (t, n) in enumerate(top)]
    got = sorted(tuple(r) for r in cloud_jobs.term_cloud(spark, root).collect())
    assert got == sorted(expected)


def test_archive_sentiment_report_matches_python(spark, data_root):
    from tests.test_archive import _brute_scan

    root = os.path.join(data_root, "sf0.01")
    lex, stops = _lexicon(root), _stops(root)
    rows = sorted(_brute_scan(root).items())
    labelled = []
    for key, (_, text) in rows:
        clean = None if text is None else _clean(text)[2]
        labelled.append((key, clean, _threshold(_score(clean, lex)[3])))
    dist = collections.Counter(lab for _, _, lab in labelled)
    terms, tags, first = collections.Counter(), collections.Counter(), {}
    for key, clean, lab in labelled:
        if lab == 0 or clean is None:
            continue
        terms.update((lab, t) for t in _terms(clean) if t.lower() not in stops)
        for i, h in enumerate(regex.findall("#(" + W + "+)", clean)):
            tags[(lab, h)] += 1
            first.setdefault((lab, h), (key, i))
    expected = [("distribution", k, None, None, dist[k], dist[k] / len(labelled)) for k in (-1, 0, 1)]
    for lab in (-1, 1):
        top = sorted((k for k in terms if k[0] == lab), key=lambda k: (-terms[k], k[1].encode("utf-32-be")))[:50]
        expected += [("top_terms", lab, i + 1, k[1], terms[k], terms[k] / terms[top[0]])
                     for i, k in enumerate(top)]
        top = sorted((k for k in tags if k[0] == lab), key=lambda k: (-tags[k], first[k]))[:10]
        expected += [("top_hashtags", lab, i + 1, k[1], tags[k], None) for i, k in enumerate(top)]
    got = [tuple(r) for r in cloud_jobs.archive_sentiment_report(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
