"""The full heuristic scorer checked against a plain Python version of the same rules."""

from __future__ import annotations

import math
import os
import string

import pyarrow.parquet as pq
import pytest

from postlens.functions.heuristics import Modifiers, full_score
from postlens.functions.scoring import Lexicon
from postlens.plans import sentiment_jobs
from tests.test_scoring import _lexicon, _round


def _modifiers(root):
    return {r["term"].lower(): r["kind"]
            for r in pq.read_table(os.path.join(root, "modifiers.parquet")).to_pylist()}


def _caps(t):
    return t == t.upper() and t != t.lower()


def _full(text, lex, mods):
    if text is None:
        return None, None, None, None
    toks = []
    for tok in text.split():
        stripped = tok.strip(string.punctuation)
        toks.append(tok if len(stripped) <= 2 else stripped)
    kinds = [mods.get(t.lower()) for t in toks]
    differ = any(not _caps(t) for t in toks)
    first = next((i for i, k in enumerate(kinds) if k == "contrast"), None)
    vals = []
    for i, t in enumerate(toks):
        base = 0.0 if kinds[i] in ("booster", "dampener") else lex.get(t.lower(), 0.0)
        if base == 0:
            vals.append(0.0)
            continue
        cap = 0.733 if _caps(t) and differ else 0.0
        degree, negation = 0.0, 1.0
        for j, scale in enumerate((1.0, 0.95, 0.9), start=1):
            k = kinds[i - j] if i - j >= 0 else None
            degree = degree + (0.293 * scale if k == "booster" else -0.293 * scale if k == "dampener" else 0.0)
            negation = negation * (-0.74 if k == "negator" else 1.0)
        contrast = 1.0 if first is None else 0.5 if i < first else 1.5 if i > first else 1.0
        vals.append(math.copysign(1.0, base) * (abs(base) + cap + degree) * negation * contrast)
    q = text.count("?")
    e = min(text.count("!"), 4) * 0.292 + (0.96 if q > 3 else q * 0.18 if q > 1 else 0.0)
    s = 0.0
    for v in vals:
        s += v
    p = n = 0.0
    for v in vals:
        p += v + 1 if v > 0 else 0.0
        n += abs(v) + 1 if v < 0 else 0.0
    z = float(sum(1 for v in vals if v == 0))
    s2 = s + e if s > 0 else s - e if s < 0 else s
    p2, n2 = (p + e if p > n else p), (n + e if n > p else n)
    total = p2 + n2 + z
    compound = _round(s2 / math.sqrt(s2 * s2 + 15), 4)
    if total == 0:
        return 0.0, 0.0, 0.0, compound
    return _round(n2 / total, 3), _round(z / total, 3), _round(p2 / total, 3), compound


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_full_polarity_matches_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    lex, mods = _lexicon(root), _modifiers(root)
    rows = pq.read_table(os.path.join(root, "posts.parquet"), columns=["post_id", "text"]).to_pylist()
    expected = sorted(((r["post_id"],) + _full(r["text"], lex, mods) for r in rows), key=repr)
    got = sorted(((r.post_id, r.neg, r.neu, r.pos, r.compound)
                  for r in sentiment_jobs.full_polarity(spark, root).collect()), key=repr)
    assert got == expected


def test_each_heuristic_moves_the_score(spark):
    # Made-up sentences, one per rule, scored with a two-word lexicon.
    lex = Lexicon({"good": 1.9, "bad": -2.5})
    mods = Modifiers({"very": "booster", "barely": "dampener", "not": "negator", "but": "contrast"})
    texts = ["good", "GOOD day", "very good", "barely good", "not good", "good but bad", "good!!!",
             "good??", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: r.compound for r in full_score(df, lex, mods).collect()}
    assert got[1] > got[0] and got[2] > got[0] and got[3] < got[0]
    assert got[4] < 0 and got[5] < 0 and got[6] > got[0] and got[7] > got[0]
    assert got[8] == 0.0 and got[9] is None
