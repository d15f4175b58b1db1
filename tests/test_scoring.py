"""The lexicon scorer and the scorer adapter checked against plain Python, row by row."""

from __future__ import annotations

import math
import os
import string
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from postlens.functions import scoring
from postlens.functions.adapters import punctuation_scorer
from postlens.plans import sentiment_jobs


def _round(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _lexicon(root: str) -> dict[str, float]:
    sums: dict[str, list[float]] = {}
    for r in pq.read_table(os.path.join(root, "lexicon.parquet")).to_pylist():
        if not any(ch.isspace() for ch in r["term"]):
            sums.setdefault(r["term"].lower(), []).append(r["valence"])
    return {k: sum(v) / len(v) for k, v in sums.items()}


def _score(text, lex):
    if text is None:
        return None, None, None, None, 0
    vals = []
    for tok in text.split():
        stripped = tok.strip(string.punctuation)
        vals.append(lex.get((tok if len(stripped) <= 2 else stripped).lower(), 0.0))
    s = sum(vals)
    p = sum(v + 1 for v in vals if v > 0)
    n = sum(1 - v for v in vals if v < 0)
    z = sum(1 for v in vals if v == 0)
    total = p + n + z
    compound = _round(s / math.sqrt(s * s + 15), 4)
    if total == 0:
        return 0.0, 0.0, 0.0, compound, len(vals)
    return _round(n / total, 3), _round(z / total, 3), _round(p / total, 3), compound, len(vals)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lexicon_polarity_matches_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    lex = _lexicon(root)
    rows = pq.read_table(os.path.join(root, "posts.parquet"), columns=["post_id", "text"]).to_pylist()
    expected = sorted(((r["post_id"],) + _score(r["text"], lex)[:4] for r in rows),
                      key=lambda t: (t[0], repr(t)))
    got = sorted(((r.post_id, r.neg, r.neu, r.pos, r.compound)
                  for r in sentiment_jobs.lexicon_polarity(spark, root).collect()),
                 key=lambda t: (t[0], repr(t)))
    assert got == expected


def test_document_polarity_scores_whole_documents(spark, sf001):
    lex = _lexicon(sf001)
    rows = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    expected = {r["doc_id"]: _score(r["text"], lex) for r in rows}
    got = {r.doc_id: (r.neg, r.neu, r.pos, r.compound, r.tokens)
           for r in sentiment_jobs.document_polarity(spark, sf001).collect()}
    assert got == expected


def test_custom_scorer_equals_row_by_row(spark, data_root):
    root = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(root, "posts.parquet"), columns=["post_id", "text"]).to_pylist()
    got = sorted(((r.post_id, r.neg, r.neu, r.pos, r.compound, r.label)
                  for r in sentiment_jobs.custom_scorer(spark, root).collect()), key=repr)

    def expected_row(r):
        if r["text"] is None:
            return (r["post_id"], None, None, None, None, 0)
        neg, neu, pos, c = punctuation_scorer(r["text"])
        return (r["post_id"], neg, neu, pos, c, 1 if c >= 0.05 else (-1 if c <= -0.05 else 0))

    assert got == sorted((expected_row(r) for r in rows), key=repr)


def test_bundled_lexicon_scores_plain_words(spark):
    from postlens.functions.scoring import bundled_lexicon, compound_only

    lex = bundled_lexicon()
    assert len(lex.valences) > 2000 and all(-4 <= v <= 4 for v in lex.valences.values())
    # Made-up sentences for the test.
    df = spark.createDataFrame([(1, "what a good day"), (2, "this is bad")], "id int, text string")
    got = {r.id: r.compound for r in compound_only(df, lex).collect()}
    assert got[1] > 0 > got[2]


def test_join_gives_the_scores_of_the_literal_lexicon(spark, sf001):
    from postlens.functions.scoring import Lexicon, score, score_by_join

    posts = sentiment_jobs.current_posts(spark, sf001).select("post_id", "text")
    table = spark.read.parquet(os.path.join(sf001, "lexicon.parquet"))
    columns = ("post_id", "neg", "neu", "pos", "compound")
    rows = lambda df: sorted(df.select(*columns).collect())
    assert rows(score_by_join(posts, table, "post_id")) == rows(score(posts, Lexicon.from_table(table)))


def test_terms_of_a_row_are_found_within_the_row(spark):
    """No task gathers the terms of many rows: nothing is grouped or shuffled."""
    rows = spark.createDataFrame([(1, "Good good day"), (2, None), (3, "")], "id long, text string")
    for once, expected in ((False, ["day", "good", "good"]), (True, ["day", "good"])):
        terms = scoring.term_rows(rows, "id", once=once)
        plan = terms._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Aggregate" not in plan
        assert sorted(map(tuple, terms.collect())) == [(1, t) for t in expected]
