"""Every document operator and pipeline stage on odd rows and on empty tables. All texts are made up."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from postlens.llm import (decontamination, language_id, license_scan, line_index, near_duplicates, pieces, quality_rules, secrets,
                          token_trees)

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, row long, at string, words int, one string, bands string, "
          "score string, lang_pred string, n_lines string, new_text string, items string, kept string, component_id string")
LONG = " ".join(f"wort{k % 997} satz{k % 89}" for k in range(60_000))
TEXTS = [(1, "the cat sat on the mat and looked at the other cat for a long while"), (1, "the cat sat on the mat and looked at the other cat for a long while"),
         (2, None), (3, ""), (4, " \n\t\n"), (None, "some text without an id"), (None, None), (5, LONG), (6, LONG), (7, "1234 5678"), (8, "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(d, t, None if d == 1 else "en", None, 0, *([None] * 12)) for d, t in TEXTS], SCHEMA).cache()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


OPERATORS = {
    "quality": lambda s, d: quality_rules.score_quality(d, quality_rules.fit_quality(d.selectExpr("doc_id", "text", "1 quality"))),
    "contamination": lambda s, d: decontamination.find_contamination(d, s.createDataFrame([(1, "sat on the mat"), (None, "x"), (3, None)], "item_id long, text string")),
    "no items": lambda s, d: decontamination.find_contamination(d, s.createDataFrame([], "item_id long, text string")),
    "lines": lambda s, d: line_index.drop_repeated_lines(d, line_index.add_documents(d)),
    "languages": lambda s, d: language_id.identify_languages(d, language_id.fit_languages(d)),
    "pieces": lambda s, d: pieces.encode_texts(d, pieces.load_vocabulary(tokenizer("piece_bpe_32k.model"))),
    "secrets": lambda s, d: secrets.find_secrets(d),
    "licenses": lambda s, d: license_scan.find_licenses(d, s.createDataFrame([("x", "X"), (None, "y"), ("z", None)], "license_id string, text string")),
    "near duplicates": lambda s, d: near_duplicates.near_duplicates(d),
    "tokens": lambda s, d: token_trees.edit_trees(token_trees.token_trees(d, RANKS()), token_trees.mask_personal, RANKS()),
}
RANKS = lambda: token_trees.load_ranks(tokenizer("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_input_row(spark, odd, name):
    got = OPERATORS[name](spark, odd).select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(d) for d, _ in TEXTS)
    assert OPERATORS[name](spark, odd.limit(0)).collect() == []


def test_stages_on_odd_rows(spark, odd, tmp_path):
    spark.createDataFrame([(1, "sat on the mat and looked")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {"language identification": {1, None, 5, 6, 8}, "line deduplication": {1, None, 5, 8}, "near-duplicates": {1, None, 5, 8},
            "benchmark decontamination": {None, 5, 8}, "piece encoding": {None, 5, 8}}
    docs = odd
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), str(tmp_path)).collect() == []
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-stages")
        assert {r.doc_id for r in docs.select("doc_id").collect()} == left[name], name
        assert name == "piece encoding" or docs.columns == columns
