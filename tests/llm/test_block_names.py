"""Exact duplicates against grouping by the texts themselves. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from postlens.llm.block_names import exact_duplicates, text_names


def texts():
    """Texts that differ in one place only, are cut or go on at a block's end, or are copies."""
    rng = random.Random(5)
    base = ["".join(rng.choice("abcDEF äß\n") for _ in range(n)) for n in (0, 1, 15, 16, 17, 32, 33, 160, 1000)]
    out = base + [t.upper() for t in base] + [t.swapcase() for t in base[:6]] + [None, ""]
    out += [t[:k] + "?" + t[k + 1:] for t in base for k in (0, len(t) // 2, len(t) - 1) if t]
    return out + ["the same notice in very many rows"] * 300 + ["abcd" * 8, "abcd" * 4, "abcd" * 9]


@pytest.mark.parametrize("block_bytes", [8, 4096])
def test_groups_equal_those_of_whole_texts(spark, block_bytes):
    rows = [(k, t, "x", "y", 1) for k, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string, row string, level int").repartition(7)
    groups = defaultdict(list)
    for k, t, *_ in rows:
        groups[hashlib.sha256((t or "").encode().lower()).hexdigest()].append(k)
    got = {tuple(r) for r in exact_duplicates(docs, block_bytes=block_bytes).collect()}
    assert got == {(k, max(ids), len(ids), k == max(ids), digest) for digest, ids in groups.items() for k in ids}
    names = {(r.level, r.name) for r in text_names(docs, block_bytes=block_bytes).collect()}
    assert len(names) == len(groups)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (3, "a"), (3, "a"), (3, "b"), (None, None)], "doc_id long, text string")
    got = sorted((r.keep_id or 0, r.group_size, r.kept, r.doc_id or 0) for r in exact_duplicates(docs).collect())
    assert got == [(0, 1, True, 0), (3, 1, True, 3), (3, 4, False, 0), (3, 4, False, 0), (3, 4, False, 3), (3, 4, True, 3)]
    assert exact_duplicates(docs.limit(0)).collect() == []
