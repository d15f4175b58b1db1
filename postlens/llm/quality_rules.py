"""Quality rules: fixed counts per text and a hashed n-gram classifier with calibrated scores.

The classifier is a logistic regression on hashed character trigrams, words and word pairs. A text's
features are relative frequencies, so its score is a mean of n-gram weights: scoring looks weights up
in Arrow batches and never builds a feature vector. Labelled rows train it; a fold that training does
not see calibrates it, so that fixed thresholds mean probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.blocks import (BLANKS, IS_BLANK, Block, mix, run_hashes, runs_inside, text_blocks,
                                 word_bounds, word_hashes)
from postlens.sources.tables import stored

BITS = 16
SCALE = 100.0
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, quality double")


class QualityModel(NamedTuple):
    """Weights by n-gram bucket (characters first, then words), and the calibrated slope and offset."""

    weights: np.ndarray
    slope: float
    offset: float


def ngram_buckets(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and texts of all character trigrams, then of all words and word pairs."""
    data, ends = block.data, block.ends
    first, text = runs_inside(ends, 3)
    if len(first):
        wide = data.astype(np.uint32)
        codes = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(2654435761)
        chars = (codes >> np.uint32(32 - BITS))[first].astype(np.int64)
    else:
        chars = np.zeros(0, np.int64)
    starts, stops, words_of = word_bounds(data, ends)
    words = word_hashes(data, starts, stops)
    pairs, pair_text = runs_inside(words_of, 2)
    both = np.concatenate([words, run_hashes(words, 2)[pairs]])
    where = np.concatenate([np.repeat(np.arange(len(ends) - 1), np.diff(words_of)), pair_text])
    return [(chars, text), ((both >> np.uint64(64 - BITS)).astype(np.int64) + (1 << BITS), where)]


def raw_scores(block: Block, weights: np.ndarray) -> np.ndarray:
    """Each text's mean n-gram weight, characters and words apart, then summed."""
    n = len(block.ends) - 1
    out = np.zeros(n)
    for buckets, text in ngram_buckets(block):
        out += SCALE * np.bincount(text, weights[buckets], n) / np.maximum(np.bincount(text, minlength=n), 1)
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        n = len(block.ends) - 1
        buckets, values = [[] for _ in range(n)], [[] for _ in range(n)]
        for bucket, text in ngram_buckets(block):
            size = np.maximum(np.bincount(text, minlength=n), 1)
            keys, counts = np.unique(text * (2 << BITS) + bucket, return_counts=True)
            cuts = np.searchsorted(keys, np.arange(n + 1) * (2 << BITS))
            for i in range(n):
                own = slice(cuts[i], cuts[i + 1])
                buckets[i].append(keys[own] % (2 << BITS))
                values[i].append(SCALE * counts[own] / size[i])
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("good"), pa.array([np.concatenate(x).astype(np.int32) for x in buckets], pa.list_(pa.int32())),
             pa.array([np.concatenate(x).astype(np.float32) for x in values], pa.list_(pa.float32()))],
            ["good", "buckets", "values"])


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> DataFrame:
    """Texts of at most ``sample`` labelled documents, half of either class, chosen by a hash of doc_id.

    ``labels`` has doc_id and quality. The choice needs ids only, so that no text but those chosen is joined.
    """
    ids = docs.where("text is not null").select(F.col("doc_id").cast("long"))
    known = labels.select(F.col("doc_id").cast("long"), "quality").where("quality in (0, 1)").join(ids, "doc_id", "left_semi")
    halves = [known.where(F.col("quality") == good).orderBy(F.xxhash64("doc_id")).limit(sample // 2) for good in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(texts.join(F.broadcast(halves[0].unionAll(halves[1])), "doc_id"), "quality-sample")


def fit_quality(labelled: DataFrame, sample: int = 2000, rounds: int = 80, penalty: float = 1e-4) -> QualityModel | None:
    """Train on at most ``sample`` rows of (doc_id, text, quality), half of them of either class.

    Rows are chosen by a hash of doc_id. Rows without text or label are left out; with fewer than ten
    rows of either class there is no model. Every fifth row calibrates and is not trained on.
    """
    rows = labelled.where("text is not null and quality in (0, 1)").select(
        F.col("quality").cast("double").alias("good"), "text", F.xxhash64("doc_id").alias("turn"))
    halves = [rows.where(F.col("good") == good).orderBy("turn").limit(sample // 2) for good in (0, 1)]
    table = halves[0].unionAll(halves[1]).select("good", "text").mapInArrow(
        _features, "good double, buckets array<int>, values array<float>").toArrow()
    good = table["good"].to_numpy()
    if min((good == 0).sum(), (good == 1).sum()) < 10:
        return None
    order = np.random.default_rng(7).permutation(len(good))
    sizes = np.array([len(x) for x in table["buckets"]])
    buckets = table["buckets"].combine_chunks().flatten().to_numpy()
    values = table["values"].combine_chunks().flatten().to_numpy().astype(np.float64)
    row = np.repeat(np.arange(len(good)), sizes)
    held = np.zeros(len(good), bool)
    held[order[::5]] = True

    weights, bias, seen = np.zeros(2 << BITS), 0.0, np.full(2 << BITS, 1e-8)
    for _ in range(rounds):
        score = np.bincount(row, values * weights[buckets], len(good)) + bias
        error = np.where(held, 0, 1 / (1 + np.exp(-np.clip(score, -30, 30))) - good) / (~held).sum()
        slope = np.bincount(buckets, values * error[row], 2 << BITS) + penalty * weights
        seen += slope ** 2
        weights -= 0.1 * slope / np.sqrt(seen)
        bias -= error.sum()
    score = np.bincount(row, values * weights[buckets], len(good))[held]
    return QualityModel(weights.astype(np.float32), *calibrate(score, good[held]))


def calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns scores into probabilities (Newton's method).

    Targets are pulled in by one pseudo-row per class, so that perfectly parted scores stay finite.
    """
    positive, negative = good.sum(), (1 - good).sum()
    target = np.where(good == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    centre, spread = score.mean(), score.std() + 1e-9
    x = np.stack([(score - centre) / spread, np.ones(len(score))])
    a = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ x, -30, 30)))
        a -= np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * a)
    return float(a[0] / spread), float(a[1] - a[0] * centre / spread)


def repeated_words(words: list[str], length: int = REPEAT_WORDS) -> int:
    """Words that lie in a window of ``length`` words that the text holds at least twice."""
    windows = list(zip(*(words[k:] for k in range(length))))
    counts = Counter(windows)
    covered = reach = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + length - max(at, reach)
            reach = at + length
    return covered


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """The rule counts of each text in a block."""
    data, ends = block.data, block.ends
    n = len(ends) - 1
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[ends])
    starts, stops, first = word_bounds(data, ends)
    runs, text = runs_inside(first, REPEAT_WORDS)
    keys = run_hashes(word_hashes(data, starts, stops), REPEAT_WORDS)[runs] + mix(text.astype(np.uint64))
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    repeats, lines = np.zeros(n, np.int64), np.zeros(n, np.int64)
    read = lambda i: data[ends[i]:ends[i + 1]].tobytes().decode()
    for i in np.unique(text[again]):  # equal hashes only point to texts worth an exact count
        repeats[i] = repeated_words([w for w in read(i).translate(TO_BLANK).split(" ") if w])
    for i in np.flatnonzero(per_text(data == 10)):
        own = [line for line in read(i).split("\n") if line.strip(BLANKS)]
        lines[i] = len(own) - len(set(own))
    return {"n_words": np.diff(first), "word_chars": per_text(~IS_BLANK[data] & ((data & 0xC0) != 0x80)),
            "n_symbols": per_text(IS_SYMBOL[data]), "n_dup_lines": lines, "n_repeat_words": repeats}


TO_BLANK = {ord(c): " " for c in BLANKS}


def score_quality(docs: DataFrame, model: QualityModel | None, keep_from: float = 0.5) -> DataFrame:
    """Rule counts, base verdict, calibrated quality and final verdict of each row's whole text.

    A text fails the base rules with fewer than 20 words, or with over 30 % of its words in repeated
    8-word windows. Others are kept if the model gives them a probability of ``keep_from`` or more; all
    of them are kept if there is no model. A null or empty text has no words and fails. Every row gives
    one row, repeated ones too; a null doc_id stays null; other columns are not read.
    """
    def run(batches):
        for block in text_blocks(batches):
            counts = text_counts(block)
            words, repeats = counts["n_words"], counts["n_repeat_words"]
            failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
            if model is None:
                quality, kept = pa.nulls(len(words), pa.float64()), ~failed
            else:
                chance = 1 / (1 + np.exp(-np.clip(model.slope * raw_scores(block, model.weights) + model.offset, -30, 30)))
                quality, kept = pa.array(chance), ~failed & (chance >= keep_from)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), *(pa.array(v, pa.int64()) for v in counts.values()), pa.array(failed), pa.array(kept), quality],
                ["doc_id", *counts, "base_failed", "kept", "quality"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
