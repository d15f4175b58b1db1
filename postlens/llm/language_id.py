"""Language identification by a small bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes forwards and backwards, gives every byte a distribution over
the learned languages, and a text's distribution is the mean over its bytes. It is trained in numpy by
backpropagation through time on short excerpts, and applied in Arrow batches: texts are cut into
windows that overlap by a few bytes of context, and all windows of a batch advance one byte at a time.
Gates are linear and clipped to 0..1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.blocks import text_blocks

UNITS = 6
EXCERPT = 96
WINDOW = 512
CONTEXT = 16
LANES = 2048
PARTS = 64
UNDETERMINED = "und"


class Direction(NamedTuple):
    """One direction's weights: per byte (3 x units, 256), recurrent (3 x units, units), candidate offset."""

    byte: np.ndarray
    state: np.ndarray
    offset: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    forward: Direction
    backward: Direction
    out: np.ndarray
    bias: np.ndarray


def step(way: Direction, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """Advance the states (units, lanes) of all lanes by one byte each; the state comes first."""
    units = len(h)
    gates = way.state @ h
    inputs = np.take(way.byte, x, axis=1, mode="clip")
    both = gates[:2 * units]
    both += inputs[:2 * units]
    np.clip(both, 0, 1, out=both)
    keep, reset = both[:units], both[units:]
    past = gates[2 * units:]
    past += way.offset
    fresh = reset * past
    fresh += inputs[2 * units:]
    np.tanh(fresh, out=fresh)
    new = h - fresh
    new *= keep
    new += fresh
    return new, keep, reset, past, fresh


def softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(0))
    z /= z.sum(0)
    return z


def loss_slopes(parts: list[np.ndarray], x: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy of every byte's label over (steps, lanes) bytes, and its slopes by weight."""
    ways, (out, bias) = (Direction(*parts[:3]), Direction(*parts[3:6])), parts[6:]
    steps, lanes = x.shape
    units = out.shape[1] // 2
    order = (range(steps), range(steps - 1, -1, -1))
    states = np.zeros((steps, 2 * units, lanes), out.dtype)
    kept: list[dict] = [{}, {}]
    for k, way in enumerate(ways):
        h = np.zeros((units, lanes), out.dtype)
        for t in order[k]:
            kept[k][t] = (h, *step(way, x[t], h)[1:])
            fresh, keep = kept[k][t][4], kept[k][t][1]
            h = fresh + keep * (h - fresh)
            states[t, k * units:(k + 1) * units] = h
    slopes = [np.zeros_like(p) for p in parts]
    into, loss, share = np.empty_like(states), 0.0, 1 / (steps * lanes)
    every = np.arange(lanes)
    for t in range(steps):
        p = softmax(out @ states[t] + bias)
        loss -= np.log(p[label, every] + 1e-12).sum() * share
        p[label, every] -= 1
        p *= share
        slopes[6] += p @ states[t].T
        slopes[7] += p.sum(1, keepdims=True)
        into[t] = out.T @ p
    for k, way in enumerate(ways):
        back = np.zeros((units, lanes), out.dtype)
        for t in reversed(order[k]):
            h, keep, reset, past, fresh = kept[k][t]
            back = back + into[t, k * units:(k + 1) * units]
            d_fresh = back * (1 - keep) * (1 - fresh ** 2)
            d_keep = back * (h - fresh) * ((keep > 0) & (keep < 1))
            d_reset = d_fresh * past * ((reset > 0) & (reset < 1))
            gates = np.concatenate([d_keep, d_reset, d_fresh * reset])
            inputs = np.concatenate([d_keep, d_reset, d_fresh])
            for row, values in zip(slopes[3 * k], inputs):
                row += np.bincount(x[t], values, 256)
            slopes[3 * k + 1] += gates @ h.T
            slopes[3 * k + 2] += gates[2 * units:].sum(1, keepdims=True)
            back = back * keep + way.state.T @ gates
    return loss, slopes


def new_weights(n_languages: int, units: int, rng: np.random.Generator, kind: type = np.float32) -> list[np.ndarray]:
    """Random weights in the order in which ``loss_slopes`` takes them."""
    scale = np.repeat([0.2, 0.2, 1], units)[:, None]
    way = lambda: [rng.normal(0, 0.3, (3 * units, 256)) * scale + 0.5 * (scale < 1),  # half-open gates
                   rng.normal(0, 0.5 / units ** 0.5, (3 * units, units)) * scale, np.zeros((units, 1))]
    return [w.astype(kind) for w in (*way(), *way(), rng.normal(0, 0.3, (n_languages, 2 * units)), np.zeros((n_languages, 1)))]


def train(excerpts: list[bytes], labels: list[str], updates: int = 240, lanes: int = 128, steps: int = 48) -> LanguageModel:
    """Fit the network with Adam; each update reads ``lanes`` random windows of ``steps`` bytes."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(11)
    label = np.searchsorted(languages, labels)
    rows = [np.frombuffer((x * (steps // len(x) + 1)), np.uint8) for x in excerpts]
    of = [np.flatnonzero(label == k) for k in range(len(languages))]
    parts = new_weights(len(languages), UNITS, rng)
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for n in range(1, updates + 1):
        pick = [int(rng.choice(of[k])) for k in rng.integers(0, len(languages), lanes)]
        x = np.stack([rows[i][(a := rng.integers(0, len(rows[i]) - steps + 1)):a + steps] for i in pick], axis=1)
        rate = 0.03 * min(1, 2 - 2 * n / updates) + 1e-4
        for p, m, s, slope in zip(parts, mean, spread, loss_slopes(parts, x, label[pick])[1]):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            p -= (rate * (m / (1 - 0.9 ** n)) / (np.sqrt(s / (1 - 0.99 ** n)) + 1e-8)).astype(p.dtype)
    return LanguageModel(languages, Direction(*parts[:3]), Direction(*parts[3:6]), *parts[6:])


def fit_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Train on excerpts of at most ``per_language`` rows of (doc_id, text, lang) for each language.

    Rows and the places of their excerpts follow from a hash of doc_id. Rows without language or
    without a letter are left out. None if no row is left.
    """
    turn = F.xxhash64(F.col("doc_id"), F.lit("excerpt"))
    start = F.pmod(turn, F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    rows = (labelled.where(F.col("lang").isNotNull() & has_letter("text"))
            .select("lang", turn.alias("turn"), F.col("text").substr(start, F.lit(EXCERPT)).alias("excerpt")))
    for group in (["lang", F.pmod("turn", F.lit(PARTS))], ["lang"]):  # first within parts of a language, so that no task ranks all of it
        place = F.row_number().over(Window.partitionBy(*group).orderBy("turn", "excerpt"))
        rows = rows.withColumn("place", place).where(F.col("place") <= per_language)
    rows = rows.orderBy("lang", "place").toArrow()
    if not len(rows):
        return None
    return train([x.encode() for x in rows["excerpt"].to_pylist()], rows["lang"].to_pylist())


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def label_bytes(model: LanguageModel, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Summed distribution over each text's bytes, (texts, languages)."""
    sizes = np.diff(ends)
    core = WINDOW - 2 * CONTEXT
    pieces = -(-sizes // core)
    text = np.repeat(np.arange(len(sizes)), pieces)
    place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    own_from = ends[:-1][text] + place * core
    own_to = np.minimum(own_from + core, ends[1:][text])
    at, to = np.maximum(own_from - CONTEXT, ends[:-1][text]), np.minimum(own_to + CONTEXT, ends[1:][text])
    order = np.argsort(at - to, kind="stable")  # longest first, so that ended windows drop off the end
    out = np.zeros((len(sizes), len(model.languages)))
    for k in range(0, len(order), LANES):
        lanes = order[k:k + LANES]
        sums = label_windows(model, data, at[lanes], to[lanes], own_from[lanes], own_to[lanes])
        np.add.at(out, text[lanes], sums.T)
    return out


def label_windows(model: LanguageModel, data: np.ndarray, at: np.ndarray, to: np.ndarray,
                  own_from: np.ndarray, own_to: np.ndarray) -> np.ndarray:
    """Distributions summed over each window's own bytes; windows come longest first."""
    sizes = to - at
    longest, units = int(sizes[0]), len(model.forward.offset)
    live = np.searchsorted(-sizes, -np.arange(longest), "left")
    lead, last = own_from - at, own_to - at
    ahead = np.empty((longest, units, len(at)), np.float32)
    h = np.zeros((units, len(at)), np.float32)
    for t in range(longest):
        h = step(model.forward, data[at[:live[t]] + t], h[:, :live[t]])[0]
        ahead[t, :, :live[t]] = h
    sums = np.zeros((len(model.languages), len(at)), np.float32)
    h = np.zeros((units, 0), np.float32)
    left, right = model.out[:, :units], model.out[:, units:]
    for t in range(longest - 1, -1, -1):
        n = live[t]
        if n > h.shape[1]:
            h = np.concatenate([h, np.zeros((units, n - h.shape[1]), np.float32)], axis=1)
        h = step(model.backward, data[at[:n] + t], h)[0]
        scores = left @ ahead[t, :, :n]
        scores += right @ h
        scores += model.bias
        np.exp(scores, out=scores)
        scores *= ((t >= lead[:n]) & (t < last[:n])) / scores.sum(0)
        sums[:, :n] += scores
    return sums


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to all rows, from the whole text alone.

    score is the mean probability of the predicted language over the text's bytes. A null text, one
    without a letter, and every text if there is no model, is ``und`` with score 0. Rows keep their
    columns; existing columns of these two names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    frame = docs.select(*(F.col(f"`{c}`") for c in kept))
    if model is None:
        return frame.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    ready = frame.withColumn("lang_pred", has_letter("text"))
    schema = frame.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches):
        names = pa.array([*model.languages, UNDETERMINED])
        for block in text_blocks(batches):
            sums = label_bytes(model, block.data, block.ends)
            worded = block.rows.column("lang_pred").to_numpy(zero_copy_only=False)
            best = np.where(worded, sums.argmax(1), len(model.languages))
            score = np.where(worded, sums.max(1) / np.maximum(np.diff(block.ends), 1), 0)
            yield pa.RecordBatch.from_arrays(
                [*block.rows.columns[:-1], names.take(pa.array(best)), pa.array(np.clip(score, 0, 1))],
                [*block.rows.schema.names, "score"])

    return ready.mapInArrow(run, schema)
