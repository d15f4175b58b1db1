"""Hard negatives: for an anchor and each of its positives, rows of other labels that score nearly as high.

A score is an inner product. Anchors and rows are dealt into blocks of bounded size, and each pair of blocks is
searched by itself for the best rows in each of an anchor's score windows. The search is an exact threshold
join:

* The rows' dimensions are indexed strongest first. A row's weak last dimensions are left out while their norm
  alone can't lift a score to the threshold.
* Partial scores are added up over the index. Pairs that the norms of what is left can't bring to the threshold
  are dropped; only the others are scored in full.
* Anchors whose windows hold enough rows are done. For the rest the threshold is lowered: the index grows by the
  dimensions that now matter, and partial scores go on from where they were.

The last threshold is below any score, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.sources.tables import stored
from postlens.llm.vectors import finite_vectors, matrix

ROW_BLOCK, ANCHOR_BLOCK = 8192, 1024
#: Anchors that are searched at once within a block.
ANCHORS_AT_ONCE = 256
#: Thresholds as shares of the greatest possible score; the last is below any score.
THRESHOLDS = (0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.0, -2.0)
#: Dimensions that the index takes in together, and pairs that are scored in full together.
STEP, PAIRS = 8, 1 << 16
#: Room for rounding errors in bounds, which never decide a score.
SLACK = 1e-9


class PartialScores:
    """Scores of all pairs of rows and anchors so far, over the dimensions that the index holds for each row."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        order = np.argsort(-(rows ** 2).sum(0), kind="stable")
        self.rows, self.anchors = rows[:, order], anchors[:, order]
        self.rest, self.anchor_rest = self.tails(self.rows), self.tails(self.anchors)
        self.indexed = np.zeros(len(rows), np.int64)
        self.scores = np.zeros((len(rows), len(anchors)))

    @staticmethod
    def tails(m: np.ndarray) -> np.ndarray:
        """Norms of each vector's dimensions from the k-th on, for k from 0 to their number."""
        squares = np.cumsum((m ** 2)[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.hstack([squares, np.zeros((len(m), 1))]))

    def lower(self, share: float) -> None:
        """Index all dimensions without which a row could still reach ``share`` of the greatest score."""
        matter = self.rest[:, :-1] >= share * self.rest[:, 0].max() * (1 - SLACK)
        wanted = matter.sum(1)  # norms fall from dimension to dimension
        for at in range(0, self.rows.shape[1], STEP):
            posting = np.flatnonzero((wanted > at) & (self.indexed <= at))
            if len(posting):
                self.scores[posting] += self.rows[posting, at:at + STEP] @ self.anchors[:, at:at + STEP].T
                self.indexed[posting] = min(at + STEP, self.rows.shape[1])

    def reaching(self, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(row, anchor, score) of all pairs that reach the anchor's ``least`` score, some at a time."""
        bound = self.scores + self.rest[np.arange(len(self.rows)), self.indexed][:, None] * self.anchor_rest[:, self.indexed].T
        row, anchor = np.nonzero(bound >= least - SLACK * np.abs(least))
        for at in range(0, len(row), PAIRS):
            i, j = row[at:at + PAIRS], anchor[at:at + PAIRS]
            score = np.einsum("ij,ij->i", self.rows[i], self.anchors[j])
            enough = score >= least[j]
            yield i[enough], j[enough], score[enough]

    def keep_anchors(self, kept: np.ndarray) -> None:
        self.anchors, self.anchor_rest, self.scores = self.anchors[kept], self.anchor_rest[kept], self.scores[:, kept]


def fill_windows(rows: np.ndarray, anchors: np.ndarray, allowed: np.ndarray, lows: np.ndarray, highs: np.ndarray, ids: np.ndarray,
                 most: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The ``most`` best allowed rows in each of the anchors' windows, as (anchor, window, row, score) arrays.

    ``allowed`` holds a flag for each row and anchor, ``lows`` and ``highs`` a window's bounds, both included,
    for each anchor and window. Of equal scores, lesser ``ids`` come first.
    """
    partial, open_, found = PartialScores(rows, anchors), np.arange(len(anchors)), []
    greatest = partial.rest[:, 0].max(initial=0.0) * partial.anchor_rest[:, 0]
    for share in THRESHOLDS:
        least = share * greatest[open_] if share >= 0 else np.full(len(open_), -np.inf)
        if not (highs[open_] >= least[:, None]).any():
            continue
        partial.lower(share)
        floor = np.maximum(least, lows[open_].min(1))
        pairs = [(i[ok], j[ok], s[ok]) for i, j, s in partial.reaching(floor) for ok in [allowed[i, open_[j]]]]
        i, j, s = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        order = np.lexsort((ids[i], -s, j))
        i, j, s = i[order], j[order], s[order]
        full, best = np.ones(len(open_), bool), []
        for w in range(lows.shape[1]):
            low, high = lows[open_, w], highs[open_, w]
            inside = np.flatnonzero((s <= high[j]) & (s >= low[j]))
            owner = j[inside]
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            take = inside[place < most]
            best.append((open_[j[take]], np.full(len(take), w), i[take], s[take]))
            full &= (np.bincount(owner, minlength=len(open_)) >= most) | (least <= low) | (high < low)
        found += [tuple(x[np.isin(a, open_[full])] for x in (a, w, r, v)) for a, w, r, v in best]
        open_ = open_[~full]
        if not len(open_):
            break
        partial.keep_anchors(~full)
    return found


def best_in_windows(rows: DataFrame, anchors: DataFrame, length: int, same_label: bool, most: int, blocks: tuple[int, int]) -> DataFrame:
    """(anchor_id, window, id, score): the ``most`` best rows in each window of each anchor.

    ``rows`` are (id, label, vector); ``anchors`` have arrays ``lows`` and ``highs`` too. Only rows of the anchor's
    label count, or only others. Each anchor meets each block of rows once.
    """
    row_blocks, anchor_blocks = blocks
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("a", deal(anchor_blocks)).withColumn("b", every(row_blocks))
    right = rows.withColumn("b", deal(row_blocks)).withColumn("a", every(anchor_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], k) for c, k in KINDS.items()})
        left, right = left.combine_chunks(), right.combine_chunks()
        column = lambda table, name: table.column(name).combine_chunks()
        ids, labels = (np.asarray(column(right, c)) for c in ("id", "label"))
        anchor_ids, anchor_labels = (np.asarray(column(left, c)) for c in ("id", "label"))
        vectors, queries = matrix(column(right, "vector"), length), matrix(column(left, "vector"), length)
        lows, highs = (np.asarray(column(left, c).flatten()).reshape(len(queries), -1) for c in ("lows", "highs"))
        out = []
        for at in range(0, len(queries), ANCHORS_AT_ONCE):
            cut = slice(at, at + ANCHORS_AT_ONCE)
            allowed = ((labels[:, None] == anchor_labels[cut]) == same_label) & (ids[:, None] != anchor_ids[cut])
            for anchor, window, row, score in fill_windows(vectors, queries[cut], allowed, lows[cut], highs[cut], ids, most):
                out.append(pa.table([anchor_ids[cut][anchor], window.astype(np.int32), ids[row], score], list(KINDS)))
        return pa.concat_tables(out)

    pairs = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(search, "anchor_id long, window int, id long, score double")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


KINDS = {"anchor_id": pa.int64(), "window": pa.int32(), "id": pa.int64(), "score": pa.float64()}


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str, label: str, vector: str, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, row_block: int = ROW_BLOCK, anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor.

    An anchor's positives are the ``positives`` best other rows of its label. For each of them, the ``negatives``
    best rows of other labels are returned whose score is at least ``least_percent`` and at most ``most_percent``
    of the positive's. Of equal scores the lesser ``key`` comes first. Where there are fewer rows, all are returned;
    a positive of negative score has no such rows.

    ``key`` is a whole number and unique; rows that repeat a key are taken once, with the least label and vector.
    Rows with a null key, a null label, or a vector that is null or has a null or non-finite entry take no part.
    """
    named = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    named = named.where("id is not null and label is not null").groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    usable, length = finite_vectors(stored(named.select("id", "row.*"), "hard-negatives"), "vector")
    n, n_anchors = usable.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks = max(1, -(-n // row_block)), max(1, -(-n_anchors // anchor_block))
    anchors, others = usable.where("anchor").select("id", "label", "vector"), usable.select("id", "label", "vector").toDF("id", "label", "vector")

    whole = anchors.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    best = stored(best_in_windows(others, whole, length, True, positives, blocks), "hard-negatives")
    # Windows of one anchor in one array; anchors with fewer positives get windows that hold no score.
    at = lambda k, percent, empty: F.coalesce(F.max(F.when(F.col("rank") == k + 1, F.col("score") * percent / 100)), F.lit(empty))
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array(*(at(k, least_percent, float("inf")) for k in range(positives))).alias("lows"),
        F.array(*(at(k, most_percent, float("-inf")) for k in range(positives))).alias("highs"))
    found = best_in_windows(others, anchors.join(windows, "id"), length, False, negatives, blocks)
    positive = best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
