"""SentencePiece encoding by streaming Viterbi search, and exact decoding.

The best segmentation of a text is found left to right. Only a window of the lattice is held: whenever
the best paths to all positions that a later piece can start from meet in one boundary, the ids up to
it are final and leave the window. Runs between boundaries that no piece of the vocabulary can cross
(before a blank, around a line feed) are searched once and remembered.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.blocks import text_blocks

BLANK = "▁"
#: Stands for a blank sign that is itself part of a text; no UTF-8 text holds this lone surrogate.
LITERAL = "\udc81"
RUNS = re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")
MOST_REMEMBERED = 200_000


class Vocabulary(NamedTuple):
    """A vocabulary as a tree of characters, and what byte fallback and decoding need.

    A tree node is (next nodes by character, piece id or -1, score).
    """

    tree: dict[str, tuple[dict, int, float]]
    longest: int
    byte_ids: list[int]
    byte_score: float
    decoded: list[bytes]
    apart: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte fallback, on the driver.

    Unigram models store log-probabilities. Merge models store negative ranks instead, which become
    log-probabilities by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(s == int(s) for s in scores.values()):
        scores = {i: -math.log(2 - s) - math.log(math.log(len(scores) + 2)) for i, s in scores.items()}
    tree: dict[str, tuple[dict, int, float]] = {}
    decoded, names = [b""] * len(ids), {model.id_to_piece(i): i for i in plain}
    for piece, i in names.items():
        decoded[i] = piece.replace(BLANK, " ").encode()
        nodes = tree
        for k, char in enumerate(piece, 1):
            if char not in nodes:
                own = names.get(piece[:k], -1)
                nodes[char] = ({}, own, scores.get(own, 0.0))
            nodes = nodes[char][0]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for b, i in enumerate(byte_ids):
        decoded[i] = bytes([b])
    return Vocabulary(tree, max(map(len, names)), byte_ids, min(scores.values()) - 10, decoded,
                      all(len(RUNS.findall(p)) == 1 for p in names))


def search(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """Ids of the best-scoring segmentation of a text whose blanks are blank signs.

    The window holds the positions since the last final boundary. It is cut whenever it has grown by
    four times the longest piece and the surviving paths meet; ties go to the longer last piece. A
    character that is no piece is spelled in bytes.
    """
    tree, longest, byte_ids, byte_score, _, _ = vocabulary
    grow = 4 * longest
    room = min(len(text), grow + longest) + 1
    score, back, last = [-math.inf] * room, [-1] * room, [-1] * room
    score[0], base, check = 0.0, 0, grow
    for at in range(len(text)):
        here = at - base
        if here >= check:
            edge = _meeting(back, here)
            if edge:
                yield from _path(back, last, edge, byte_ids)
                score, back, last = score[edge:], [b - edge for b in back[edge:]], last[edge:]
                base, here = base + edge, here - edge
            check = here + grow
            more = check + longest + 1 - len(score)
            score += [-math.inf] * more
            back += [-1] * more
            last += [-1] * more
        so_far, nodes, to = score[here], tree, here
        for char in text[at:at + longest]:
            node = nodes.get(char)
            if node is None:
                break
            nodes, piece, gain = node
            to += 1
            if piece >= 0 and so_far + gain > score[to]:
                score[to], back[to], last[to] = so_far + gain, here, piece
        char = text[at]
        if char not in tree or tree[char][1] < 0:
            raw = (BLANK if char == LITERAL else char).encode()
            if so_far + len(raw) * byte_score > score[here + 1]:
                score[here + 1], back[here + 1], last[here + 1] = so_far + len(raw) * byte_score, here, raw
    yield from _path(back, last, len(text) - base, byte_ids)


def _meeting(back: list[int], here: int) -> int:
    """The last boundary on the best paths to ``here`` and to every position reached beyond it."""
    fronts = {here} | {k for k in range(here + 1, len(back)) if back[k] >= 0}
    while len(fronts) > 1:
        furthest = max(fronts)
        fronts.remove(furthest)
        fronts.add(back[furthest])
    return fronts.pop()


def _path(back: list[int], last: list[int | bytes], end: int, byte_ids: list[int]) -> list[int]:
    """Ids on the best path to a position; a step in bytes gives one id per byte."""
    ids = []
    while end:
        step = last[end]
        ids += [byte_ids[b] for b in reversed(step)] if isinstance(step, bytes) else [step]
        end = back[end]
    return ids[::-1]


class Encoder:
    """Encodes whole texts with one vocabulary and remembers the words it has searched.

    Words are remembered in two generations: when the newer one is full it replaces the older one, so
    memory is bounded and frequent words stay.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.newer: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def run(self, word: str) -> list[int]:
        """Ids of a word after a blank, or, if it is written with a line feed before it, after none."""
        ids = self.older.get(word)
        if ids is None:
            ids = list(search(word[1:] if word[0] == "\n" else BLANK + word, self.vocabulary))
        if len(word) <= 64:
            if len(self.newer) >= MOST_REMEMBERED:
                self.newer, self.older = {}, self.newer
            self.newer[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = text.replace(BLANK, LITERAL)
        if not self.vocabulary.apart:
            return list(search(BLANK + text.replace(" ", BLANK), self.vocabulary))
        out: list[int] = []
        for k, line in enumerate(text.split("\n")):
            if k:
                out += self.newer.get("\n\n") or self.run("\n\n")
            if not line or "  " in line or line[0] == " " or line[-1] == " ":
                for run in RUNS.findall(("" if k else BLANK) + line.replace(" ", BLANK)):
                    out += search(run, self.vocabulary)
                continue
            words = line.split(" ")
            if k:
                words[0] = "\n" + words[0]
            known = self.newer
            for word in words:
                out += known.get(word) or self.run(word)
                known = self.newer
        return out


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that was encoded as ``ids``."""
    return b"".join(map(vocabulary.decoded.__getitem__, ids))[1:].decode(errors="replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every whole text and decode it again: doc_id, ids, n_ids, exact.

    ``exact`` says that the ids decode to the very text. A null text has null ids and counts as exact;
    an empty one has no ids. Each row gives one row, repeated ones too; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # at most the model file's pieces

    def run(batches):
        encoder = Encoder(shared.value)
        decoded = encoder.vocabulary.decoded
        for block in text_blocks(batches):
            raw, absent = block.data.tobytes(), block.rows.column("text").is_null().to_pylist()
            bounds, rows, exact = block.ends.tolist(), [], []
            for at, to in zip(bounds[:-1], bounds[1:]):
                ids = encoder.encode(raw[at:to].decode())
                exact.append(b"".join(map(decoded.__getitem__, ids))[1:] == raw[at:to])
                rows.append(np.array(ids, np.int32))
            sizes = np.array([len(r) for r in rows], np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), mask=np.append(absent, False))
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), lists, pa.array(sizes), pa.array(exact)],
                                             ["doc_id", "ids", "n_ids", "exact"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, n_ids long, exact boolean")
