"""Token counts that follow edits: a segment tree of pre-token sums per document.

A byte-pair tokenizer first cuts a text into pre-tokens and encodes each alone, so a text's count is
their sum. A document's tree has runs of pre-tokens as leaves, with their characters and tokens, and
the sums above them. An edit re-encodes the leaves that it touches, from a few characters before it
until the old and new cuts agree again, and updates the sums on the way up.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.blocks import text_blocks

#: The cuts of the byte-level vocabularies: endings, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 32
#: A cut depends on at most this many characters behind it.
LOOKAHEAD = 3
MOST_REMEMBERED = 200_000

Edit = tuple[int, int, str]


class Counter:
    """Tokens of single pre-tokens; frequent ones are remembered in two generations of bounded size."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cut = regex.compile(PATTERN)
        self.newer: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def count(self, piece: str) -> int:
        tokens = self.older.get(piece) or len(self.encoding.encode_ordinary(piece))
        if len(piece) <= 64:
            if len(self.newer) >= MOST_REMEMBERED:
                self.newer, self.older = {}, self.newer
            self.newer[piece] = tokens
        return tokens

    def total(self, pieces: list[str]) -> int:
        return sum(self.newer.get(p) or self.count(p) for p in pieces)


class TokenTree:
    """Sums of characters and tokens in heap order: node k has children 2k and 2k + 1, leaves come last."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, text: str, counter: Counter) -> TokenTree:
        pieces = counter.cut.findall(text)
        runs = [pieces[k:k + LEAF] for k in range(0, len(pieces), LEAF)]
        size = 1 << max(0, len(runs) - 1).bit_length()
        sums = []
        for leaves in ([len("".join(run)) for run in runs], [counter.total(run) for run in runs]):
            heap = [0] * size + leaves + [0] * (size - len(leaves))
            for k in range(size - 1, 0, -1):
                heap[k] = heap[2 * k] + heap[2 * k + 1]
            sums.append(heap)
        return cls(*sums)

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one, and the leaf's first character."""
        node, start, size = 1, 0, len(self.chars) // 2
        while node < size:
            node *= 2
            if char - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and update the sums above it."""
        chars, tokens = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += chars
            self.tokens[leaf] += tokens
            leaf //= 2

    def edit(self, text: str, edit: Edit, counter: Counter) -> tuple[str, int]:
        """Replace text[start:stop]; returns the new text and how many characters were encoded again."""
        start, stop, other = edit
        new, shift = text[:start] + other + text[stop:], len(other) - (stop - start)
        leaf, begin = self.leaf_at(max(0, start - LOOKAHEAD))
        end, old_end, last, pieces = begin, begin + self.chars[leaf], leaf, []
        cuts = counter.cut.finditer(new, begin)
        while True:
            while old_end + shift < max(end, start + len(other)) or old_end < stop:
                if last + 1 == len(self.chars):
                    break
                last += 1
                old_end += self.chars[last]
            if end == old_end + shift and old_end >= stop:
                break
            piece = next(cuts, None)
            if piece is None:
                last = len(self.chars) - 1
                break
            pieces.append(piece[0])
            end = piece.end()
        for k in range(leaf + 1, last + 1):
            if self.chars[k]:
                self.put(k, 0, 0)
        self.put(leaf, end - begin, counter.total(pieces))
        return new, end - begin


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 piece and its rank per line, on the driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


TREE = "chars array<int>, tokens array<int>"


def token_trees(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Each row's doc_id and text with its tree (chars, tokens); tokens[1] is the text's count.

    A null or empty text has a tree of one empty leaf. Each row gives one row; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # at most the vocabulary file's entries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for block in text_blocks(batches):
            trees = [TokenTree.build(t or "", counter) for t in block.rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*block.rows.columns, lists([t.chars for t in trees]), lists([t.tokens for t in trees])],
                                             ["doc_id", "text", "chars", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, text string, " + TREE)


def lists(rows: list[list[int]]) -> pa.Array:
    return pa.array(rows, pa.list_(pa.int32()))


def edit_trees(trees: DataFrame, edits: Callable[[str], list[Edit]], ranks: dict[bytes, int]) -> DataFrame:
    """Apply edits to texts and bring their trees up to date.

    ``edits`` gives a text's changes (start, stop, new text) in characters, in order and without
    overlap. Returns the rows of ``trees`` with the new text and tree, n_before (the tokens
    so far), n_edits, and n_encoded, the characters that had to
    be encoded again. A null text has no edits and stays null.
    """
    shared = trees.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for block in text_blocks(batches):
            texts, chars, tokens = (block.rows.column(c).to_pylist() for c in ("text", "chars", "tokens"))
            made, encoded = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            before = pa.array([t[1] for t in tokens], pa.int64())
            for i, text in enumerate(texts):
                todo = edits(text) if text else []
                tree = TokenTree(chars[i], tokens[i])
                for edit in reversed(todo):  # from the end, so that earlier places stay right
                    texts[i], count = tree.edit(texts[i], edit, counter)
                    encoded[i] += count
                made[i] = len(todo)
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(texts, pa.string()), lists(chars), lists(tokens), before, pa.array(made), pa.array(encoded)],
                                             ["doc_id", "text", "chars", "tokens", "n_before", "n_edits", "n_encoded"])

    return trees.select("doc_id", "text", "chars", "tokens").mapInArrow(run, f"doc_id long, text string, {TREE}, n_before long, n_edits long, n_encoded long")


PERSONAL = regex.compile(r"(?P<mail>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)|(?P<phone>\+?\d[\d ()-]{7,}\d)")


def mask_personal(text: str) -> list[Edit]:
    """Edits that replace e-mail addresses and telephone numbers by a word in brackets."""
    if "@" not in text and not any(c in text for c in "0123456789"):
        return []
    return [(m.start(), m.end(), f"[{m.lastgroup}]") for m in PERSONAL.finditer(text)]
