"""Arrow batches of texts as flat byte buffers, in blocks of bounded size.

The byte-level operators of this package run numpy over one long buffer instead of over one text
at a time. A block holds whole texts; only a single text longer than the bound makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 2 << 20

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[ord(c) for c in BLANKS]] = True


class Block(NamedTuple):
    """Rows of one Arrow batch with their texts' UTF-8 bytes; text i is data[ends[i]:ends[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    ends: np.ndarray


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``most`` text bytes; a null text has no bytes."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
            yield Block(batch.slice(at, to - at), data[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
            at = to


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in a buffer, and the index of each text's first word.

    The last array has one more entry than there are texts, so text i has words first[i]:first[i + 1].
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_BLANK[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = ends[(ends > 0) & (ends < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # one text's last word touches the next one's first
    opens[cuts] = closes[cuts] = True
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes), np.searchsorted(starts, ends)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of each non-empty slice of bytes: a polynomial in an odd base, then mixed."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = stops - starts
    shift = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(shift, sizes)
    letters = data[np.repeat(starts, sizes) + place].astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(int(sizes.max()), base, np.uint64))
    return mix(np.add.reduceat(letters * powers[place], shift))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive words, by its first word's index."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return mix(out)


def runs_inside(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs that stay within one text, and the text of each."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first[text], text
