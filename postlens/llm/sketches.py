"""Word shingles and their similarity sketches, from Arrow batches of texts."""

from __future__ import annotations

import numpy as np

from postlens.llm.blocks import Block, mix, run_hashes, runs_inside, word_bounds, word_hashes

COORDINATES = 128
BAND_ROWS = 4
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def shingle_sets(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as hashes, and a hash of each text's whole word sequence.

    Returns the hashes in order of text and hash, each text's slice bounds among them, and two 64-bit
    hashes per text of all its words. A text with fewer than ``length`` words has them all as its one
    shingle; a text without words has none.
    """
    data = lower_ascii(block.data)
    starts, stops, first = word_bounds(data, block.ends)
    words, counts = word_hashes(data, starts, stops), np.diff(first)
    runs, text = runs_inside(first, length)
    place = np.arange(len(words)) - np.repeat(first[:-1], counts)
    salted = [mix(words + mix(place.astype(np.uint64) + np.uint64(k << 40))) for k in (1, 2)]
    whole = [np.concatenate([[np.uint64(0)], np.cumsum(s, dtype=np.uint64)]) for s in salted]
    whole = [mix(s[first[1:]] - s[first[:-1]] + counts.astype(np.uint64)) for s in whole]
    short = np.flatnonzero((counts > 0) & (counts < length))
    hashes = np.concatenate([run_hashes(words, length)[runs], whole[0][short]])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(counts) + 1)), whole[0], whole[1]


def fill_bins(hashes: np.ndarray, bounds: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """Similarity sketches (texts, size) of the sets hashes[bounds[i]:bounds[i + 1]].

    In round k each element falls into one random bin with the value k + a random fraction, and a bin
    keeps its least value. Rounds go on while a set has an empty bin. From round ``size`` on, all
    elements fall into one bin, the next of them each round, so that every bin fills after at most
    2 x size rounds. Two sets agree in a bin with a probability equal to their Jaccard similarity.
    """
    n = len(bounds) - 1
    out = np.full(n * size, EMPTY)
    live = np.flatnonzero(np.diff(bounds))
    for k in range(2 * size):
        if not len(live):
            break
        counts = np.diff(bounds)[live]
        at = np.arange(int(counts.sum())) + np.repeat(bounds[live] - np.cumsum(counts) + counts, counts)
        value = mix(hashes[at] + mix(np.full(1, k + 1, np.uint64)))
        bins = (value % np.uint64(size)).astype(np.int64) if k < size else k - size
        np.minimum.at(out, np.repeat(live, counts) * size + bins, (value >> np.uint64(9)) + np.uint64(k << 55))
        live = live[(out.reshape(n, size)[live] == EMPTY).any(1)]
    return out.reshape(n, size)


def band_keys(sketches: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates; keys of different bands differ."""
    n, size = sketches.shape
    keys = np.zeros((n, size // rows), np.uint64)
    keys += mix(np.arange(size // rows, dtype=np.uint64) + np.uint64(77))
    for k in range(rows):
        keys = mix(keys + sketches[:, k::rows][:, :size // rows])
    return keys.view(np.int64)
