"""Lines that several documents share: an index that documents can join and leave.

The index has two parts. Cuckoo filters, one per shard of the line keys, hold every line seen so far in
about two bytes. An exact table of references (which document holds which line) holds only the lines
that a filter reported as seen before: most lines of a collection occur once and never reach it.
Adding documents tests their lines against the filters; deleting documents takes their references and
their lines out again, so lines that were dropped because of them come back.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.blocks import Block, mix, text_blocks, word_bounds, word_hashes
from postlens.llm.cuckoo import CuckooFilter
from postlens.sources.tables import stored
from postlens.llm.sketches import lower_ascii

LEAST_SHARDS = 256
SHARD_LINES = 1 << 26
LEAST_CHARS = 10


class LineIndex(NamedTuple):
    """``filters`` (shard, saved) and exact ``references`` (one, two, doc_id) of lines seen again.

    The number of ``shards`` follows from the lines of the first documents; filters grow with later ones.
    """

    filters: DataFrame
    references: DataFrame
    shards: int


class Lines(NamedTuple):
    """All lines of a block: text, byte bounds, 128-bit key, and whether the key is long enough to count."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    one: np.ndarray
    two: np.ndarray
    counts: np.ndarray


def split_lines(block: Block) -> Lines:
    """Split every text at \\n. A line's key ignores A-Z's case and white space at both ends."""
    data, ends = block.data, block.ends
    feeds = np.flatnonzero(data == 10)
    before = np.searchsorted(feeds, ends)
    sizes = np.diff(before) + 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    feeds = np.append(feeds, len(data))
    at = before[:-1][text] + place
    start = np.where(place == 0, ends[:-1][text], feeds[at - 1] + 1)
    stop = np.where(place == sizes[text] - 1, ends[1:][text], feeds[at])

    opens, closes, _ = word_bounds(data, ends)
    first, last = np.searchsorted(opens, start), np.searchsorted(closes, stop, "right") - 1
    worded = np.flatnonzero(first <= last)
    key_start, key_stop = opens[first[worded]], closes[last[worded]]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = chars[key_stop] - chars[key_start] >= LEAST_CHARS
    worded, key_start, key_stop = worded[long], key_start[long], key_stop[long]
    lowered = lower_ascii(data)
    one, two, counts = (np.zeros(len(text), kind) for kind in (np.uint64, np.uint64, bool))
    one[worded] = word_hashes(lowered, key_start, key_stop)
    two[worded] = word_hashes(lowered, key_start, key_stop, 0xD6E8FEB86659FD93)
    counts[worded] = True
    return Lines(text, start, stop, one, two, counts)


def _references(batches):
    for block in text_blocks(batches):
        lines = split_lines(block)
        own = np.flatnonzero(lines.counts)
        keys = np.stack([lines.text[own].astype(np.uint64), lines.one[own], lines.two[own]])
        keys = keys[:, np.lexsort(keys[::-1])]
        keys = keys[:, np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)])[:keys.shape[1]]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[1].view(np.int64)), pa.array(keys[2].view(np.int64)), block.rows.column("doc_id").take(pa.array(keys[0].astype(np.int64)))],
            ["one", "two", "doc_id"])


def line_references(docs: DataFrame) -> DataFrame:
    """One row (one, two, doc_id) per document and distinct line key of at least ten characters."""
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _references, "one long, two long, doc_id long")


def _keys(batches):
    """Distinct keys per batch, so that a line of very many documents makes few rows."""
    for batch in batches:
        keys = np.stack([batch.column("one").to_numpy(), batch.column("two").to_numpy()])
        keys, counts = np.unique(keys, axis=1, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(keys[1]), pa.array(counts > 1)], ["one", "two", "again"])


SHAPE = "shard int, one long, two long, again boolean, saved binary"


def _through_filters(change):
    """Pass each shard's keys to ``change(filter, keys, again)``: the keys it marks come out, and the filter at the end."""
    names = ["shard", "one", "two", "again", "saved"]

    def run(batches):
        shard, held = None, CuckooFilter()
        closing = lambda: pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                                                      pa.array([False]), pa.array([held.save()], pa.binary())], names)
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(shards[1:] != shards[:-1]) + 1, [len(shards)]]) if len(shards) else [0]
            for at, to in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(at, to - at)
                if shards[at] != shard:
                    if shard is not None:
                        yield closing()
                    shard, held = int(shards[at]), CuckooFilter(part.column("saved")[0].as_py() or b"")
                part = part.filter(part.column("one").is_valid())
                one, two = part.column("one").to_numpy().view(np.uint64), part.column("two").to_numpy().view(np.uint64)
                marked = change(held, mix(one ^ mix(two)), part.column("again").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(part.columns, names).filter(pa.array(marked))
        if shard is not None:
            yield closing()

    return run


def _add(held: CuckooFilter, keys: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Add keys; those seen before, here or earlier, are marked."""
    fresh, counts = np.unique(keys, return_counts=True)
    again = again | held.holds(keys) | np.isin(keys, fresh[counts > 1])
    held.add(fresh[~held.holds(fresh)])
    return again


def _delete(held: CuckooFilter, keys: np.ndarray, again: np.ndarray) -> np.ndarray:
    held.delete(keys)
    return np.zeros(len(keys), bool)


def change_filters(keys: DataFrame, filters: DataFrame | None, shards: int, change) -> DataFrame:
    """Apply ``change`` to the filters of all keys (one, two, again); returns marked keys and all filters, stored."""
    rows = keys.select(F.pmod("one", F.lit(shards)).cast("int").alias("shard"), "one", "two", "again", F.lit(None).cast("binary").alias("saved"))
    if filters:
        none = F.lit(None).cast("long")
        rows = rows.unionByName(filters.select("shard", none.alias("one"), none.alias("two"), F.lit(False).alias("again"), "saved"))
    return stored(rows.repartition("shard").sortWithinPartitions("shard", F.col("saved").isNull()).mapInArrow(_through_filters(change), SHAPE), "line-index")


def add_documents(docs: DataFrame, index: LineIndex | None = None, earlier: DataFrame | None = None) -> LineIndex:
    """Add documents to an index; ``earlier`` are those it already holds, read only for lines seen again."""
    if index and earlier is None:
        raise ValueError("an index can only grow together with the documents it already holds: pass them as earlier")
    new = stored(line_references(docs), "line-index")
    shards = index.shards if index else max(LEAST_SHARDS, new.count() // SHARD_LINES)
    passed = change_filters(new.mapInArrow(_keys, "one long, two long, again boolean"), index and index.filters, shards, _add)
    seen = passed.where("saved is null").select("one", "two")
    if index:
        seen = seen.unionByName(index.references.select("one", "two"))
        new = new.unionByName(line_references(earlier)).unionByName(index.references)
    references = new.join(seen.distinct(), ["one", "two"], "left_semi").distinct() if index else new.join(seen.distinct(), ["one", "two"], "left_semi")
    return LineIndex(passed.where("saved is not null").select("shard", "saved"), stored(references, "line-index"), shards)


def delete_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """Take documents, given with their texts, out of an index.

    Lines that only the filters know leave their filter; others lose these documents' references.
    """
    gone = line_references(docs)
    unique = gone.join(index.references.select("one", "two").distinct(), ["one", "two"], "left_anti").select("one", "two").distinct()
    filters = change_filters(unique.withColumn("again", F.lit(False)), index.filters, index.shards, _delete)
    references = index.references.join(docs.select("doc_id").distinct(), "doc_id", "left_anti").select("one", "two", "doc_id")
    return LineIndex(filters.where("saved is not null").select("shard", "saved"), stored(references, "line-index"), index.shards)


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Drop lines that several documents of the index share, except from the least doc_id holding them.

    Keys ignore the case of A-Z and white space at both ends, and count from ten characters on. Adds
    n_lines, n_dropped and new_text (the other lines, joined by \\n) to the rows' columns and keeps
    their text. A null or empty text is one empty line and comes back empty. Rows without doc_id lose
    nothing; rows that repeat a doc_id are one document.
    """
    first = index.references.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    first = stored(first, "line-index")  # read anew, so that the join below can split a very common line
    drops = index.references.join(first, ["one", "two"]).where("doc_id <> first").groupBy("doc_id").agg(
        F.collect_list("one").alias("drop_one"), F.collect_list("two").alias("drop_two"))
    added = ("drop_one", "drop_two", "n_lines", "n_dropped", "new_text")
    frame = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in added))
    ready = frame.join(drops.withColumnRenamed("doc_id", "drop_id"), F.col("doc_id") == F.col("drop_id"), "left").drop("drop_id")
    ready = ready.select(*(F.col(f"`{c}`") for c in frame.columns), "drop_one", "drop_two")
    schema = frame.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long"), "new_text": F.lit("")}).schema
    return ready.mapInArrow(_drop, schema)


def _drop(batches):
    for block in text_blocks(batches):
        lines, n = split_lines(block), len(block.ends) - 1
        one, two = block.rows.columns[-2:]
        holders = np.repeat(np.arange(n), one.value_lengths().fill_null(0).to_numpy())
        code = lambda text, a, b: mix(a ^ mix(b ^ mix(text.astype(np.uint64))))
        drop = lines.counts & np.isin(code(lines.text, lines.one, lines.two), code(holders, *(x.flatten().to_numpy().view(np.uint64) for x in (one, two))))
        sizes, dropped = np.bincount(lines.text, minlength=n), np.bincount(lines.text[drop], minlength=n)
        starts, raw = np.cumsum(sizes) - sizes, block.data.tobytes()
        texts = []
        for i in range(n):
            if dropped[i]:
                kept = range(starts[i], starts[i] + sizes[i])
                texts.append(b"\n".join(raw[lines.start[k]:lines.stop[k]] for k in kept if not drop[k]))
            else:
                texts.append(raw[block.ends[i]:block.ends[i + 1]])
        yield pa.RecordBatch.from_arrays(
            [*block.rows.columns[:-2], pa.array(sizes), pa.array(dropped), pa.array(texts, pa.binary()).cast(pa.string())],
            [*block.rows.schema.names[:-2], "n_lines", "n_dropped", "new_text"])
