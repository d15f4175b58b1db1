"""Exact duplicates by naming blocks: each text gets one integer name, which only equal texts share.

Texts are cut into blocks of a fixed number of bytes. All blocks are sorted together, and a block's place
among the distinct ones is its name. Then two adjacent names of a text become a pair, pairs are sorted and
named in the same way, and so on until each text has a single name. No two different texts can share one,
since names come from comparing contents and not from hashes.

Blocks are sorted by digest first, so that Spark can choose the sort's ranges from short samples. The order
ends with a row's own number, so rows that hold the same block spread over as many tasks as any others. A
block's bytes are shuffled once; all later steps handle integers.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.sources.tables import stored

BLOCK_BYTES = 4096
#: Bytes of a key that ranges are chosen by: the digest before a block, or a whole pair of names.
KEY_START = 64


def text_blocks(docs: DataFrame, text: str, size: int) -> DataFrame:
    """(row, at, size, doc_id, text_sha256, key): the blocks of each text in which A-Z are lower-cased, each after its digest.

    An empty or null text is one empty block. ``doc_id`` and the digest stand only in a text's first block.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase).cast("binary")
    rows = docs.select("doc_id", lower.alias("data")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "data")
    rows = rows.select("row", "doc_id", F.inline(F.array(F.struct("data", F.sha2("data", 256).alias("digest")))))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("data") - 1, F.lit(0)), F.lit(size))
    cut = rows.select("row", "doc_id", "digest", F.size(starts).cast("long").alias("size"),
                      F.posexplode(F.transform(starts, lambda i: F.substring(F.col("data"), i + 1, F.lit(size)))).alias("at", "key"))
    first, key = F.col("at") == 0, F.concat(F.sha2("key", 256).cast("binary"), "key")
    return cut.select("row", F.col("at").cast("long").alias("at"), "size", F.when(first, F.col("doc_id")).alias("doc_id"),
                      F.when(first, F.col("digest")).alias("text_sha256"), key.alias("key"))


def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct keys of one sorted partition from 1, in place of the keys.

    A last row without ``row`` holds the partition's first and last key and how many there are.
    """
    part, first, last, count = TaskContext.get().partitionId(), None, None, 0
    for batch in batches:
        keys = batch.column("key")
        if not len(keys):
            continue
        opens = np.ones(len(keys), np.int64)
        opens[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        opens[0] = keys[0].as_py() != last
        starts = pc.binary_slice(keys, 0, KEY_START)
        if (pc.equal(starts[1:], starts[:-1]).to_numpy(zero_copy_only=False) & (opens[1:] > 0)).any():
            raise ValueError("two different blocks have the same digest")
        place = count + np.cumsum(opens)
        first, last, count = keys[0].as_py() if first is None else first, keys[-1].as_py(), int(place[-1])
        others = [batch.column(c) for c in ("row", "at", "size", "doc_id", "text_sha256")]
        none = pa.nulls(len(keys), pa.binary())
        yield pa.record_batch([*others, pa.array(np.full(len(keys), part, np.int32)), pa.array(place), none, none], COLUMNS)
    if first is not None:
        yield pa.record_batch([*(pa.nulls(1, c.type) for c in others), pa.array([part], pa.int32()), pa.array([count]),
                               pa.array([first], pa.binary()), pa.array([last], pa.binary())], COLUMNS)


COLUMNS = ["row", "at", "size", "doc_id", "text_sha256", "part", "place", "first", "last"]


def name_keys(rows: DataFrame) -> DataFrame:
    """Replace ``key`` by ``name``, the place of the key among the distinct keys of all rows.

    Each partition of the sorted rows numbers its own keys. What comes before a partition is added
    afterwards, from one row for each partition; a key that runs on into the next one counts once.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()
    placed = stored(rows.repartitionByRange(F.substring("key", 1, KEY_START), "row", "at").sortWithinPartitions("key").mapInArrow(
        places, f"row long, at long, size long, doc_id {kind}, text_sha256 string, part int, place long, first binary, last binary"), "block-names")
    in_order = Window.orderBy("part")
    runs_on = F.coalesce((F.lag("last").over(in_order) == F.col("first")).cast("long"), F.lit(0))
    ends = placed.where("row is null").select("part", "place", runs_on.alias("runs_on"))
    before = ends.select("part", (F.sum(F.col("place") - F.col("runs_on")).over(in_order) - F.col("place")).alias("before"))
    named = placed.where("row is not null").join(F.broadcast(before), "part")
    return named.select("row", "at", "size", "doc_id", "text_sha256", (F.col("before") + F.col("place")).alias("name"))


def adjacent_pairs(named: DataFrame) -> DataFrame:
    """The names of texts that have several, in pairs; an odd last one is paired with 0, which names nothing."""
    even = F.col("at") % 2 == 0
    pairs = named.where("size > 1").groupBy("row", F.shiftright("at", 1).alias("at")).agg(
        F.ceil(F.max("size") / 2).alias("size"), F.max("doc_id").alias("doc_id"), F.max("text_sha256").alias("text_sha256"),
        F.max(F.when(even, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(0)).alias("right"))
    return pairs.select("row", "at", "size", "doc_id", "text_sha256", F.concat_ws(" ", "left", "right").cast("binary").alias("key"))


def text_names(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, doc_id, text_sha256, level, name) of every row: (level, name) is the same for equal texts only.

    ``level`` counts how often names were paired, and so depends on the text's length alone.
    """
    named, level, found = name_keys(text_blocks(docs, text, block_bytes)), 0, []
    most = named.agg(F.max("size")).first()[0] or 0
    while True:
        found.append(named.where("size = 1").select("row", "doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        if most <= 1:
            break
        named, level, most = name_keys(adjacent_pairs(named)), level + 1, (most + 1) // 2
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def exact_duplicates(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row's group of equal texts: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal if they are identical once A-Z are lower-cased; a null text equals an empty one. The row
    with the greatest ``doc_id`` stays. If that id is repeated within a group, one of its rows stays; a null
    id is less than any other. Only ``doc_id`` and ``text`` are read. An empty table gives no rows.
    """
    names = text_names(docs, text, block_bytes)
    groups = names.groupBy("level", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups, "block-names")  # the join below can then split a large group
    return names.join(groups, ["level", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
