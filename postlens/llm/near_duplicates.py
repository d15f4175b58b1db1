"""Near-duplicate documents: sketched word shingles, banding, and exact verification.

1. Every text gets a similarity sketch whose coordinates fill in rounds (``sketches.fill_bins``).
   Texts with the same words form one class, and from here on only classes are compared.
2. Classes that share a band key go to one family (connected components of a star per key). Similar
   texts share a key with a probability of over 0.99999, so they meet in a family.
3. Inside a family the full shingle sets decide. A search spreads from text to text and compares each
   only with those not yet reached; sets are compared in numpy, so no table of pairs arises.
4. A family of more shingles than one task should hold is split into blocks. Texts outside their
   family's largest group then travel to the family's other blocks, until no link can be missing. They
   travel in parties of a block's size, each of which meets a block in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.blocks import text_blocks
from postlens.operators.graph import components
from postlens.sources.tables import stored
from postlens.llm.sketches import band_keys, fill_bins, shingle_sets

SHINGLE_WORDS = 5
PERCENT = 75
BLOCK_SHINGLES = 1 << 18


def _sketched(batches):
    for block in text_blocks(batches):
        hashes, bounds, one, two = shingle_sets(block, SHINGLE_WORDS)
        keys = band_keys(fill_bins(hashes, bounds))
        offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1])
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
             pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], ["doc_id", "n_shingles", "one", "two", "bands"])


def _sets(batches):
    for block in text_blocks(batches):
        hashes, bounds, *_ = shingle_sets(block, SHINGLE_WORDS)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([*block.rows.columns[:-1], lists], [*block.rows.schema.names[:-1], "shingles"])


def linked_groups(sets: list[np.ndarray], group: np.ndarray, asking: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Spread ``group`` labels (indices) over links between sets; returns the new labels.

    Sets of one label count as linked already. Only pairs in which ``asking`` holds for at least one
    set are compared. A link needs 100 x |common| >= percent x |union|; a set whose shingles are
    mostly its own cannot have one and is left out at once.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    common = np.add.reduceat((np.bincount(codes) > 1)[codes].astype(np.int64), bounds[:-1])
    able = 100 * common >= percent * sizes
    labels, marked = group.copy(), np.zeros(int(codes.max()) + 1, bool)
    waiting = np.flatnonzero(able)
    while len(waiting):  # one more group of linked sets
        queue, reached = [int(waiting[0])], labels[waiting[0]]
        while queue:
            at = queue.pop()
            mates = waiting[labels[waiting] == labels[at]]
            if len(mates):
                labels[mates] = reached
                queue.extend(int(x) for x in mates if x != at)
                waiting = np.setdiff1d(waiting, mates, assume_unique=True)
            near = waiting if asking[at] else waiting[asking[waiting]]
            near = near[(percent * sizes[near] <= 100 * common[at]) & (percent * sizes[at] <= 100 * common[near])]
            if not len(near):
                continue
            own = codes[bounds[at]:bounds[at + 1]]
            marked[own] = True
            counts = sizes[near]
            starts = np.cumsum(counts) - counts
            inside = marked[codes[np.arange(int(counts.sum())) + np.repeat(bounds[near] - starts, counts)]]
            shared = np.add.reduceat(inside.astype(np.int64), starts)
            marked[own] = False
            for label in np.unique(labels[near[100 * shared >= percent * (sizes[at] + counts - shared)]]):
                mates = waiting[labels[waiting] == label]
                labels[labels == label] = reached
                queue.extend(int(x) for x in mates)
                waiting = np.setdiff1d(waiting, mates, assume_unique=True)
    return labels


def _link(part: pd.DataFrame) -> pd.DataFrame:
    """Links that join the groups of one block, as (node, root) rows; a group's root is its least."""
    part = part.sort_values("root", kind="stable").reset_index(drop=True)
    first, group = np.unique(part["root"], return_inverse=True)
    labels = linked_groups(list(part["shingles"]), group, part["asking"].to_numpy())
    least = pd.Series(first[group]).groupby(labels).transform("min")
    return pd.DataFrame({"node": part["root"], "root": least})[lambda x: x["node"] != x["root"]].drop_duplicates()


def meetings(rows: DataFrame, travels: Column) -> DataFrame:
    """Bring the texts that travel to all other blocks of their family: (family, block, party, shingles, root, asking).

    However many travel, a party and the block that it meets hold about two blocks' shingles together.
    """
    rows = rows.withColumn("asking", travels)
    parties = rows.where("asking").groupBy("family").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("parties"))
    rows = rows.join(parties, "family")
    shape = ("family", "block", "party", "shingles", "root", "asking")
    at_home = rows.withColumns({"party": F.explode(F.sequence(F.lit(0), F.col("parties") - 1)), "asking": F.lit(False)})
    away = rows.where("asking").withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("`to` <> block")
    away = away.withColumns({"block": F.col("to").cast("int"), "party": F.pmod(F.xxhash64("node", F.lit(1)), "parties").cast("int")})
    return at_home.select(*shape).unionByName(away.select(*shape))


def link_classes(sets: DataFrame) -> DataFrame:
    """Components of the texts in ``sets`` (family, node, block, blocks, shingles): (node, root)."""
    link = lambda rows: rows.groupBy("family", "block", "party").applyInPandas(_link, "node long, root long")
    links = stored(link(sets.select("family", "block", F.lit(0).alias("party"), "shingles", F.col("node").alias("root"), F.lit(True).alias("asking"))), "near-duplicates")
    split = sets.where("blocks > 1")
    if split.isEmpty():
        return components(links)
    for everyone in (False, True):
        roots = components(links)
        rows = split.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        sizes = rows.groupBy("family", "root").agg(F.count("*").alias("members"))
        largest = sizes.groupBy("family").agg(F.max_by("root", F.struct("members", "root")).alias("largest"))
        rows = rows.join(largest, "family")
        travels = F.col("root") != F.col("largest") if everyone else F.col("node") == F.col("root")
        new = link(meetings(rows, travels))
        links = stored(links.unionByName(new), "near-duplicates")
    return components(links)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by 5-word shingle sets of Jaccard similarity 0.75 or more.

    Returns one row per input row: doc_id, n_shingles (of the whole text), component_id (the least
    doc_id that links reach) and kept (doc_id = component_id). Words are parted by white space and A-Z
    is lower-cased; a text of fewer than five words is one shingle. Texts without words, and null
    texts, are linked with nothing. A row without doc_id has no component and is kept. Rows that repeat
    a doc_id are judged each by its own text. Other columns are not read.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(source.mapInArrow(_sketched, "doc_id long, n_shingles long, one long, two long, bands array<long>"), "near-duplicates")
    texts = rows.where("n_shingles > 0 and doc_id is not null")
    classes = stored(texts.groupBy("one", "two").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles")), "near-duplicates")

    keyed = texts.join(classes.select("one", "two", F.col("node").alias("doc_id")), ["one", "two", "doc_id"], "left_semi").select(
        F.col("doc_id").alias("node"), F.explode("bands").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("key", "hub")
    families = components(keyed.join(hubs, "key").select("node", "hub")).withColumnRenamed("root", "family")
    families = families.join(classes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node")
    sizes = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    families = families.join(sizes, "family").select("family", "node", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    sets = source.join(families, source["doc_id"] == families["node"]).select("family", "node", "blocks", "block", "text").mapInArrow(
        _sets, "family long, node long, blocks int, block int, shingles array<long>")
    roots = link_classes(stored(sets.where(F.size("shingles") > 0), "near-duplicates"))

    named = classes.select("one", "two", "node").join(roots, "node", "left").select("one", "two", F.coalesce("root", "node").alias("component"))
    linked = texts.select("doc_id", "n_shingles", "one", "two").join(named, ["one", "two"]).select("doc_id", "n_shingles", "component")
    alone = rows.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component"))
    return linked.unionByName(alone).select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                                            F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"))
