"""Benchmark decontamination: find test items' word windows in training documents.

Everything is DataFrame expressions. Document words are exploded by position inside the scan's stage;
each position's window is hashed and probed against the broadcast table of benchmark windows, and a
hit is confirmed on the words themselves before the row leaves the stage. Only hits, and one row per
document, are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
LEAST_SHARE = 20
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MOST_BROADCAST_BYTES = 64 << 20


def words_of(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters; only A-Z is lower-cased; none for null."""
    parts = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), GAP)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows (window_key, window, size, items) of ``items`` (item_id, text).

    A window is 13 consecutive words; an item of fewer words is one window; one without words has none.
    """
    words = items.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    windows = words.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), WINDOW_WORDS).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items")).select(
        F.xxhash64("window").alias("window_key"), "window", F.size("window").alias("size"), "items")


def covered_words(hits: Column) -> Column:
    """Words inside any of the (at, size) windows of an array."""
    step = lambda seen, hit: F.struct(
        (seen["n"] + F.greatest(hit["at"] + hit["size"] - F.greatest(hit["at"], seen["to"]), F.lit(0))).alias("n"),
        F.greatest(seen["to"], hit["at"] + hit["size"]).alias("to"))
    return F.aggregate(F.sort_array(hits), F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), step, lambda seen: seen["n"].cast("long"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Returns one row per input row: doc_id, n_words, n_hit (words in any window that occurs), n_items
    (items with such windows), items_sha256 (of their ids, sorted as strings and comma-joined) and
    contaminated (hits are at least a twentieth of the words). Null and empty texts have no words. An
    item without an id marks words but is not listed. Other columns are not read.

    The windows are broadcast up to 64 MB; a larger benchmark is joined by a
    shuffle of the documents' windows, without the rest of their texts.
    """
    windows = benchmark_windows(items)
    size, kinds = windows.agg(F.sum(F.octet_length(F.array_join("window", " ")) + 64), F.collect_set("size")).first()
    windows = F.broadcast(windows) if (size or 0) <= MOST_BROADCAST_BYTES else windows
    scan = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), words_of(F.col("text")).alias("words"))
    at = scan.select("row", "doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    spans = at.withColumn("span", F.explode(F.array(*map(F.lit, sorted(kinds))))) if len(kinds) > 1 else at.withColumn("span", F.lit(kinds[0] if kinds else WINDOW_WORDS))
    first = F.coalesce("at", F.lit(0)) == 0
    runs = spans.select("row", "doc_id", "at", F.when(first, F.size("words")).alias("n_words"), F.slice("words", F.col("at") + 1, F.col("span")).alias("run"))
    found = runs.withColumn("run_key", F.xxhash64("run")).join(windows, F.col("run_key") == F.col("window_key"), "left")
    hit = F.coalesce(F.col("run") == F.col("window"), F.lit(False))  # equal keys are confirmed on the words
    found = found.where(hit | first).select("row", "doc_id", "n_words", F.when(hit, F.col("items")).alias("items"), F.when(hit, F.struct("at", "size")).alias("hit"))
    each = found.groupBy("row", "doc_id").agg(F.max("n_words").cast("long").alias("n_words"), covered_words(F.collect_list("hit")).alias("n_hit"),
                                              F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return each.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       ((F.col("n_hit") > 0) & (LEAST_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged; rows without doc_id stay."""
    bad = find_contamination(docs, items).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
