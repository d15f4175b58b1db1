"""Licence scan: canonical texts, their digests, and a hash join with known licences.

A text is put into a canonical form in which copies of one licence agree; the digest of the whole form
is the join key. Besides the whole document, each of its lines is looked up as a text of its own, which
finds one-sentence notices. All steps are built-in column expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that count as the same word.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "copyright owner": "copyright holder",
    "noncommercial": "non commercial", "organisation": "organization", "favour": "favor", "whilst": "while",
    "merchantibility": "merchantability", "per cent": "percent", "wilful": "willful", "acknowledgement": "acknowledgment",
}
#: ASCII and Latin-1 signs, and general punctuation: all that is neither a letter nor a digit there.
SEPARATORS = r"[\x00-/:-@\[-`{-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\u2000-\u206F]+"
MOST_BROADCAST_ROWS = 1_000_000
#: How licence texts and notices begin. One may follow its copyright notice on the same line.
OPENINGS = (r"permission (is hereby|to use)|redistribution and use|(dual-?)?licen[cs]ed under|released under|distributed under|available under|"
            r"this (program|library|work|source code|file|software) (is|may)")
COPYRIGHT_LINE = rf"(?im)^[^a-z\n]*(copyright|\(c\)|©)[^a-z\n]*(\(c\)|©|[0-9]{{4}}).*?(?=\b({OPENINGS})\b|$)"


def canonical(text: Column) -> Column:
    """Lower case, without copyright notices and punctuation, equivalent words spelled alike, single blanks."""
    has_line = text.contains("©") | F.lower(text).contains("(c)") | F.lower(text).contains("copyright")
    form = F.lower(F.when(has_line, F.regexp_replace(text, COPYRIGHT_LINE, " ")).otherwise(text))
    form = F.concat(F.lit(" "), F.array_join(F.array_remove(F.split(form, SEPARATORS), ""), " "), F.lit(" "))
    for other, word in SPELLINGS.items():
        form = F.replace(form, F.lit(f" {other} "), F.lit(f" {word} "))
    return F.trim(form)


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Known licences (license_id, text) that a document, or a whole line of it, consists of.

    Returns one row per input row: doc_id, digest (of the canonical whole text), license_id (of the whole
    text, else null) and notices (ids of its lines' licences, sorted, each once). If a licence text has
    several ids, the least counts. Up to a million
    known texts are broadcast, more are joined by a shuffle. A text without a letter or digit, and a null one, has no digest and
    no licence. Other columns are not read.
    """
    nothing = hashlib.sha256(b"").hexdigest()
    digest = lambda text: F.nullif(F.sha2(canonical(text).cast("binary"), 256), F.lit(nothing))
    known = licenses.select(digest(F.col("text")).alias("known"), F.col("license_id").cast("string"))
    known = known.where("known is not null and license_id is not null").groupBy("known").agg(F.min("license_id").alias("found"))

    known = F.broadcast(known) if known.count() <= MOST_BROADCAST_ROWS else known  # some 100 bytes a row

    whole = F.struct(F.lit(True).alias("whole"), F.col("text").alias("part"))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: F.length(x) > 0), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part")))
    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).select(
        "row", "doc_id", F.inline(F.concat(F.array(whole), F.coalesce(lines, F.array().cast("array<struct<whole:boolean,part:string>>")))))
    parts = parts.select("row", "doc_id", "whole", digest(F.col("part")).alias("digest"))
    found = parts.join(known, parts["digest"] == known["known"], "left").where("whole or found is not null")
    each = found.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("digest"), F.max(F.when(F.col("whole"), F.col("found"))).alias("license_id"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("found")))).alias("notices"))
    return each.drop("row")
