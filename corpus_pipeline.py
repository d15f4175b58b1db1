"""From raw documents to token ids: identify languages, drop copied lines, near-duplicates and benchmark text, encode.

Each stage is a function ``(spark, docs, folder) -> DataFrame``; its result is written as Parquet and
read again as the next one's documents. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.blocks import documents
from postlens.llm.decontamination import drop_contaminated
from postlens.llm.jobs import held_out, tokenizer_file
from postlens.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from postlens.llm.line_index import add_documents, drop_repeated_lines
from postlens.llm.near_duplicates import near_duplicates
from postlens.llm.pieces import encode_texts, load_vocabulary
from postlens.sources.tables import stored


def columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents in no language: without text, or without a single letter. A missing ``lang`` becomes the predicted one."""
    model = fit_languages(docs.where(~held_out()))
    named = identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    lang = F.coalesce("lang", "lang_pred").alias("lang")
    return named.select(*(lang if c == "lang" else F.col(f"`{c}`") for c in docs.columns))


def drop_copied_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which no word is left."""
    left = drop_repeated_lines(docs, add_documents(docs)).where((F.col("n_dropped") == 0) | F.col("new_text").rlike(r"[^\x09-\x0D ]"))
    text = F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(F.col("new_text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.length("new_text")).cast("long")}
    return left.select(*(changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; of repeated rows, one."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(*columns(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats windows of benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return encode_texts(docs, load_vocabulary(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("language identification", keep_languages),
    ("line deduplication", drop_copied_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-pipeline")
    return docs
