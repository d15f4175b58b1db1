"""Jobs of this package over a data folder, each a function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.block_names import exact_duplicates
from postlens.llm.blocks import documents
from postlens.llm.decontamination import find_contamination
from postlens.llm.known_licenses import known_licenses
from postlens.llm.language_id import fit_languages, identify_languages
from postlens.llm.license_scan import find_licenses
from postlens.llm.line_index import add_documents, drop_repeated_lines
from postlens.llm.near_duplicates import near_duplicates
from postlens.llm.passages import repeated_passages
from postlens.llm.pieces import encode_texts, load_vocabulary
from postlens.llm.quality_rules import fit_quality, labelled_texts, score_quality
from postlens.llm.secrets import find_secrets
from postlens.llm.token_trees import edit_trees, load_ranks, mask_personal, token_trees


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and quality verdict of every document, by a classifier fitted on the labels table."""
    docs = documents(spark, root)
    return score_quality(docs, fit_quality(labelled_texts(docs, spark.read.parquet(f"{root}/labels.parquet"))))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, that no language model is trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = documents(spark, root)
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stands for the group."""
    return near_duplicates(documents(spark, root))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents of equal text but for the case of A-Z, and which of them stays."""
    return exact_duplicates(documents(spark, root))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document holds too, as counts and a digest."""
    docs = documents(spark, root).select("doc_id", "text")
    return drop_repeated_lines(docs, add_documents(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("new_text").cast("binary"), 256).alias("kept_sha256"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a 13-word window of a benchmark item."""
    return find_contamination(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, decoded again to prove them exact."""
    return encode_texts(documents(spark, root), load_vocabulary(model or tokenizer_file("piece_bpe_32k.model")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys, long hexadecimal keys and published token formats in every document."""
    return find_secrets(documents(spark, root))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Common licences that a document or one of its lines consists of."""
    texts = [F.struct(F.lit(key).alias("license_id"), F.lit(text).alias("text")) for key, text in known_licenses()]
    return find_licenses(documents(spark, root), spark.range(1).select(F.inline(F.array(*texts))))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages(documents(spark, root))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, before and after e-mail addresses and telephone numbers are masked.

    The second count follows from the first one's trees; n_encoded characters are encoded again.
    """
    ranks = load_ranks(vocabulary or tokenizer_file("byte_bpe_50k.tiktoken"))
    masked = edit_trees(token_trees(documents(spark, root), ranks), mask_personal, ranks)
    return masked.select("doc_id", F.col("n_before").alias("n_tokens"), F.col("tokens")[1].cast("long").alias("n_tokens_masked"), "n_edits", "n_encoded")
