"""One job for each training-data operator, over the whole table it is meant for.

Every function takes a session and the folder of tables (``<name>.parquet``)
and returns a DataFrame. Tokenizer files come from ``tokenizers``, by default
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import (byte_pairs, exact_copies, main_text, nearest_vectors, packing, paragraph_hashes, personal_data,
                            quality, repeated_passages, similar_documents, spelling_variants, token_alignment, toxicity)
from lakestrata.llm.common import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.train_labeller(pages))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    labelled = exact_copies.label_copies(read_table(spark, folder, "documents"))
    return labelled.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def closest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return nearest_vectors.nearest_vectors(read_table(spark, folder, "embeddings"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the smallest id that links of similar texts lead to."""
    return similar_documents.similar_documents(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and digest of what they decode to."""
    encoded = byte_pairs.encode_documents(read_table(spark, folder, "documents"),
                                          _tokenizer("byte_bpe_50k.tiktoken", tokenizers))
    return byte_pairs.sha256_of_texts(encoded)


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and the digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, read_table(spark, folder, "labels")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_field(docs))
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good the text of every document is, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, quality.train_quality(docs, read_table(spark, folder, "labels")))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual the pairs are that end together."""
    aligned = token_alignment.align_documents(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers),
                                              _tokenizer("piece_bpe_32k.model", tokenizers))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every longer word of the documents with the more usual spelling that it stands for."""
    return spelling_variants.spelling_variants(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    marked = paragraph_hashes.fingerprint_documents(read_table(spark, folder, "documents"))
    return marked.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")
