"""Clean a corpus and pack it for training, stage by stage.

Each stage takes the session, the documents that the stage before has kept and
the folder of tables, and returns a DataFrame; it is stored as Parquet and read
back before the next one starts. All stages but the last return documents with
the columns of the input.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakestrata.llm.common import read_table, stored_table
from lakestrata.llm.exact_copies import drop_copies
from lakestrata.llm.packing import pack_documents
from lakestrata.llm.personal_data import mask_personal_data, train_field
from lakestrata.llm.similar_documents import keep_one_of_similar
from lakestrata.llm.toxicity import drop_toxic, train_toxicity


def _small_batches(spark: SparkSession) -> None:
    """Let Python workers take 1,000 whole texts at a time; ten times as many can fill an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    _small_batches(spark)
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    _small_batches(spark)
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    _small_batches(spark)
    return keep_one_of_similar(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    _small_batches(spark)
    return mask_personal_data(docs, train_field(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    _small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_table(stage(spark, docs, sf_dir), name)
    return docs
