"""From landed documents to packed training sequences, in five stages.

Each stage reads what the one before kept. All but the last return documents with the
columns they came with: texts in a known language, one of each group of exact and then of
near copies, with secrets blanked out; the last packs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costsieve.llm.exact_dedup import exact_duplicates
from costsieve.llm.frames import land, open_session
from costsieve.llm.jobs import read, tokenizer_file
from costsieve.llm.language import UNDETERMINED, identify_languages, language_profiles
from costsieve.llm.near_dedup import near_duplicates
from costsieve.llm.packing import pack_documents
from costsieve.llm.secrets import redact_secrets


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``, which are the smaller side of the join."""
    gone = land(rejected.select(F.col("id").alias("rejected_id")), "rejected")
    return docs.join(gone, docs["doc_id"] == gone["rejected_id"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in a language, i.e. null texts and texts without a letter."""
    open_session(spark)
    profiles = language_profiles(docs.where("text is not null and lang is not null").select("text", "lang"))
    return _without(docs, identify_languages(docs, profiles).where(F.col("lang_pred") == UNDETERMINED))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    open_session(spark)
    return _without(docs, exact_duplicates(docs).where("not kept"))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    open_session(spark)
    return _without(docs, near_duplicates(docs).where("not kept"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document; secrets in its text are replaced and ``n_chars`` follows."""
    open_session(spark)
    cleaned = redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return cleaned.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    open_session(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_similar_texts),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
