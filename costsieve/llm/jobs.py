"""The text and vector operations applied to the landed tables.

Every job takes ``(spark, data_dir)``, reads whole tables and returns a DataFrame with one
row per document, piece or vector. Texts, spans and id lists stay with the operators;
the jobs report counts and digests that are cheap to compare between runs.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costsieve.llm.bpe import encode_texts
from costsieve.llm.exact_dedup import exact_duplicates
from costsieve.llm.frames import crc_bucket, open_session
from costsieve.llm.language import identify_languages, language_profiles
from costsieve.llm.licenses import scan_licenses
from costsieve.llm.merkle import prove_rows, row_digest
from costsieve.llm.near_dedup import near_duplicates
from costsieve.llm.packing import pack_documents
from costsieve.llm.quality import score_quality
from costsieve.llm.records import read_records, write_records
from costsieve.llm.search import rank_documents
from costsieve.llm.secrets import scan_secrets
from costsieve.llm.toxicity import score_toxicity
from costsieve.llm.vector_dedup import link_vectors

# Scores from here on count as label 1.
LIKELY = 0.7


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return open_session(spark).read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: how many, where, and which licences."""
    notices = F.filter("matches", lambda m: m["notice"])
    places = F.transform(notices, lambda m: m["word"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.size(notices).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(notices).alias("base_labels"), labels(F.col("matches")).alias("labels"), "score")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = encode_texts(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).withColumnRenamed(
        "id", "doc_id")


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding."""
    return link_vectors(read(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is held out of the labels learnt from."""
    held_out = crc_bucket(F.col("doc_id"), 4) == 2
    scored = score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~held_out), "quality")
    return _classified(scored, held_out)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out of the profiles."""
    docs = read(spark, data_dir, "documents")
    held_out = crc_bucket(F.col("doc_id"), 5) == 0
    profiles = language_profiles(docs.where(~held_out & F.col("text").isNotNull() & F.col("lang").isNotNull())
                                 .select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), profiles).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "distance")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its class of near-duplicate texts and whether it stays."""
    return near_duplicates(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of the labels learnt from."""
    held_out = crc_bucket(F.col("doc_id"), 3) == 1
    scored = score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~held_out), "toxic")
    return _classified(scored, held_out)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans."""
    spans = scan_secrets(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return spans.select(
        F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def _classified(scored: DataFrame, held_out: Column) -> DataFrame:
    rest = [c for c in scored.columns if c not in ("id", "score")]
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"), *rest)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    found = rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids as read back from the record files they were written to."""
    index = write_records(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return read_records(index).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents with a proof for each, checked against a copy of the table in
    which the texts of a fifth of the documents were lower-cased."""
    docs = read(spark, data_dir, "documents")
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    claim = F.when(crc_bucket(F.col("doc_id"), 5) == 0, row_digest([*columns, changed]))
    proofs = prove_rows(docs.select(F.col("doc_id").alias("id"), F.col("source").alias("group"),
                                    row_digest([*columns, F.col("text")]).alias("leaf"), claim.alias("claim")))
    return proofs.withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
