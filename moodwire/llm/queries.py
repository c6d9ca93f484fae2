"""Training-data jobs as functions of (spark, folder of saved tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm import (alignment, embedding_duplicates, fill_in_middle, language, near_duplicates, nearest, packing,
                          private_data, quality, repeats, sharding, token_digests)
from moodwire.sources.tables import read_table


def _ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding among all others."""
    return nearest.top_k(read_table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from the labels of two thirds of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.recognised")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    return token_digests.encoded_digests(read_table(spark, sf_dir, "documents"), _ranks_path()) \
        .withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Each document's shard, place in it, and shard once there is one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), shards)) \
        .withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), shards + 1))
    return sharding.with_slots(dealt, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and the verdict on each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge(docs, quality.learn_references(docs)).select("doc_id", "quality.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near-copies on word pairs, of which the smallest id stays."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"), words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"),
                         (F.col("id") == F.col("group")).alias("kept"))


def document_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = private_data.find_private(docs, private_data.learn_identifiers(docs))
    spans = F.col("private")

    def count(kind: int):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter(spans, lambda s: s["kind"] < 4)
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(private_data.KINDS)],
                        F.sha2(private_data.described(fixed).cast("binary"), 256).alias("base_sha256"),
                        private_data.described(spans).alias("spans"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' tokens in sequences of up to 2048."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), _ranks_path())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occurred earlier in the corpus."""
    left = repeats.without_repeats(read_table(spark, sf_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the output and of the text rebuilt from it."""
    form, output = F.col("form"), F.col("output")
    made = fill_in_middle.fill_in_middle(read_table(spark, sf_dir, "documents"))
    return made.withColumn("parts", fill_in_middle.parts(output, form)).select(
        F.col("id").alias("doc_id"), "n", "form", F.length("parts.prefix").cast("long").alias("prefix_chars"),
        F.length("parts.middle").cast("long").alias("middle_chars"), F.sha2(output.cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(output, form).cast("binary"), 256).alias("restored_sha256"))


def aligned_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary meet in each document, weighed by corpus-wide counts."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    blocks = alignment.aligned_blocks(read_table(spark, sf_dir, "documents"), _ranks_path(), pieces)
    return alignment.document_links(blocks, alignment.pair_counts(blocks)).withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's near-duplicates of the same label, and their group, of which the smallest id stays."""
    groups = embedding_duplicates.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("group").alias("component_id"),
                         (F.col("id") == F.col("group")).alias("kept"))
