"""Clean a document corpus and pack it into training sequences.

Stages run one after the other. Each reads the rows that the one before it
wrote, and returns them with the same columns; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import new_work_dir
from moodwire.llm.near_duplicates import near_duplicate_groups
from moodwire.llm.packing import pack_documents
from moodwire.llm.private_data import find_private, learn_identifiers, masked
from moodwire.llm.quality import judge, learn_references
from moodwire.llm.repeats import as_text, numbered, without_repeats
from moodwire.operators.frames import where_computed


def _kept_whole(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct ``row`` beside the columns that a stage reads, so that what it adds can't replace a column."""
    return docs.select(F.struct("*").alias("row"), *[F.col(c) for c in ("doc_id", "text", "lang") if c in docs.columns])


def _with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The columns of ``row`` in their order with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[(new[c] if c in new else F.col("row").getField(c)).alias(c) for c in rows.schema["row"].dataType.names])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return where_computed(judge(_kept_whole(docs), learn_references(docs)), F.col("quality.kept")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id.

    Of several equal rows one stays. A row without an id is no copy of another, and stays.
    """
    rows = numbered(_kept_whole(docs))
    copies = near_duplicate_groups(rows, "_row").where(F.col("id") != F.col("group")).select(F.col("id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that occurred earlier; documents with nothing else go.

    Characters that a cut has left incomplete go, too.
    """
    rows = numbered(_kept_whole(docs))
    left = without_repeats(rows, "_row").where("n_removed > 0").select(
        F.col("id").alias("_row"), as_text(F.col("kept")).alias("_left"))
    joined = rows.select("_row", "row").join(left, "_row", "left")
    return _with_text(joined.where("_left is null or trim(_left) != ''"), F.coalesce("_left", "row.text"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    found = find_private(_kept_whole(docs), learn_identifiers(docs)).withColumn("clean", masked(F.col("text"), F.col("private")))
    return _with_text(found, F.col("clean"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 2048 tokens, one row for each piece of a document."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of ``documents``; each stage's rows are written below the checkpoint folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
