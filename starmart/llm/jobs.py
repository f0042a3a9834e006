"""Jobs that apply the operators to a folder of corpus tables.

Each takes a Spark session and the folder holding ``documents``, ``labels``,
``benchmark`` and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import leaked_items
from starmart.llm.licenses import license_paragraphs
from starmart.llm.mixing import mix_sources
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.packing import pack, token_pieces
from starmart.llm.paragraph_duplicates import repeated_passages
from starmart.llm.quality_model import quality_scores
from starmart.llm.repetition import repetition_rules
from starmart.llm.resampling import importance_sample
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.toxicity import toxicity_scores
from starmart.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """Whether a document is kept from learning: a fifth of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _learnt(labels: DataFrame, name: str) -> DataFrame:
    return labels.where(~_held_out()).select("doc_id", F.col(name).alias("label"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word runs."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), threshold=0.8, shingle_words=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files in the shared folder; what is returned is read from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_token_files(_table(spark, folder, "documents"), new_run_dir(spark, "tokens"), tokenizer, end_id=1)
    return read_token_files(index)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether it passes the rules on them."""
    return repetition_rules(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of good quality, learnt from four fifths of the labels."""
    scores = quality_scores(_table(spark, folder, "documents"), _learnt(_table(spark, folder, "labels"), "quality"))
    return scores.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic, learnt from four fifths of the labels."""
    scores = toxicity_scores(_table(spark, folder, "documents"), _learnt(_table(spark, folder, "labels"), "toxic"))
    return scores.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of documents that repeat a passage of an earlier document."""
    return repeated_passages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, copied or paraphrased."""
    return leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_key")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in documents, with the family each names."""
    return license_paragraphs(_table(spark, folder, "documents"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of all documents drawn for reading like the benchmark's texts, among all with their scores."""
    sample = importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=5)
    return sample.drop("text_key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(_table(spark, folder, "documents"), tokenizer, end_id=0, capacity=2048)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 2048)
