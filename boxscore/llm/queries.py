"""The operators of this package applied to whole tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document,
conversation, piece or search result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.exact_dups import exact_duplicates
from boxscore.llm.lexical import lexical_search
from boxscore.llm.line_dups import without_repeated_lines
from boxscore.llm.mixing import mixing_plan
from boxscore.llm.near_dups import near_duplicates
from boxscore.llm.neighbours import nearest_neighbours
from boxscore.llm.packing import pack_documents
from boxscore.llm.scratch import Scratch
from boxscore.llm.substrings import without_repeated_substrings
from boxscore.llm.token_files import read_token_files, write_token_files
from boxscore.llm.tokens import default_tokenizer_path, load_tokenizer
from boxscore.llm.toxicity import fit_toxicity, with_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(spark, _table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix of all sources takes of every document."""
    plan = mixing_plan(spark, _table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the newest one of the same text."""
    return exact_duplicates(spark, _table(spark, data_dir, "documents"), keep="largest")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that an earlier one already has."""
    cleaned = without_repeated_lines(spark, _table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    pieces = pack_documents(spark, _table(spark, data_dir, "documents"), load_tokenizer(default_tokenizer_path()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' token ids written to token files, and what they hold."""
    path = Scratch(spark, "token-files").path("documents")
    write_token_files(_table(spark, data_dir, "documents"), path, load_tokenizer(default_tokenizer_path()))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(spark, vectors, vectors.where("vec_id % 100 = 0"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = with_toxicity(spark, docs, fit_toxicity(spark, docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of an earlier one."""
    left = without_repeated_substrings(spark, _table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
