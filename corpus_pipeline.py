"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes (spark, docs, data_dir) and
returns a table; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.line_dups import without_repeated_lines
from boxscore.llm.mixing import mixed_documents
from boxscore.llm.near_dups import near_duplicates
from boxscore.llm.packing import pack_documents
from boxscore.llm.scratch import Scratch
from boxscore.llm.tokens import default_tokenizer_path, load_tokenizer
from boxscore.llm.toxicity import fit_toxicity, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose toxicity reaches their language's threshold.

    Null and empty texts stay.  A row goes by its own text, also where others
    have its doc_id.  Only texts are sent to be scored, not whole rows.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    texts = docs.where("text != ''").select(F.xxhash64("doc_id", "text").alias("_row"), "text", "lang")
    scored = with_toxicity(spark, texts, fit_toxicity(spark, docs, labels))
    toxic = Scratch(spark, "toxicity").keep(scored.where("toxic").select("_row").distinct(), "toxic")
    return docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(toxic, "_row", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; leave out documents that
    have nothing else.  Null and empty texts stay as they are."""
    cut = without_repeated_lines(spark, docs)
    cut = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text").cast("long"))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.  Null and empty
    texts are like no other, so they stay."""
    dropped = near_duplicates(spark, docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(Scratch(spark, "near-duplicates").keep(dropped, "dropped"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out documents until sources have their target share.
    Documents without a source are a source of their own."""
    return mixed_documents(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens.  Null and empty texts
    are an end mark alone."""
    return pack_documents(spark, docs, load_tokenizer(default_tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    scratch, table = Scratch(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        table = scratch.keep(stage(spark, table, data_dir), name.replace(" ", "-"))
    return table
