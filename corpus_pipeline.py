"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents; the last returns their token ids. :func:`run` applies them
to the ``documents`` table, and each stage's result is written as Parquet before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bpe_codec import decode, encode
from starmart.llm.jobs import MIX_LEVELS, MIX_WEIGHTS, documents, with_domain
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.quality_rules import apply_quality_rules
from starmart.llm.source_mixing import mix, stored
from starmart.llm.token_counts import with_token_counts
from starmart.session import run_dir


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return apply_quality_rules(docs).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that occurred before; those that consist of such runs alone go."""
    left = remove_repeated_lines(docs).where(r"n_removed_lines = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id."""
    return docs.join(near_duplicate_groups(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """About four fifths of all tokens, drawn to the target weights. No document comes twice."""
    counted = stored(with_token_counts(with_domain(docs)), "counted-documents")  # read more than once
    return mix(counted, MIX_LEVELS, MIX_WEIGHTS, F.col("n_tokens"), total_share=0.8).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    encoded = decode(encode(docs))
    return encoded.select("doc_id", "lang", "source", "token_ids", F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pipeline over the documents of a tables folder; stages are stored in the shared checkpoint folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = documents(spark, tables_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
