"""The corpus operators applied to the ``documents`` table of a tables folder, one result row per document or draw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bpe_codec import decode, encode
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.personal_data import find_personal_data
from starmart.llm.quality_model import fit, score
from starmart.llm.quality_rules import apply_quality_rules
from starmart.llm.secret_scan import find_secrets
from starmart.llm.shingle_join import shingle_groups
from starmart.llm.source_mixing import mix, stored
from starmart.llm.term_search import search
from starmart.llm.token_alignment import align_tokens, with_link_counts
from starmart.llm.token_counts import with_token_counts

# How a training mix weighs long texts against shorter ones, and English against each other language.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"long": 2.0, "short": 1.0}, "lang": {"en": 3.0}}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with their domain for mixing: long texts (5,000 characters or more) or short ones."""
    return docs.withColumn("domain", F.when(F.char_length("text") >= 5000, "long").otherwise("short"))


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 512 tokens."""
    counted = with_token_counts(documents(spark, tables_dir).select("doc_id", "text"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = encode(documents(spark, tables_dir).select("doc_id", "text")).drop("text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode(encoded).select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digest(ids).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for a mix as large as the corpus in tokens, in up to three epochs, with domain, language and source."""
    docs = with_domain(documents(spark, tables_dir)).select("doc_id", "text", *MIX_LEVELS)
    counted = stored(with_token_counts(docs).drop("text"), "counted-documents")  # read more than once
    return mix(counted, MIX_LEVELS, MIX_WEIGHTS, F.col("n_tokens"), epochs=3)


def dedupe_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that an earlier place has, and how many lines went."""
    return remove_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = apply_quality_rules(documents(spark, tables_dir).select("doc_id", "text", "lang", "source"), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    counts = [count_kind("plain_spans", k).alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, digest(span_list(F.col("plain_spans"))).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document by a model trained on labelled ones, of which a fifth is held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model, usual = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    scored = score(docs, model, usual)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    found = find_personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    counts = [count_kind("plain_spans", k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, digest(span_list(F.col("plain_spans"))).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def group_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, by its four-word shingles."""
    return near_duplicate_groups(documents(spark, tables_dir).select("doc_id", "text"), words=4)


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that each benchmark item finds first."""
    return search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in every document, with a digest of the groups they form."""
    aligned = align_tokens(documents(spark, tables_dir).select("doc_id", "text"))
    short = aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, digest(F.col("groups"))).otherwise("")).drop("groups")
    counted = with_link_counts(stored(short, "aligned-tokens"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document that links of 85 percent similarity connect, by its four-word shingles."""
    return shingle_groups(documents(spark, tables_dir), words=4, percent=85)
