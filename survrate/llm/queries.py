"""Each corpus operation applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survrate.llm import (
    compression_quality, decontamination, exact_dedup, filter_audit, mixing, near_dedup, quality_rules, repeated_passages,
    sharding, token_counts, toxicity, web_archive,
)
from survrate.llm.tables import read_table
from survrate.storage import run_dir


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts, the basic checks and the learned quality rules for each document."""
    judged = quality_rules.judge_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, to give every source its target."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, path)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as indexed web archives and look each of them up again."""
    pages = read_table(spark, folder, "pages")
    archives = web_archive.write_archives(pages, run_dir(spark, "web-archive"))
    return web_archive.find_captures(spark, archives, pages)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contained_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts that all match the mixture of sources."""
    body = F.coalesce("text", F.lit(""))
    sized = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"))
    return sharding.interleave(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 80 per cent of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), size=4)


def _scored(docs: DataFrame, labels: DataFrame, score, threshold: float) -> DataFrame:
    """Score all documents after learning from four fifths of the labelled ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score(docs.select("doc_id", "text"), labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; every fifth id is kept out of learning."""
    return _scored(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                   toxicity.score_toxicity, 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by compression; every fifth id is kept out of learning."""
    return _scored(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                   compression_quality.score_quality, 0.3)


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of 50 words or more that several documents share."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts; the one with the largest doc_id stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source in every order of applying them."""
    return filter_audit.audit_filters(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
