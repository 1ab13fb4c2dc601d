"""From raw documents to training shards, in stages that are each written out.

Every stage takes what the one before it kept.  A run that is stopped can go on
from the last stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survrate.llm import decontamination, mixing, near_dedup, quality_rules, sharding
from survrate.llm.tables import read_table, stored


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the basic checks and the learned rules."""
    return quality_rules.passing(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.without_near_duplicates(docs)


def drop_leaked_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of words."""
    apart = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))
    mixed = mixing.mix_sources(apart).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the rows into sixteen shards that all match the mix."""
    return sharding.interleave(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_items),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result has ``shard`` and ``slot``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
