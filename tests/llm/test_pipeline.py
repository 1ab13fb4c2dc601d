"""The stages from raw documents to shards, and the queries over whole tables."""

import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from survrate.llm import queries

DOCUMENTS = ["doc_id", "text", "lang", "source", "n_chars"]


def tables(spark, folder, **changed):
    """A folder with the corpus tables, some of them changed."""
    for name in ("documents", "labels", "benchmark"):
        target = f"{folder}/{name}.parquet"
        if name in changed:
            changed[name](spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")).write.parquet(target)
        else:
            os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", target)
    return str(folder)


def test_pipeline_keeps_clean_documents_and_deals_them_out(spark, tmp_path):
    # A made-up copy, a made-up leak and columns that the stages use for themselves.
    def with_planted(docs):
        long = docs.where("n_chars > 2000 and lang = 'en'").orderBy("doc_id").limit(1)
        copy = long.withColumn("doc_id", F.lit(900_001).cast("long"))
        return docs.unionByName(copy).withColumns(
            {name: F.lit(7) for name in ("_row", "kept", "copies", "size", "component_id", "rule")})

    folder = tables(spark, tmp_path, documents=with_planted)
    rows = corpus_pipeline.run(spark, folder).collect()
    given = {row.doc_id: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) > 0 and set(DOCUMENTS) < set(rows[0].asDict())
    assert all(row.text == given[row.doc_id].text and row.source == given[row.doc_id].source for row in rows)
    assert all(row["_row"] == row["rule"] == row["component_id"] == 7 for row in rows)
    assert 900_001 not in {row.doc_id for row in rows}
    shards = [sum(row.shard == i for row in rows) for i in range(16)]
    assert max(shards) - min(shards) <= 1 and sum(shards) == len(rows)


@pytest.mark.parametrize("query,label", [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")])
def test_scores_do_not_depend_on_held_out_labels(spark, tmp_path, query, label):
    def turned(labels):
        held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
        return labels.withColumn(label, F.when(held_out, 1 - F.col(label)).otherwise(F.col(label)).cast("int"))

    scores = {row.doc_id: row for row in query(spark, data_dir("sf0.001")).collect()}
    again = {row.doc_id: row for row in query(spark, tables(spark, tmp_path, labels=turned)).collect()}
    assert scores == again
    assert all(row.held_out == (zlib.crc32(str(key).encode()) % 5 == 0) for key, row in scores.items())
    assert all(0 <= row.score <= 1 for row in scores.values())


@pytest.mark.parametrize("query,columns", [
    (queries.exact_copies, "doc_id keep_id group_size kept text_sha256"),
    (queries.filter_overlap,
     "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley"),
    (queries.source_mix, "doc_id size source_size target taken"),
    (queries.near_duplicate_groups, "doc_id n_shingles component_id kept"),
    (queries.quality_verdicts, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
])
def test_columns_of_queries(spark, query, columns):
    found = query(spark, data_dir("sf0.001"))
    assert found.columns[:len(columns.split())] == columns.split()
    if "doc_id" in found.columns:
        docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
        assert found.count() == docs.count() and re.match("bigint|int", dict(found.dtypes)["doc_id"])
