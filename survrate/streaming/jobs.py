"""Streaming jobs over the project's tables, run to the end of the input.

Each job streams a table from its folder and returns the output table as it
stands after all available input.  Outputs and checkpoint are kept in ``output``;
called again with the same one, a job goes on from there and reads new files only.
Without ``output``, it starts in a fresh folder below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from survrate.sources.tables import RATING_LINES, RATING_TRAIN, SURVEY_CSV_LINES, SURVEY_RESPONSES, read_table
from survrate.storage import run_dir
from survrate.streaming import aggregates as AG
from survrate.streaming import bursts, ingest
from survrate.streaming.tables import BatchTable, schema_of

SURVEY_COUNTS_SCHEMA = schema_of("country STRING, n BIGINT")
ITEM_MEANS_SCHEMA = schema_of("item_id STRING, n BIGINT, mean_rating DOUBLE")
DAILY_COUNTS_SCHEMA = schema_of("item_id STRING, day DATE, n BIGINT, rating_sum DOUBLE")

# Snapshot the latest values every this many micro-batches.
COMPACT_EVERY = 10


def _run(spark: SparkSession, job: str, aggregated: DataFrame, schema: StructType, keys: list[str],
         output: str | None) -> DataFrame:
    base = output or run_dir(spark, job)
    table = BatchTable(f"{base}/table", schema)
    AG.run_to_end(aggregated, table, f"{base}/checkpoint", keys=keys, compact_every=COMPACT_EVERY)
    return table.read_latest(spark, keys)


def survey_counts_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running usable-salary counts per country from streamed responses."""
    schema = read_table(spark, folder, SURVEY_RESPONSES).schema
    stream = AG.file_stream(spark, folder, f"{SURVEY_RESPONSES}.parquet", schema)
    return _run(spark, "survey_counts_stream", AG.survey_counts(stream), SURVEY_COUNTS_SCHEMA, ["country"], output)


def item_mean_ratings_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running row count and mean rating per item from streamed ratings."""
    schema = read_table(spark, folder, RATING_TRAIN).schema
    stream = AG.file_stream(spark, folder, f"{RATING_TRAIN}.parquet", schema)
    return _run(spark, "item_mean_ratings_stream", AG.item_means(stream), ITEM_MEANS_SCHEMA, ["item_id"], output)


def daily_item_rating_counts_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running daily rating counts and sums per item, late rows included."""
    schema = read_table(spark, folder, RATING_TRAIN).schema
    stream = AG.file_stream(spark, folder, f"{RATING_TRAIN}.parquet", schema)
    return _run(spark, "daily_item_rating_counts_stream", AG.daily_item_counts(stream), DAILY_COUNTS_SCHEMA,
                ["item_id", "day"], output)


def survey_lines_ingest_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Survey export lines parsed as they arrive and appended to a table of records."""
    base = output or run_dir(spark, "survey_lines_ingest_stream")
    lines = AG.table_pattern(folder, f"{SURVEY_CSV_LINES}.parquet")
    ingest.await_done(ingest.start_survey_ingest(spark, lines, base, f"{base}/checkpoint"))
    return ingest.survey_records(spark, base)


def rating_lines_ingest_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rating lines appended to a table of ratings as they arrive, bad ones to a quarantine table."""
    base = output or run_dir(spark, "rating_lines_ingest_stream")
    lines = AG.table_pattern(folder, f"{RATING_LINES}.parquet")
    ingest.await_done(ingest.start_rating_ingest(spark, lines, base, f"{base}/checkpoint"))
    return ingest.ingested_ratings(spark, base)


def review_burst_sessions_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Bursts of reviews per item from streamed ratings, late rows included."""
    base = output or run_dir(spark, "review_burst_sessions_stream")
    table = BatchTable(f"{base}/table", bursts.SESSIONS_SCHEMA)
    schema = read_table(spark, folder, RATING_TRAIN).schema
    stream = AG.file_stream(spark, folder, f"{RATING_TRAIN}.parquet", schema, ingest.FILES_PER_BATCH)
    query = (stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
             .foreachBatch(lambda batch, batch_id: bursts.add_batch(table, batch, batch_id, COMPACT_EVERY)).start())
    ingest.await_done(query)
    return bursts.bursts(table, spark)
