"""Ingest raw CSV lines from a landing folder into parsed tables.

A landing folder receives Parquet files of ``(file_id, line_no, line)``.  Every micro-batch is parsed with the batch
parsers of ``survrate.sources.csv_lines``; headers (line 0 of each file) are
kept in their own table, so a file's data lines are judged against its header
even when the header arrived in an earlier batch.  Rows land in a
``BatchTable`` per micro-batch: a replayed batch rewrites its own folder, so a
stop at any moment loses nothing and duplicates nothing.  Lines sent twice
remain two rows: the job does not deduplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from survrate.sources.csv_lines import file_headers, judge_rating_lines, parse_survey_lines
from survrate.streaming.tables import BatchTable, schema_of

#: Landed files that a micro-batch takes at most.
FILES_PER_BATCH = 1_000

LINES_SCHEMA = schema_of("file_id BIGINT, line_no INT, line STRING")
HEADERS_SCHEMA = schema_of("file_id BIGINT, header STRING")
SURVEY_RECORDS_SCHEMA = schema_of(
    "file_id BIGINT, line_no INT, respondent STRING, country STRING, salary STRING, "
    "salary_type STRING, employment STRING")
RATINGS_SCHEMA = schema_of(
    "file_id BIGINT, line_no INT, user_id STRING, item_id STRING, rating DOUBLE")
QUARANTINE_SCHEMA = schema_of("file_id BIGINT, line_no INT, line STRING")


def landing_stream(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def _headers_for(spark: SparkSession, headers: BatchTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """One header per file of a batch; earlier batches are read only for files that began there."""
    own = file_headers(batch)
    begun_before = batch.select("file_id").distinct().join(own, "file_id", "left_anti")
    if begun_before.isEmpty():
        return own
    earlier = headers.read_all_before(spark, batch_id).join(begun_before, "file_id", "left_semi")
    return own.unionByName(earlier.groupBy("file_id").agg(F.min("header").alias("header")))


def _ingest(spark: SparkSession, landing: str, checkpoint: str, headers: BatchTable, handle,
            available_now: bool, files_per_trigger: int) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        known = _headers_for(spark, headers, batch, batch_id)
        handle(batch, known, batch_id)
        headers.write_batch(file_headers(batch), batch_id)
        batch.unpersist()

    writer = (landing_stream(spark, landing, files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(each_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_survey_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                        available_now: bool = True, files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Parse survey export lines as they land and append the records."""
    records = BatchTable(f"{table_path}/records", SURVEY_RECORDS_SCHEMA)
    headers = BatchTable(f"{table_path}/_headers", HEADERS_SCHEMA)

    def handle(batch: DataFrame, known: DataFrame, batch_id: int) -> None:
        records.write_batch(parse_survey_lines(batch, known), batch_id)

    return _ingest(spark, landing, checkpoint, headers, handle, available_now, files_per_trigger)


def start_rating_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                        available_now: bool = True, files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Parse rating lines as they land: valid ratings to one table, rejected
    lines (with file, line number and raw text) to a quarantine table."""
    ratings = BatchTable(f"{table_path}/ratings", RATINGS_SCHEMA)
    quarantine = BatchTable(f"{table_path}/quarantine", QUARANTINE_SCHEMA)
    headers = BatchTable(f"{table_path}/_headers", HEADERS_SCHEMA)

    def handle(batch: DataFrame, known: DataFrame, batch_id: int) -> None:
        parsed = judge_rating_lines(batch, known).persist()
        ratings.write_batch(parsed.filter(F.col("status") == "ok"), batch_id)
        quarantine.write_batch(parsed.filter(F.col("status") == "rejected"), batch_id)
        parsed.unpersist()

    return _ingest(spark, landing, checkpoint, headers, handle, available_now, files_per_trigger)


def survey_records(spark: SparkSession, table_path: str) -> DataFrame:
    return BatchTable(f"{table_path}/records", SURVEY_RECORDS_SCHEMA).read_all(spark)


def ingested_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    return BatchTable(f"{table_path}/ratings", RATINGS_SCHEMA).read_all(spark)


def quarantined_lines(spark: SparkSession, table_path: str) -> DataFrame:
    return BatchTable(f"{table_path}/quarantine", QUARANTINE_SCHEMA).read_all(spark)


def await_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
