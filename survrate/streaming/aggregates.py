"""Running aggregates over streams of survey responses and ratings.

Each job reads its table's folder as a file stream (new Parquet files are new
input), aggregates with Spark's state store in update mode, and writes every
changed key per micro-batch to a ``BatchTable``.  The checkpoint holds the
source offsets and the aggregation state, so a restart resumes counting where
it stopped.  No watermark is set: late rows (up to any delay) still update
their key, and no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from survrate.functions.salary import is_usable_salary, strip_commas
from survrate.functions.times import utc_day
from survrate.streaming.tables import BatchTable


def table_pattern(folder: str, name: str) -> str:
    """The path of a table to stream: only as a pattern may it be a file as well as a folder."""
    return f"{folder.rstrip('/')}/{{{name}}}"


def file_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the table ``name`` in ``folder``: one file, or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(table_pattern(folder, name))


def survey_counts(responses: DataFrame) -> DataFrame:
    """Usable salaries per cleaned country (NULL country is a group)."""
    rows = responses.filter(is_usable_salary(F.col("salary"))).select(strip_commas(F.col("country")).alias("country"))
    return rows.groupBy("country").agg(F.count(F.lit(1)).alias("n"))


def item_means(ratings: DataFrame) -> DataFrame:
    """Rows and mean rating per item (sum kept so the mean stays exact)."""
    agg = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))
    return agg.select("item_id", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating"))


def daily_item_counts(ratings: DataFrame) -> DataFrame:
    """Rows and rating sum per item and UTC day of ``rated_at``."""
    return ratings.groupBy("item_id", utc_day(F.col("rated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"))


def start_running_aggregate(aggregated: DataFrame, table: BatchTable, checkpoint: str,
                            available_now: bool = True, query_name: str | None = None,
                            keys: list[str] | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Run ``aggregated`` in update mode into ``table`` with ``checkpoint``.

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also
    writes a snapshot of the latest values, so readers need not scan every
    batch ever written.
    """
    spark = aggregated.sparkSession

    def each_batch(df: DataFrame, batch_id: int) -> None:
        table.write_batch(df, batch_id)
        if keys and compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(spark, keys, batch_id)

    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(each_batch))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(aggregated: DataFrame, table: BatchTable, checkpoint: str,
               keys: list[str] | None = None, compact_every: int | None = None) -> None:
    """Process everything available now, then stop."""
    query = start_running_aggregate(aggregated, table, checkpoint, available_now=True,
                                    keys=keys, compact_every=compact_every)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
