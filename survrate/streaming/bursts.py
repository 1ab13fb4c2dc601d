"""Sessions of reviews per item, kept up to date while ratings stream in.

A session is a longest run of an item's ratings in which each comes at most a gap
after the one before.  A late rating may lengthen a session or join two, however late
it is, so no watermark ends a session.  The table has one row per item with all its
sessions.  They lie more than a gap apart, which bounds their number by the time that
the ratings span, not by how many there are.

A micro-batch is first summed per item and stretch of time no longer than the gap:
ratings in one stretch belong together.  So a hot item reaches the merge as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from survrate.streaming.tables import BatchTable

GAP_HOURS = 12
#: Ratings that make a session a burst.
BURST_RATINGS = 5

_SPAN = ["started_at", "ended_at", "n", "total"]
SESSIONS_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("sessions", T.ArrayType(T.StructType([
        T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
        T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType())]))),
])


def stretches(ratings: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Ratings summed over stretches of time within which no two are more than the gap apart."""
    stretch = F.floor(F.unix_micros("rated_at") / (gap_hours * 3_600_000_000))
    return ratings.filter("rated_at IS NOT NULL").groupBy("item_id", stretch.alias("_stretch")).agg(
        F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).drop("_stretch")


def merge_sessions(spans: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Join spans of an item that are at most the gap apart: ``item_id, started_at, ended_at, n, total``."""
    in_time = Window.partitionBy("item_id").orderBy("started_at", "ended_at")
    last = F.max("ended_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.unix_micros("started_at") - F.unix_micros(last) > gap_hours * 3_600_000_000
    return (
        spans.withColumn("_opens", F.coalesce(opens, F.lit(True)).cast("int"))
        .withColumn("_session", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("item_id", "_session")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
             F.sum("n").alias("n"), F.sum("total").alias("total"))
        .drop("_session"))


def add_batch(table: BatchTable, batch: DataFrame, batch_id: int, compact_every: int) -> None:
    """Write the sessions of the items of a micro-batch, merged with those of earlier batches."""
    spark = batch.sparkSession
    new = stretches(batch).persist()
    known = table.read_latest_before(spark, ["item_id"], batch_id).join(
        new.select("item_id").distinct(), "item_id", "left_semi").select("item_id", F.inline("sessions"))
    merged = merge_sessions(new.unionByName(known))
    table.write_batch(
        merged.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct(*_SPAN))).alias("sessions")), batch_id)
    if (batch_id + 1) % compact_every == 0:
        table.compact(spark, ["item_id"], batch_id)
    new.unpersist()


def bursts(table: BatchTable, spark, ratings: int = BURST_RATINGS) -> DataFrame:
    """The sessions of at least ``ratings`` ratings, as of the latest batch."""
    sessions = table.read_latest(spark, ["item_id"]).select("item_id", F.inline("sessions"))
    return sessions.filter(F.col("n") >= ratings).select(
        "item_id", "started_at", "ended_at", "n", (F.col("total") / F.col("n")).alias("mean_rating"))
