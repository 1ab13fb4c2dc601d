"""Partition layouts of survey rows: profiles, range splits and keyed counts.

The key space is split in two ranges of about equal row counts.  The split
follows from exact counts per key, so it does not depend on sampling.  The rows
themselves are then sorted by range and key in as many tasks as a shuffle has.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survrate.storage import materialize

STANDARD = "standard"
PARTITIONED = "partition"


def _sizes(df: DataFrame, part: Column, parts: int) -> DataFrame:
    """``partition_id`` from 0 and ``n_rows``, parts without rows included."""
    counts = df.groupBy(part.alias("partition_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    ids = df.sparkSession.range(parts).select(F.col("id").cast("int").alias("partition_id"))
    # Both sides have one row per part: a bounded table.
    return ids.join(F.broadcast(counts), "partition_id", "left").select(
        "partition_id", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition, empty partitions included: ``partition_id, n_rows``."""
    return _sizes(df, F.spark_partition_id(), df.rdd.getNumPartitions())


def keyed_counts(df: DataFrame, key: str = "country") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def count_under_layouts(df: DataFrame, key: str = "country", tiebreak: str = "respondent") -> DataFrame:
    """The same per-key count over the rows as laid out (``standard``) and
    after the range layout (``partition``)."""
    standard = keyed_counts(df, key).select(F.lit(STANDARD).alias("layout"), key, "n")
    ranged = keyed_counts(range_layout(df, key, tiebreak), key).select(F.lit(PARTITIONED).alias("layout"), key, "n")
    return standard.unionByName(ranged).select("layout", key, F.col("n").cast("long").alias("n"))


def split_key(df: DataFrame, key: str = "country") -> tuple[bool, object]:
    """The last key of range 0 in an exact two-way split by row count.

    Keys are ordered ascending with NULL first; the split minimises the
    difference between the two ranges' row counts while leaving range 1
    non-empty whenever there are two or more keys.  Returns ``(found, key)``;
    ``found`` is False when there is at most one key.

    Works on the counts per key.  They are added up within ranges of keys, and
    each range starts from the sum of those before it, so that no task needs to
    see every key.
    """
    order = F.asc_nulls_first(key)
    counts = materialize(keyed_counts(df, key).repartitionByRange(order)).withColumn(
        "_part", F.spark_partition_id())
    # One row per partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy("_part").agg(F.sum("n").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    upto = F.col("_before") + F.sum("n").over(Window.partitionBy("_part").orderBy(order))
    best = (counts.join(starts, "_part").select(key, upto.alias("_upto")).filter(F.col("_upto") < total)
            .orderBy(F.abs(F.col("_upto") * 2 - total), "_upto").first())
    return (False, None) if best is None else (True, best[key])


def range_id(c: Column, found: bool, split) -> Column:
    """0 for keys up to and including the split key (NULL first), else 1."""
    if not found:
        return F.lit(0)
    if split is None:
        return F.when(c.isNull(), F.lit(0)).otherwise(F.lit(1))
    return F.when(c.isNull() | (c <= F.lit(split)), F.lit(0)).otherwise(F.lit(1))


def range_layout(df: DataFrame, key: str = "country", tiebreak: str = "respondent") -> DataFrame:
    """Each row with its ``range_id`` (0 or 1), sorted by range and then by key.

    Both ranges are spread over many partitions.  ``tiebreak`` (a unique column)
    lets a partition end inside a hot key, so the country holding a quarter of
    the rows is sorted by several tasks instead of one.
    """
    found, split = split_key(df, key)
    order = [F.col("range_id"), F.asc_nulls_first(key), F.col(tiebreak)]
    tagged = df.withColumn("range_id", range_id(F.col(key), found, split))
    return tagged.repartitionByRange(*order).sortWithinPartitions(*order)


def timed_count(df: DataFrame, key: str = "country") -> float:
    """Milliseconds to run the keyed count to completion on ``df``."""
    start = time.perf_counter()
    keyed_counts(df, key).write.format("noop").mode("overwrite").save()
    return (time.perf_counter() - start) * 1000.0


def layout_comparison(df: DataFrame, key: str = "country", tiebreak: str = "respondent") -> DataFrame:
    """Sizes of the default layout's partitions and of the two ranges, each with
    the time of a keyed count on it: ``layout, partition_id, n_rows, count_ms``.

    The range layout is checkpointed so its timing measures the count, not
    the range shuffle that built it.
    """
    ranged = materialize(range_layout(df, key, tiebreak).select(key, "range_id"))
    plain = df.select(key)
    sizes = {STANDARD: (plain, partition_profile(plain)), PARTITIONED: (ranged, _sizes(ranged, F.col("range_id"), 2))}
    standard, by_range = (
        profile.select(F.lit(layout).alias("layout"), "*", F.lit(timed_count(rows, key)).alias("count_ms"))
        for layout, (rows, profile) in sizes.items())
    return standard.unionByName(by_range)
