"""Number the rows of a DataFrame in a sort order, without a global window.

A window with no partition key moves every row into one task.  Instead the
rows are range-partitioned on the sort key, sorted within partitions and
checkpointed, which fixes the sampled range bounds for every later use.  Each
row's position is its partition's offset (a running sum over one count per
partition, a table whose size is the partition count) plus its position inside
the partition, which ``monotonically_increasing_id`` already encodes.

Sort keys follow from the contents of a row only, never from where it was.  A
task that runs again after a loss therefore sends each row to the same range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survrate.storage import shared_dir

_PID = "__pid"
_POS = "__pos"
_COPY = "__copy"
#: Equal rows that one task writes out at most.
COPIES = 100_000


def _apart(df: DataFrame) -> DataFrame:
    """Number equal rows in ``__copy``.

    They are counted first, which combines them before any shuffle, and written out
    again.  Where there are very many, they are dealt to many tasks in chunks.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    few = counted.filter(F.col("__n") <= COPIES).select(*df.columns, F.explode(F.expr("sequence(0L, __n - 1)")).alias(_COPY))
    chunks = counted.filter(F.col("__n") > COPIES).withColumn(
        "__from", F.explode(F.expr(f"sequence(0L, __n - 1, {COPIES}L)")))
    last = F.least(F.col("__from") + COPIES, F.col("__n")) - 1
    dealt = chunks.withColumn("__to", last).repartition(*df.columns, "__from")
    return few.unionByName(dealt.select(*df.columns, F.explode(F.sequence("__from", "__to")).alias(_COPY)))


def sorted_ranges(df: DataFrame, order: list[Column], repeats: bool = False,
                  num_partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` over its partitions, written out."""
    spark = df.sparkSession
    shared_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows that tie on the order are told apart by their contents.
    full = [*order, F.xxhash64(*df.columns)]
    if repeats:
        df, full = _apart(df), [*full, F.col(_COPY)]
    return df.repartitionByRange(parts, *full).sortWithinPartitions(*full).drop(_COPY).checkpoint(eager=True)


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 0,
                repeats: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = position of the row in ``order``, counting from ``start``.

    Rows that tie on the order get distinct consecutive numbers.  Set ``repeats``
    where many rows may be equal in all columns; they are then split between range
    partitions instead of landing in one.
    """
    located = sorted_ranges(df, order, repeats, num_partitions).select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_POS),
    )
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    sizes = located.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per partition: a bounded table, safe to broadcast.
    numbered = located.join(F.broadcast(offsets), _PID)
    index = (F.col("__offset") + local + F.lit(start))
    return numbered.withColumn(name, index).drop(_PID, _POS, "__offset")


def top_rows(df: DataFrame, keys: list[str], order: list[Column], k: int, spread_by: str,
             spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their ``rank`` from 1.

    Each group is ranked in ``spread`` parts first, by a hash of ``spread_by``, so that
    no task has to sort a whole large group.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(spread))
    place = F.row_number().over(Window.partitionBy(*keys, "__part").orderBy(*order))
    first = df.withColumn("__part", part).withColumn("rank", place).filter(F.col("rank") <= k).drop("__part")
    return first.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(
        F.col("rank") <= k)
