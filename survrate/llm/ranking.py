"""Exact positions within groups, however large a group is.

A window over a whole group would hold it in one task.  Here each row has a
place between 0 and 1; equal slices of that range are numbered apart, and the
rows before a slice are added from the slice counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 20_000


def hashed_place(seed: int, *keys: str | Column) -> Column:
    """An even pseudo-random place from 0 (included) to 1 (excluded)."""
    digest = F.xxhash64(F.lit(seed), *keys)
    return F.shiftrightunsigned(digest, 12) / F.lit(float(1 << 52))


def with_positions(df: DataFrame, group: str, place: str, ties: list[str], rows: int,
                   position: str, size: str) -> DataFrame:
    """Add each row's position in its group from 0, and the group's row count.

    ``group`` must not be null.  Rows are ordered by ``place``, then by
    ``ties``.  ``rows`` is the size of ``df`` and only sets how many slices
    there are.
    """
    slices = max(1, -(-rows // SLICE_ROWS))
    sliced = df.withColumn("_slice", F.floor(F.col(place) * slices).cast("long"))
    counts = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select(
        group, "_slice",
        (F.sum("_rows").over(before) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(whole).alias(size),
    )
    inside = Window.partitionBy(group, "_slice").orderBy(place, *ties)
    return (
        sliced.join(starts, [group, "_slice"])
        .withColumn(position, F.row_number().over(inside) - 1 + F.col("_before"))
        .drop("_slice", "_before")
    )
