"""Join rows that share a group key, splitting heavy groups across tasks.

Pairing every two ratings of one user (or one item) is quadratic in the size
of the group.  A plain equi-join sends a whole group to one task, so a user
with a third of all rows would make one task do a ninth of all pairs.

``pair_within_groups`` first counts each group on the right side (a partial
aggregate).  A group with more than ``block`` right rows is *heavy*: each side
is dealt into ``ceil(n / block)`` parts by a hash of the row's contents, and
every part of one side meets every part of the other in a task of its own.  A
task then makes about ``block`` times ``block`` pairs at most, and every pair is
made exactly once.  Light groups have one part and are not copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survrate.storage import stored

# The square of this number of pairs, with their sums, fits in the memory of a task.
DEFAULT_BLOCK = 1_500
_PARTS = "__parts"
_LEFT = "__left"
_RIGHT = "__right"


def heavy_groups(right: DataFrame, key: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``(key, __parts)`` for groups with more than the block size of rows."""
    sizes = right.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return sizes.filter(F.col("__n") > block).select(
        key, F.ceil(F.col("__n") / F.lit(block)).cast("int").alias(_PARTS))


def in_parts(df: DataFrame, heavy: DataFrame, key: str, part: str) -> DataFrame:
    """Add ``part``, the row's part of its group, and how many parts there are.

    A row's part is the same whenever and wherever it is computed.  It follows
    from the row's contents and, so that many equal rows are spread as well, from
    a number among its equals.  Floating-point columns only order the equals:
    the last digits of sums and means depend on the order in which rows arrive.
    """
    sized = df.join(heavy, key, "left")
    floats = [name for name, kind in df.dtypes if kind in ("float", "double")]
    stable = [name for name in df.columns if name not in floats]
    equals = Window.partitionBy(*stable).orderBy(*(floats or [F.lit(0)]))
    light = sized.filter(F.col(_PARTS).isNull()).select(
        *df.columns, F.lit(1).alias(_PARTS), F.lit(0).alias(part))
    split = sized.filter(F.col(_PARTS).isNotNull()).withColumn("__copy", F.row_number().over(equals))
    return light.unionByName(split.select(
        *df.columns, _PARTS,
        F.pmod(F.xxhash64(*stable, "__copy"), F.col(_PARTS).cast("long")).cast("int").alias(part)))


def pair_within_groups(left: DataFrame, right: DataFrame, key: str,
                       condition=None, block: int = DEFAULT_BLOCK,
                       sizes_from: DataFrame | None = None) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key`` with heavy groups split.

    ``left`` and ``right`` must not share column names other than ``key``.
    ``condition`` (a Column over both sides) is applied as part of the join.
    ``sizes_from`` is a cheaper, already materialised table whose rows per
    key bound the right side's (for example the ratings that the right side
    aggregates); group sizes are counted there instead of on ``right``.
    """
    heavy = stored(heavy_groups(right if sizes_from is None else sizes_from, key, block), "heavy-groups")
    others = F.explode(F.sequence(F.lit(0), F.col(_PARTS) - 1))
    split_left = in_parts(left, heavy, key, _LEFT).select(*left.columns, _LEFT, others.alias(_RIGHT))
    split_right = in_parts(right, heavy, key, _RIGHT).select(*right.columns, _RIGHT, others.alias(_LEFT))
    on = [key, _LEFT, _RIGHT]
    if condition is None:
        return split_left.join(split_right, on).drop(_LEFT, _RIGHT)
    for name in on:
        condition = condition & (split_left[name] == split_right[name])
    joined = split_left.join(split_right, condition)
    for name in on:
        joined = joined.drop(split_right[name])
    return joined.drop(_LEFT, _RIGHT)
