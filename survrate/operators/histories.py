"""Ratings in the order of time: means as of a moment, and shifts of an item.

A window over one hot item, or over all ratings, would put them in one task.  So
ratings are summed per moment first, and time is cut into slices of equal length.
Sums run inside each slice and start from the total of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survrate.operators import ratings as R
from survrate.storage import stored

#: Ratings in a slice of time, on average.
SLICE_ROWS = 500_000
#: Ratings that never changed exceed this score once in twenty times.
SHIFT_LIMIT = 1.358
_DECIMAL = "decimal(20,6)"


def time_slice(ratings: DataFrame, slice_rows: int = SLICE_ROWS) -> Column:
    """The number of the slice of time that ``rated_at`` lies in."""
    at = F.unix_micros("rated_at")
    span = ratings.agg(F.count("rated_at").alias("n"), F.min(at).alias("low"), F.max(at).alias("high")).first()
    if not span.n:
        return F.lit(0)
    width = (span.high - span.low) // max(1, span.n // slice_rows) + 1
    return F.floor((at - span.low) / width)


def slice_starts(slices: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, slice, n_start, total_start``: what each key had before each of its ``slices``."""
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return slices.select(*keys, "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_start"),
                         F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("total_start"))


def sums_before(ratings: DataFrame, keys: list[str], time: Column) -> DataFrame:
    """What each key had at each of its moments.

    Returns ``keys``, ``rated_at``, ``n_before`` and ``total_before``: count and sum
    of the ratings at earlier moments.  Ratings without a time are left out.
    """
    moments = stored(
        ratings.filter("rated_at IS NOT NULL").groupBy(*keys, "rated_at").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).withColumn("slice", time),
        "moments")
    starts = stored(slice_starts(moments.groupBy(*keys, "slice").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")), keys), "slice-starts")
    earlier = Window.partitionBy(*keys, "slice").orderBy("rated_at").rowsBetween(Window.unboundedPreceding, -1)
    return moments.join(starts, [*keys, "slice"]).select(
        *keys, "rated_at",
        (F.col("n_start") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("n_before"),
        (F.col("total_start") + F.coalesce(F.sum("total").over(earlier), F.lit(0.0))).alias("total_before"))


def features_as_of(ratings: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each rating with the user's, the item's and the overall mean just before it.

    Only ratings with an earlier ``rated_at`` count, wherever they are in the table.
    Adds ``user_n, user_mean, item_n, item_mean, all_n, all_mean``; a mean of no
    ratings is NULL.  A rating without a time has no earlier ones.

    Only the history of users and items with more than ``slice_rows`` ratings is cut into
    slices.  All others fit in a task, so the ratings are moved once for each mean.
    """
    time = time_slice(ratings, slice_rows)
    busy_users, busy_items = R.of_each_kind(
        stored(R.counts_of_both(ratings).filter(F.col("n") > slice_rows), "busy-keys"))
    dated, rows = ratings.filter("rated_at IS NOT NULL").withColumn("slice", time), ratings.withColumn("slice", time)
    for name, keys, sliced in (("user", ["user_id"], dated.join(busy_users, "user_id", "left_semi")),
                               ("item", ["item_id"], dated.join(busy_items, "item_id", "left_semi")),
                               ("all", [], dated)):
        starts = stored(slice_starts(sliced.groupBy(*keys, "slice").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")), keys), "slice-starts")
        part = F.when(F.col("n_start").isNotNull(), F.col("slice"))
        earlier = Window.partitionBy(*keys, part).orderBy(F.unix_micros("rated_at")).rangeBetween(
            Window.unboundedPreceding, -1)
        known = F.col("rated_at").isNotNull()
        for key in keys:
            known = known & F.col(key).isNotNull()
        n = F.coalesce("n_start", F.lit(0)) + F.count(F.when(known, 1)).over(earlier)
        total = F.coalesce("total_start", F.lit(0.0)) + F.coalesce(
            F.sum(F.when(known, F.col("rating"))).over(earlier), F.lit(0.0))
        rows = rows.join(starts, [*keys, "slice"], "left").withColumns({
            f"{name}_n": F.when(known, n).otherwise(0).cast("long"), "total": F.when(known, total),
        }).withColumn(f"{name}_mean", F.try_divide("total", f"{name}_n")).drop("n_start", "total_start", "total")
    return rows.select(*ratings.columns, *[f"{name}_{what}" for name in ("user", "item", "all") for what in ("n", "mean")])


def rating_shifts(ratings: DataFrame, limit: float = SHIFT_LIMIT) -> DataFrame:
    """The moment at which each item's ratings shifted most.

    ``S(t)`` sums how far the item's ratings before ``t`` are from its mean.  The
    shift is where ``|S|`` is greatest, the earliest moment if several are.  Its
    ``score`` is ``|S|`` in units of what chance brings about; above ``limit`` the item
    counts as ``shifted``.  Items with one moment or with equal ratings only have no row.
    """
    dated = ratings.filter("rated_at IS NOT NULL")
    whole = stored(
        dated.groupBy("item_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.stddev_pop("rating").alias("spread"),
            F.min("rating").alias("low"), F.max("rating").alias("high"),
        ).filter("low < high").drop("low", "high"), "item-totals")
    moments = sums_before(dated, ["item_id"], time_slice(dated)).filter("n_before > 0").join(whole, "item_id")
    # In decimals, so that equal sums are equal whatever order they were added in.
    drift = F.abs(F.col("total_before").try_cast(_DECIMAL) * F.col("n").cast("decimal(15,0)")
                  - F.col("total").try_cast(_DECIMAL) * F.col("n_before").cast("decimal(15,0)"))
    best = moments.groupBy("item_id").agg(
        F.max(F.struct(drift.alias("drift"), (-F.unix_micros("rated_at")).alias("sooner"),
                       "rated_at", "n_before", "total_before")).alias("at"),
        F.first("n").alias("n"), F.first("total").alias("total"), F.first("spread").alias("spread"))
    n, before = F.col("n"), F.col("at.n_before")
    score = F.col("at.drift").cast("double") / n / (F.col("spread") * F.sqrt(n))
    return best.select(
        "item_id", F.col("at.rated_at").alias("shift_at"), before.alias("n_before"), (n - before).alias("n_after"),
        (F.col("at.total_before") / before).alias("mean_before"),
        ((F.col("total") - F.col("at.total_before")) / (n - before)).alias("mean_after"),
        score.alias("score"), (score > limit).alias("shifted"))
