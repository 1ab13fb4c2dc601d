"""Item weights that new rating files bring up to date.

Pairing all ratings of every user is the costly part of item similarity.  The sums
behind a weight can be added to, so an update only pairs what is new with what the
same users have.  What an update needs is kept in a folder of three tables:

* ``sums``: count, sum and sum of squares per user and item, of all ratings, and what they
  were before the last update
* ``pairs``: the co-moments of every item pair ``a <= b``, of the ratings that survive
  pruning, and what they were before the last update
* ``files``: the rating files that are in them already

Pruning counts old and new ratings together.  A user or item that new ratings lift
above the threshold therefore brings in its old ratings as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from survrate.operators import ratings as R
from survrate.operators.pairing import DEFAULT_BLOCK
from survrate.operators.similarity import MOMENTS, block_moments, half_moments, member_sums, moments_weight
from survrate.storage import stored

_PAIR = ["user_id", "item_id"]
_SUMS = ["c", "s1", "s2"]


def _kept(sums: DataFrame, threshold: int, **flags: str) -> DataFrame:
    """Add flags: whether user and item both have more than ``threshold`` ratings by a flag's count.

    ``flags`` has the column of counts for each flag.
    """
    totals = sums.groupingSets([[F.col("user_id")], [F.col("item_id")]], *_PAIR).agg(
        F.grouping("user_id").alias("is_item"), *[F.sum(count).alias(flag) for flag, count in flags.items()])
    enough = totals.filter(F.array_max(F.array(*flags)) > threshold)
    users, items = R.of_each_kind(stored(enough, "kept-keys"), *flags)
    joined = (sums.join(users.withColumnsRenamed({flag: f"_user_{flag}" for flag in flags}), "user_id", "left")
              .join(items.withColumnsRenamed({flag: f"_item_{flag}" for flag in flags}), "item_id", "left"))

    def both(flag: str) -> Column:
        return F.coalesce((F.col(f"_user_{flag}") > threshold) & (F.col(f"_item_{flag}") > threshold), F.lit(False))

    return joined.select(*sums.columns, *[both(flag).alias(flag) for flag in flags])


def start_weights(ratings: DataFrame, path: str, threshold: int = R.ITEM_CF_SUPPORT,
                  block: int = DEFAULT_BLOCK) -> None:
    """Write the tables for a first set of ratings below ``path``."""
    spark = ratings.sparkSession
    sums = member_sums(ratings, "user_id", "item_id")
    sums.write.parquet(f"{path}/sums")
    kept = stored(_kept(spark.read.parquet(f"{path}/sums"), threshold, kept="c").filter("kept"), "kept-sums")
    pairs = block_moments(kept, "user_id", "item_id", block)
    _with_old(pairs, [F.lit(0.0)] * len(MOMENTS)).write.parquet(f"{path}/pairs")
    spark.createDataFrame([], "file_id long").write.parquet(f"{path}/files")


def _with_old(pairs: DataFrame, old: list[Column]) -> DataFrame:
    return pairs.select("a", "b", *MOMENTS, *[value.alias(f"old_{name}") for name, value in zip(MOMENTS, old)])


def stored_weights(spark: SparkSession, path: str) -> DataFrame:
    """The weight of every ordered item pair in ``path``, now and before the last update.

    Returns ``item_i, item_j, old_n_common, n_common, old_weight, weight``; a pair that
    was not there has a count of 0 and no weight.
    """
    old = F.when(F.col("old_n") > 0, moments_weight("old_"))
    half = spark.read.parquet(f"{path}/pairs").select(
        "a", "b", F.col("old_n").cast("long").alias("old_n_common"), F.col("n").cast("long").alias("n_common"),
        old.alias("old_weight"), moments_weight().alias("weight"))
    # A weight is the same in both orders.
    orders = F.array(F.struct(F.col("a").alias("item_i"), F.col("b").alias("item_j")),
                     F.struct(F.col("b").alias("item_i"), F.col("a").alias("item_j")))
    return half.withColumn("_order", F.explode(F.when(F.col("a") < F.col("b"), orders).otherwise(
        F.slice(orders, 1, 1)))).select("_order.*", "old_n_common", "n_common", "old_weight", "weight")


def update_weights(known: str, ratings: DataFrame, path: str, threshold: int = R.ITEM_CF_SUPPORT,
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``ratings``, which have a ``file_id``, to the tables in ``known``; write those in ``path``.

    Files that are in them already change nothing.  Returns the item pairs that gained
    common ratings: ``item_i, item_j, old_n_common, n_common, old_weight, weight``.
    """
    spark = ratings.sparkSession
    old_pairs, files = (spark.read.parquet(f"{known}/{name}") for name in ("pairs", "files"))
    new = ratings.join(files, "file_id", "left_anti")
    files.unionByName(new.select("file_id").distinct()).write.parquet(f"{path}/files")

    none = [F.lit(0.0).alias(f"old_{name}") for name in _SUMS]
    both = spark.read.parquet(f"{known}/sums").select(
        *_PAIR, *_SUMS, *[F.col(name).alias(f"old_{name}") for name in _SUMS],
    ).unionByName(member_sums(new, "user_id", "item_id").select(*_PAIR, *_SUMS, *none))
    both.groupBy(*_PAIR).agg(
        *[F.sum(name).alias(name) for name in (*_SUMS, *(f"old_{name}" for name in _SUMS))]).write.parquet(f"{path}/sums")

    flagged = _kept(spark.read.parquet(f"{path}/sums"), threshold, kept="c", was_kept="old_c").filter("kept")
    before = [F.when(F.col("was_kept"), F.col(f"old_{name}")).otherwise(0.0).alias(f"old_{name}") for name in _SUMS]
    sums = flagged.select(*_PAIR, *_SUMS, *before)
    sums = stored(sums.select("*", *[(F.col(name) - F.col(f"old_{name}")).alias(f"new_{name}") for name in _SUMS]),
                  "kept-sums")
    touched = stored(sums.filter("new_c > 0").select("user_id").distinct(), "touched-users")
    sums = sums.join(touched, "user_id", "left_semi")

    def part(prefix: str) -> DataFrame:
        return sums.filter(F.col(f"{prefix}c") > 0).select(
            *_PAIR, *[F.col(f"{prefix}{name}").alias(name) for name in _SUMS])

    # All pairs less the old ones: new with all, and old with new.
    added = half_moments(part("new_"), part(""), "user_id", "item_id", block).unionByName(
        half_moments(part("old_"), part("new_"), "user_id", "item_id", block))
    joint = _with_old(added, [F.lit(0.0)] * len(MOMENTS)).unionByName(
        _with_old(old_pairs, [F.col(name) for name in MOMENTS]))
    joint.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in joint.columns[2:]]).write.parquet(f"{path}/pairs")
    return stored_weights(spark, path).filter("n_common > old_n_common")
