"""Co-rating pairs and Pearson similarity between items (or users).

Two ratings *co-rate* when they share a group (the same user for item
similarity, the same item for user similarity).  Every ordered pair of rows in
a group, a row with itself included, contributes ``x`` (the first row's
rating) and ``y`` (the second's) to the pair of members ``(a, b)``.

The weights come from six co-moment sums per member pair.  To keep the
quadratic step small:

1. Ratings are first summed per (group, member): ``c`` rows, ``s1 = Σr``,
   ``s2 = Σr²``.  Pairs of these sums give the same moments as pairs of the
   raw rows (``n = c_a c_b``, ``Σx = c_b s1_a``, ``Σxy = s1_a s1_b``, ...), and
   each (group, a, b) appears once, so it also counts distinct groups.
2. Each pair of members is formed in one order only; the other is a mirror of
   the aggregated row with x and y swapped.
3. Members are dealt into blocks, and each pair of blocks has a task of its own.
   The task gets the sums of both blocks and finds all that their members have in
   common, so the moments of a pair are complete there.  Only the sums are
   shuffled, once per block, and never the pairs, of which there can be as many
   as the square of the members.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survrate.functions.numeric import pearson_from_moments
from survrate.operators.pairing import DEFAULT_BLOCK, pair_within_groups
from survrate.storage import stored

MOMENTS = ["n", "sx", "sy", "sxx", "syy", "sxy"]
#: The fewest blocks, so that small tables keep several tasks busy as well.
MIN_BLOCKS = 4


def co_rating_pairs(pruned: DataFrame) -> DataFrame:
    """Every ordered pair of one user's rows (itself and both orders
    included): ``user_id, item_i, item_j, rating_i, rating_j``."""
    a = pruned.select("user_id", F.col("item_id").alias("item_i"), F.col("rating").alias("rating_i"))
    b = pruned.select("user_id", F.col("item_id").alias("item_j"), F.col("rating").alias("rating_j"))
    return pair_within_groups(a, b, "user_id").select("user_id", "item_i", "item_j", "rating_i", "rating_j")


def co_rating_volume_per_user(pruned: DataFrame) -> DataFrame:
    """Rows and co-rating pairs each user adds, and its share of all pairs:
    the size of the quadratic step, measured before running it."""
    per_user = pruned.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    per_user = per_user.withColumn("n_pairs", F.col("n_rows") * F.col("n_rows"))
    total = F.broadcast(per_user.agg(F.sum("n_pairs").alias("__total")))
    return per_user.crossJoin(total).select(
        "user_id", F.col("n_rows").cast("long").alias("n_rows"), F.col("n_pairs").cast("long").alias("n_pairs"),
        (F.col("n_pairs") / F.col("__total")).alias("share"))


def member_sums(ratings: DataFrame, group: str, member: str) -> DataFrame:
    """``(group, member, c, s1, s2)``: count, sum and sum of squares."""
    r = F.col("rating")
    return ratings.groupBy(group, member).agg(
        F.count(F.lit(1)).cast("double").alias("c"), F.sum(r).alias("s1"), F.sum(r * r).alias("s2"))


def pair_moments(ratings: DataFrame, group: str, member: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Co-moments for every ordered member pair with a co-rating:
    ``a, b, n, sx, sy, sxx, syy, sxy, n_groups``."""
    return both_orders(block_moments(stored(member_sums(ratings, group, member), "member-sums"), group, member, block))


def block_count(sums: DataFrame, group: str, member: str, block: int) -> int:
    """Into how many blocks to deal the members, so that two blocks have at most ``block`` squared pairs.

    There are no more pairs than members squared, and no more than the groups' sizes squared.
    """
    members = sums.agg(F.approx_count_distinct(member).alias("n")).first().n
    sizes = sums.groupBy(group).agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * F.col("n")).alias("n")).first().n or 0.0
    return max(MIN_BLOCKS, math.ceil(min(float(members), math.sqrt(pairs)) / block))


def block_moments(sums: DataFrame, group: str, member: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Co-moments of every two members ``a <= b`` of ``sums``, a written table like the
    result of ``member_sums``."""
    blocks = block_count(sums, group, member, block)
    own = F.pmod(F.xxhash64(member), F.lit(blocks)).cast("int")
    dealt = sums.dropna(subset=[group, member]).select(
        group, F.struct(F.col(member).alias("id"), "c", "s1", "s2").alias("m"), own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    dealt = dealt.withColumn("task", (high * (high + 1) / 2 + low).cast("int"))
    # What follows is grouped by task first, so it needs no other shuffle.
    met = dealt.repartitionById(blocks * (blocks + 1) // 2, "task").groupBy("task", group).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("m"))).alias("low"),
        F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("m"))).alias("high"),
        F.first(F.col("own") == F.col("other")).alias("same"))
    pairs = met.select("task", "same", "high", F.explode("low").alias("x")).select(
        "task", "same", "x", F.explode("high").alias("y")).filter(~F.col("same") | (F.col("x.id") <= F.col("y.id")))
    moments = pairs.groupBy("task", F.col("x.id").alias("a"), F.col("y.id").alias("b")).agg(
        F.sum(F.col("x.c") * F.col("y.c")).alias("n"),
        F.sum(F.col("y.c") * F.col("x.s1")).alias("sx"),
        F.sum(F.col("x.c") * F.col("y.s1")).alias("sy"),
        F.sum(F.col("y.c") * F.col("x.s2")).alias("sxx"),
        F.sum(F.col("x.c") * F.col("y.s2")).alias("syy"),
        F.sum(F.col("x.s1") * F.col("y.s1")).alias("sxy"),
        F.count(F.lit(1)).alias("n_groups"))
    ordered = F.col("a") <= F.col("b")

    def swapped(name: str, mirror: str) -> F.Column:
        return F.when(ordered, F.col(name)).otherwise(F.col(mirror)).alias(name)

    return moments.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n", swapped("sx", "sy"), swapped("sy", "sx"),
        swapped("sxx", "syy"), swapped("syy", "sxx"), "sxy", "n_groups")


def half_moments(left: DataFrame, right: DataFrame, group: str, member: str, block: int = DEFAULT_BLOCK,
                 sizes_from: DataFrame | None = None) -> DataFrame:
    """Co-moments of the members ``a`` of ``left`` with the members ``b`` of ``right``,
    where ``a <= b``.  Both sides are like the result of ``member_sums``."""
    left = left.select(group, F.col(member).alias("a"), F.col("c").alias("c_a"),
                       F.col("s1").alias("s1_a"), F.col("s2").alias("s2_a"))
    right = right.select(group, F.col(member).alias("b"), F.col("c").alias("c_b"),
                         F.col("s1").alias("s1_b"), F.col("s2").alias("s2_b"))
    joined = pair_within_groups(left, right, group, condition=F.col("a") <= F.col("b"), block=block,
                                sizes_from=sizes_from)
    return joined.groupBy("a", "b").agg(
        F.sum(F.col("c_a") * F.col("c_b")).alias("n"),
        F.sum(F.col("c_b") * F.col("s1_a")).alias("sx"),
        F.sum(F.col("c_a") * F.col("s1_b")).alias("sy"),
        F.sum(F.col("c_b") * F.col("s2_a")).alias("sxx"),
        F.sum(F.col("c_a") * F.col("s2_b")).alias("syy"),
        F.sum(F.col("s1_a") * F.col("s1_b")).alias("sxy"),
        F.count(F.lit(1)).alias("n_groups"),
    )


def both_orders(half: DataFrame) -> DataFrame:
    """The moments of ``(b, a)`` beside those of ``(a, b)``."""
    mirror = {"a": "b", "b": "a", "sx": "sy", "sy": "sx", "sxx": "syy", "syy": "sxx"}
    rows = [F.struct(*[F.col(names.get(c, c)).alias(c) for c in half.columns]) for names in ({}, mirror)]
    return half.select(F.inline(F.when(F.col("a") < F.col("b"), F.array(*rows)).otherwise(F.array(rows[0]))))


def moments_weight(prefix: str = "") -> F.Column:
    """The Pearson weight of a row of moments, whose names may have a prefix."""
    return pearson_from_moments(*(F.col(prefix + m) for m in MOMENTS))


def item_pair_support(pruned: DataFrame) -> DataFrame:
    """Co-rating pairs and distinct users per ordered item pair."""
    m = pair_moments(pruned, "user_id", "item_id")
    return m.select(F.col("a").alias("item_i"), F.col("b").alias("item_j"),
                    F.col("n").cast("long").alias("n_common"), F.col("n_groups").cast("long").alias("n_users"))


def co_rated_means(pruned: DataFrame) -> DataFrame:
    """Each item's mean over the co-rating pairs of an ordered item pair."""
    m = pair_moments(pruned, "user_id", "item_id")
    return m.select(F.col("a").alias("item_i"), F.col("b").alias("item_j"),
                    (F.col("sx") / F.col("n")).alias("mean_i"), (F.col("sy") / F.col("n")).alias("mean_j"))


def item_pearson_weights(pruned: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Pearson weight of every ordered co-rated item pair, diagonal included.
    ``block`` is the number of items in a block; a task holds its square of pairs."""
    m = pair_moments(pruned, "user_id", "item_id", block)
    return m.select(F.col("a").alias("item_i"), F.col("b").alias("item_j"),
                    F.col("n").cast("long").alias("n_common"), moments_weight().alias("weight"))


def user_pearson_weights(pruned: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Pearson weight of every ordered pair of users over co-rated items."""
    m = pair_moments(pruned, "item_id", "user_id", block)
    return m.select(F.col("a").alias("user_u"), F.col("b").alias("user_v"),
                    F.col("n").cast("long").alias("n_common"), moments_weight().alias("weight"))


def top_neighbors(weights: DataFrame, k: int = 20, spread: int = 32) -> DataFrame:
    """Each item's ``k`` most similar other items with positive weight.

    Two rounds of ranking: first within ``(item_i, hash(item_j) % spread)``
    so a popular item's neighbour list is ranked by many tasks, then over the
    at most ``k * spread`` survivors of each item.
    """
    order = [F.desc("weight"), F.asc("item_j")]
    cand = weights.filter((F.col("item_i") != F.col("item_j")) & (F.col("weight") > 0))
    cand = cand.withColumn("__part", F.pmod(F.xxhash64("item_j"), F.lit(spread)))
    first = cand.withColumn("__r", F.row_number().over(Window.partitionBy("item_i", "__part").orderBy(*order)))
    survivors = first.filter(F.col("__r") <= k).drop("__r", "__part")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("item_i").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "item_i", F.col("rank").cast("int").alias("rank"), "item_j", "weight", "n_common")
