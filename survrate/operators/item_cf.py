"""Item-based collaborative filtering with Pearson weights.

A warm test row ``(u, i)`` is predicted from ratings ``r_j`` of the same user
on items ``j`` that have a weight ``w(i, j)``:
``Σ r_j·w(i,j) / Σ |w(i,j)|``, clamped to the rating scale, and 1.0 when there
is no neighbour or the denominator is 0.

Where neighbour ratings come from is a parameter:

* ``"train"`` -- the user's pruned training rows: a held-out prediction that
  test labels cannot change.
* ``"holdout"`` -- the user's warm test rows, the target row itself included;
  its score therefore reads the labels it predicts, which makes it an
  optimistic, in-sample figure kept for comparison with earlier results.

Cold rows (unknown user and/or item) take means over all training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survrate.functions.numeric import clamp_ratio, safe_ratio
from survrate.operators import ratings as R
from survrate.operators.pairing import DEFAULT_BLOCK, pair_within_groups
from survrate.operators.similarity import item_pearson_weights
from survrate.storage import materialize

HOLDOUT = "holdout"
TRAIN = "train"


def neighbor_weights(targets: DataFrame, history: DataFrame, weights: DataFrame,
                     block: int = DEFAULT_BLOCK) -> DataFrame:
    """Pair each target row with the same user's history rows that have a
    weight to it: ``user_id, item_i, item_j, rating_j, weight``.

    Repeated rows on either side multiply pairs; pairs without a weight drop
    out.  The user join salts heavy users; the join to the weights is keyed by
    the item pair, which spreads a popular item over many keys.
    """
    a = targets.select("user_id", F.col("item_id").alias("item_i"))
    b = history.select("user_id", F.col("item_id").alias("item_j"), F.col("rating").alias("rating_j"))
    pairs = pair_within_groups(a, b, "user_id", block=block, sizes_from=history.select("user_id"))
    # Only weights from a target item are needed; dropping the rest before
    # the shuffle shrinks the larger side of the join.
    wanted = a.select("item_i").distinct()
    w = weights.select("item_i", "item_j", "weight").join(wanted, "item_i", "left_semi")
    return pairs.join(w, ["item_i", "item_j"]).select("user_id", "item_i", "item_j", "rating_j", "weight")


def weighted_predictions(neighbors: DataFrame) -> DataFrame:
    """Weighted-average score per (user, target item), before and after
    clamping: ``user_id, item_id, num, den, ratio, prediction``."""
    agg = neighbors.groupBy("user_id", F.col("item_i").alias("item_id")).agg(
        F.sum(F.col("rating_j") * F.col("weight")).alias("num"),
        F.sum(F.abs(F.col("weight"))).alias("den"))
    return agg.select("user_id", "item_id", "num", "den",
                      safe_ratio(F.col("num"), F.col("den")).alias("ratio"),
                      clamp_ratio(F.col("num"), F.col("den")).alias("prediction"))


def warm_neighbors(tagged: DataFrame, pruned: DataFrame, weights: DataFrame, history: str,
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """The neighbour rows of the warm test rows for a history mode."""
    warm = tagged.filter(F.col("cohort") == R.WARM)
    if history == HOLDOUT:
        return neighbor_weights(warm, warm, weights, block)
    if history == TRAIN:
        targets = warm.select("user_id", "item_id").distinct()
        return neighbor_weights(targets, pruned, weights, block)
    raise ValueError(f"history must be {HOLDOUT!r} or {TRAIN!r}, not {history!r}")


def predict(train: DataFrame, test: DataFrame, threshold: int = R.ITEM_CF_SUPPORT,
            history: str = TRAIN, block: int = DEFAULT_BLOCK, keys: DataFrame | None = None) -> DataFrame:
    """One prediction per test row (repeats kept):
    ``user_id, item_id, rating, prediction, cohort``.  ``block`` is the group
    size above which a user's rows are salted in the pair joins, and ``keys`` are
    the training rows' ``ratings.kept_keys`` if they exist already."""
    if history not in (HOLDOUT, TRAIN):
        raise ValueError(f"history must be {HOLDOUT!r} or {TRAIN!r}, not {history!r}")
    pruned = materialize(R.prune(train, threshold, keys))
    tagged = materialize(R.tag_cohorts(test, pruned))
    weights = holdout_weights(tagged, pruned, block) if history == HOLDOUT else item_pearson_weights(pruned, block)
    return predict_from(train, pruned, tagged, weights, history, block)


def holdout_weights(tagged: DataFrame, pruned: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Weights between the items of warm test rows, the only ones that holdout history uses."""
    items = tagged.filter(F.col("cohort") == R.WARM).select("item_id").distinct()
    return item_pearson_weights(materialize(pruned.join(items, "item_id", "left_semi")), block)


def predict_from(train: DataFrame, pruned: DataFrame, tagged: DataFrame, weights: DataFrame,
                 history: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``predict`` from tagged test rows and item weights that exist already."""
    # A weight of zero adds nothing to either sum, and most pairs of items have one.
    scores = weighted_predictions(warm_neighbors(tagged, pruned, weights.filter("weight != 0"), history, block))
    warm = tagged.filter(F.col("cohort") == R.WARM)
    # A target with no neighbour row is a zero denominator: the clamp gives 1.0.
    scored_warm = warm.join(scores.select("user_id", "item_id", "num", "den"), ["user_id", "item_id"], "left").select(
        "user_id", "item_id", "rating", clamp_ratio(F.col("num"), F.col("den")).alias("prediction"), "cohort")
    cold = R.cold_start_predictions(tagged, train).select("user_id", "item_id", "rating", "prediction", "cohort")
    return scored_warm.unionByName(cold)


# Neighbourhood sizes compared by ``topk_sensitivity``; 0 means no limit.
TOPK_SIZES = [5, 10, 20, 0]


def topk_scores(neighbors: DataFrame, sizes: list[int] = TOPK_SIZES, spread: int = 32) -> DataFrame:
    """Weighted scores per (user, target item) when each target uses only its
    ``k`` most similar neighbour items: ``k, user_id, item_id, num, den``.

    A neighbour item's rows are first summed (repeats counted), then items are
    ranked by weight, ties by item id.  Ranking runs in two rounds -- within
    ``(user, target, hash(item) % spread)``, then over the survivors -- so a
    user with a very long history is ranked by many tasks.
    """
    per_item = neighbors.groupBy("user_id", "item_i", "item_j").agg(
        F.first("weight").alias("weight"), F.sum("rating_j").alias("r_sum"), F.count(F.lit(1)).alias("r_n"))
    limits = [k for k in sizes if k > 0]
    top = max(limits) if limits else 0
    order = [F.desc("weight"), F.asc("item_j")]
    key = ["user_id", "item_i"]
    ranked = per_item
    if top:
        from pyspark.sql import Window

        part = F.pmod(F.xxhash64("item_j"), F.lit(spread))
        first = per_item.withColumn("__p", part).withColumn(
            "__r", F.row_number().over(Window.partitionBy(*key, "__p").orderBy(*order)))
        survivors = first.filter(F.col("__r") <= top).drop("__p", "__r")
        ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    out = []
    for k in sizes:
        rows = per_item if k <= 0 else ranked.filter(F.col("rank") <= k)
        agg = rows.groupBy(*key).agg(
            F.sum(F.col("weight") * F.col("r_sum")).alias("num"),
            F.sum(F.abs(F.col("weight")) * F.col("r_n")).alias("den"))
        out.append(agg.select(F.lit(k).alias("k"), "user_id", F.col("item_i").alias("item_id"), "num", "den"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def topk_sensitivity(train: DataFrame, test: DataFrame, threshold: int = R.ITEM_CF_SUPPORT,
                     sizes: list[int] = TOPK_SIZES, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Held-out item CF error over all test rows when each warm target uses
    only its ``k`` most similar rated items (training history; cold rows keep
    their fallbacks): ``k, n, rmse``, with ``k = 0`` for no limit."""
    from survrate.operators.evaluation import prediction_errors

    pruned = materialize(R.prune(train, threshold))
    tagged = materialize(R.tag_cohorts(test, pruned))
    weights = item_pearson_weights(pruned, block)
    scores = topk_scores(warm_neighbors(tagged, pruned, weights, TRAIN, block), sizes)
    warm = tagged.filter(F.col("cohort") == R.WARM)
    # Every test row is scored once per size in the fixed list.
    each_k = F.explode(F.array(*[F.lit(k) for k in sizes])).alias("k")
    warm_k = warm.select("*", each_k)
    scored_warm = warm_k.join(scores, ["k", "user_id", "item_id"], "left").select(
        "k", "user_id", "item_id", "rating", clamp_ratio(F.col("num"), F.col("den")).alias("prediction"), "cohort")
    cold = R.cold_start_predictions(tagged, train).select("*", each_k).select(
        "k", "user_id", "item_id", "rating", "prediction", "cohort")
    errs = prediction_errors(scored_warm.unionByName(cold), 6)
    return errs.groupBy("k").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                 F.sqrt(F.avg("squared_error")).alias("rmse")).orderBy(
        F.when(F.col("k") == 0, F.lit(1 << 30)).otherwise(F.col("k")))
