"""Predictions that combine item CF with the factor model.

How far to trust either model is learned from training ratings alone.  A fifth of
the training pairs is held out, both models are fitted on the rest, and a linear
regression finds the weights that predict the held-out ratings best.  The weights
differ by what each model knows: a model that falls back to a mean deserves
another weight than one that has seen both the user and the item.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survrate.functions.numeric import RATING_MAX, RATING_MIN
from survrate.operators import als as A
from survrate.operators import item_cf as CF
from survrate.operators import ratings as R

#: One in so many training pairs is held out to learn the weights.
HELD_OUT = 5
#: Held-out ratings that the weights of all cases together are worth in each case.
PRIOR_RATINGS = 50
PAIR = ["user_id", "item_id"]


def both_models(train: DataFrame, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, item_cf, als, case`` for each row, repeats kept.

    ``case`` names the cohort of the pair in either model.  Item CF predicts the
    lowest rating where it knows no similar item, which is a case of its own.
    The factor model scores the rows that item CF returns, so the two need no join.
    ``keys`` are the training rows' ``ratings.kept_keys``, which both models use.
    """
    unlike = (F.col("cohort") == R.WARM) & (F.col("prediction") == RATING_MIN)
    item_cf = CF.predict(train, rows.select(*PAIR, "rating"), keys=keys).select(
        *PAIR, "rating", F.col("prediction").alias("item_cf"),
        F.when(unlike, F.lit("unlike")).otherwise(F.col("cohort")).alias("cf_case"))
    return A.predict(train, item_cf, keys=keys).select(
        *PAIR, "rating", "item_cf", F.col("prediction").alias("als"), F.concat_ws("/", "cf_case", "cohort").alias("case"))


def _terms(mean: float) -> list[Column]:
    return [F.lit(1.0), F.col("item_cf") - mean, F.col("als") - mean]


def learn_weights(train: DataFrame, mean: float) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Weights of a constant, item CF and the factor model: for all cases together and for each.

    Without enough ratings to fit both models on, the factor model alone counts.
    """
    held = F.pmod(F.xxhash64(*PAIR), F.lit(HELD_OUT)) == 0
    overall = np.array([0.0, 0.0, 1.0])
    rest = train.filter(~held)
    keys = R.kept_keys(rest, R.ALS_SUPPORT)
    if R.prune(rest, R.ALS_SUPPORT, keys).isEmpty():
        return overall, {}
    answers = train.filter(held)
    terms, error = _terms(mean), F.col("rating") - mean
    # At most twenty cases, each with a few sums.
    rows = both_models(rest, answers, keys).groupBy("case").agg(
        F.array(*[F.sum(a * b) for a in terms for b in terms]).alias("squares"),
        F.array(*[F.sum(a * error) for a in terms]).alias("products")).collect()
    sums = {row["case"]: (np.reshape(row.squares, (3, 3)), np.array(row.products)) for row in rows}

    def solve(squares: np.ndarray, products: np.ndarray, prior: np.ndarray) -> np.ndarray:
        ridge = PRIOR_RATINGS * np.eye(3)
        return np.linalg.solve(squares + ridge, products + ridge @ prior)

    if sums:
        overall = solve(*(sum(part) for part in zip(*sums.values())), overall)
    return overall, {case: solve(*own, overall) for case, own in sums.items()}


def blend(train: DataFrame, test: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, item_cf, als, prediction`` for each test row, repeats kept."""
    mean = R.global_mean(train).first().mean_rating or 0.0
    overall, by_case = learn_weights(train, mean)

    def combined(weights: np.ndarray) -> Column:
        return F.lit(mean) + sum(float(w) * term for w, term in zip(weights, _terms(mean)))

    value = combined(overall)
    for case, weights in sorted(by_case.items()):
        value = F.when(F.col("case") == case, combined(weights)).otherwise(value)
    value = F.greatest(F.lit(RATING_MIN), F.least(F.lit(RATING_MAX), value))
    return both_models(train, test, R.kept_keys(train, R.ALS_SUPPORT)).select(*PAIR, "rating", "item_cf", "als", value.alias("prediction"))
