"""Is one model's lead over another real?  Intervals from resampled users.

A user's ratings resemble each other, so users are drawn, not ratings.  Each draw
takes as many users as there are, with replacement.  Users are numbered and cut into
blocks.  How many of a draw's users fall into a block follows from halving the
blocks again and again, with random numbers that depend only on the half.  So every
task finds its own share of each draw, all shares add up, and a task that runs
again finds the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survrate.operators.ordering import number_rows

DRAWS = 4_000
BLOCK_USERS = 4_096
SEED = 7


def users_per_draw(block: int, n_users: int, draws: int = DRAWS, size: int = BLOCK_USERS,
                   seed: int = SEED) -> np.ndarray:
    """How many of each draw's ``n_users`` users fall into a block of ``size`` users."""
    first, end = 0, -(-n_users // size)
    taken = np.full(draws, n_users)
    while end - first > 1:
        middle = (first + end) // 2
        share = (middle - first) * size / (min(end * size, n_users) - first * size)
        left = np.random.default_rng([seed, first, end]).binomial(taken, share)
        first, end, taken = (first, middle, left) if block < middle else (middle, end, taken - left)
    return taken


def resampled_sums(users: DataFrame, columns: list[str], n_users: int, draws: int = DRAWS,
                   size: int = BLOCK_USERS, seed: int = SEED) -> DataFrame:
    """``draw`` and the sums of ``columns`` over the users of each draw.

    ``users`` has one row per user.
    """
    blocks = number_rows(users, [F.asc("user_id")], "place").select(
        F.floor(F.col("place") / size).alias("block"), "place", *columns)

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        # In order of place, so that each number drawn means the same user on every run.
        block, values = int(rows["block"].iloc[0]), rows.sort_values("place")[columns].to_numpy(float)
        random = np.random.default_rng([seed, block, block + 1, 1])
        sums = [np.bincount(random.integers(0, len(values), taken), minlength=len(values)) @ values
                for taken in users_per_draw(block, n_users, draws, size, seed)]
        numbered = pd.DataFrame(sums, columns=columns)
        numbered.insert(0, "draw", range(draws))
        return numbered

    schema = ", ".join(["draw int", *[f"`{name}` double" for name in columns]])
    parts = blocks.groupBy("block").applyInPandas(draw, schema)
    return parts.groupBy("draw").agg(*[F.sum(name).alias(name) for name in columns])


def difference_intervals(errors: DataFrame, pairs: list[tuple[str, str]], draws: int = DRAWS,
                         size: int = BLOCK_USERS) -> DataFrame:
    """``model, other, n, n_users, difference, low, high`` for pairs of models.

    ``errors`` has one row per user: ``user_id``, the number ``n`` of the user's scored
    ratings, and each model's sum of squared errors under the model's name.
    ``difference`` is the RMSE of ``model`` minus that of ``other``, ``low`` and ``high``
    bound its 95% interval.  All three are NULL without ratings.
    """
    models = sorted({name for pair in pairs for name in pair})

    def lead(model: str, other: str) -> Column:
        return F.sqrt(F.col(model) / F.col("n")) - F.sqrt(F.col(other) / F.col("n"))

    whole = errors.agg(F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                       *[F.sum(name).alias(name) for name in models]).first()
    sums = resampled_sums(errors, ["n", *models], whole.n_users, draws, size)
    ends = F.array(F.lit(0.025), F.lit(0.975))
    bounds = sums.agg(*[F.percentile(lead(*pair), ends).alias(f"bounds{k}") for k, pair in enumerate(pairs)]).first()
    rows = []
    for k, (model, other) in enumerate(pairs):
        low, high = bounds[k] or (None, None)
        difference = (whole[model] / whole.n) ** 0.5 - (whole[other] / whole.n) ** 0.5 if whole.n else None
        rows.append((model, other, whole.n, whole.n_users, difference, low, high))
    return errors.sparkSession.createDataFrame(
        rows, "model string, other string, n long, n_users long, difference double, low double, high double")
