"""Factors for users whom a fitted factor model does not know.

The item factors stay as they are.  A new user's factors are those that fit the
user's few ratings best, held near the mean of the known users: a small ridge
regression whose matrix is a sum over the user's ratings.  Spark adds up the sums,
so a user with many ratings is no burden to one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survrate.operators import als as A
from survrate.storage import stored


def fit_new_users(known: DataFrame, ratings: DataFrame) -> DataFrame:
    """``kind, id, n, features`` of the users in ``ratings`` that ``known`` does not hold.

    ``known`` has the same columns.  Only ratings of known items count, and a
    user without any gets no row.
    """
    users = known.filter("kind = 'user'")
    centre = users.select(F.posexplode("features").alias("place", "value")).groupBy("place").agg(
        F.avg("value").alias("value")).orderBy("place").collect()
    centre, rank = np.array([row.value for row in centre]), len(centre)
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]

    items = known.filter("kind = 'item'").select(
        F.col("id").alias("item_id"), F.transform("features", lambda x: x.cast("double")).alias("v"))
    new = ratings.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    sums = new.join(items, "item_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("v")[i] * F.col("v")[j]) for i, j in upper]).alias("squares"),
        F.array(*[F.sum(F.col("rating") * F.col("v")[i]) for i in range(rank)]).alias("products"))

    @F.pandas_udf("array<float>")
    def solve(n: pd.Series, squares: pd.Series, products: pd.Series) -> pd.Series:
        if n.empty:
            return pd.Series([], dtype=object)
        weight = n.to_numpy(float)[:, None]
        rows, columns = np.array(upper).T
        matrix = np.zeros((len(n), rank, rank))
        matrix[:, rows, columns] = matrix[:, columns, rows] = np.stack(squares)
        matrix += weight[:, :, None] * np.eye(rank)
        right = np.stack(products) + weight * centre
        return pd.Series(list(np.linalg.solve(matrix, right[:, :, None])[:, :, 0].astype("float32")))

    return sums.select(F.lit("new_user").alias("kind"), F.col("user_id").alias("id"), "n",
                       solve("n", "squares", "products").alias("features"))


def with_new_users(known: DataFrame, ratings: DataFrame) -> DataFrame:
    """The users and items of a factor model (see ``FactorModel.known``), and the users that only ``ratings`` holds."""
    known = stored(known.select("kind", "id", "n", "features"), "known-factors")
    return known.unionByName(fit_new_users(known, ratings))


def predict_new_users(factors: DataFrame, test: DataFrame) -> DataFrame:
    """Predictions for the test ratings that new users gave to known items."""
    users = factors.filter("kind = 'new_user'").select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    items = factors.filter("kind = 'item'").select(F.col("id").alias("item_id"), F.col("features").alias("vf"))
    return test.join(users, "user_id").join(items, "item_id").select(
        "user_id", "item_id", "rating", A.dot(F.col("uf"), F.col("vf")).alias("prediction"))
