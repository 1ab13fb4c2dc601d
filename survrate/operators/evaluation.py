"""Scoring predictions: per-row errors, one-star error buckets and RMSE."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survrate.functions.numeric import error_bucket, quantize

# Labels of the five one-star absolute-error buckets, bucket 0 first.
BUCKET_LABELS = [">= 0 and < 1", ">= 1 and < 2", ">= 2 and < 3", ">= 3 and < 4", ">= 4"]


def prediction_errors(scored: DataFrame, digits: int | None = 6) -> DataFrame:
    """Add ``abs_error``, ``squared_error`` and ``bucket`` to scored rows.

    With ``digits`` the prediction is first rounded half up, so float noise
    from summation order cannot move an error across a bucket edge.
    """
    p = quantize(F.col("prediction"), digits) if digits is not None else F.col("prediction")
    e = F.col("rating") - p
    return scored.select(
        "*", F.abs(e).alias("abs_error"), (e * e).alias("squared_error"),
        error_bucket(F.abs(e)).alias("bucket"))


def bucket_table(spark) -> DataFrame:
    return spark.createDataFrame(list(enumerate(BUCKET_LABELS)), "bucket int, label string")


def error_metrics(scored: DataFrame, digits: int | None = 6) -> DataFrame:
    """``bucket, label, n, rmse`` for the five buckets (empty ones included);
    RMSE is over all rows and repeated on every bucket row."""
    errs = prediction_errors(scored, digits)
    per_bucket = errs.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("squared_error").alias("sse"))
    total = per_bucket.agg((F.sqrt(F.sum("sse") / F.sum("n"))).alias("rmse"))
    buckets = bucket_table(scored.sparkSession)
    # Both small sides are bounded: five buckets and one total row.
    return (buckets.join(F.broadcast(per_bucket), "bucket", "left").crossJoin(F.broadcast(total))
            .select("bucket", "label", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "rmse"))


def constant_baseline_metrics(test: DataFrame, mean: DataFrame) -> DataFrame:
    """Errors of predicting one constant (``mean_rating`` of the one-row
    ``mean``) for every test row: ``bucket, n, rmse, global_mean``."""
    scored = test.crossJoin(F.broadcast(mean.select(F.col("mean_rating").alias("prediction"))))
    m = error_metrics(scored, digits=None)
    return m.crossJoin(F.broadcast(mean.select(F.col("mean_rating").alias("global_mean")))).select(
        "bucket", "n", "rmse", "global_mean")


def prediction_coverage(scored: DataFrame, test: DataFrame, mode: str) -> DataFrame:
    """Predictions returned, test rows, and test rows without a prediction.

    Missing rows are counted per test row by matching multisets: for each
    distinct test row, ``max(0, copies in test - non-null predictions)``.
    """
    key = ["user_id", "item_id", "rating"]
    test_counts = test.groupBy(*key).agg(F.count(F.lit(1)).alias("t"))
    pred_counts = scored.groupBy(*key).agg(
        F.count(F.lit(1)).alias("p_all"), F.count("prediction").alias("p"))
    joined = test_counts.join(pred_counts, key, "full")
    return joined.agg(
        F.coalesce(F.sum("p_all"), F.lit(0)).cast("long").alias("n_predictions"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("n_test"),
        F.coalesce(F.sum(F.greatest(F.lit(0), F.coalesce("t", F.lit(0)) - F.coalesce("p", F.lit(0)))), F.lit(0))
        .cast("long").alias("n_missing"),
    ).select(F.lit(mode).alias("mode"), "n_predictions", "n_test", "n_missing")


def cohort_error_metrics(scored: DataFrame, digits: int | None = 6) -> DataFrame:
    """Rows, RMSE and mean absolute error per cold-start cohort:
    ``cohort, n, rmse, mae`` -- which cohort drives the overall error."""
    errs = prediction_errors(scored, digits)
    return errs.groupBy("cohort").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sqrt(F.avg("squared_error")).alias("rmse"),
        F.avg("abs_error").alias("mae"))


def model_errors(scored: DataFrame, model: str) -> DataFrame:
    """``model, n, rmse, mae`` of unrounded predictions; the errors of no rows are NULL."""
    error = F.col("rating") - F.col("prediction")
    return scored.agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
    ).select(F.lit(model).alias("model"), "n", "rmse", "mae")


def user_errors(scored: dict[str, DataFrame]) -> DataFrame:
    """``user_id, n`` and each model's sum of squared errors under its name, one row per user.

    ``scored`` maps the names of models to their predictions for the same rows.
    """
    parts = [own.select("user_id", F.lit(name).alias("model"), ((F.col("rating") - F.col("prediction")) ** 2).alias("e"))
             for name, own in scored.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    first = next(iter(scored))
    return rows.groupBy("user_id").agg(
        F.count_if(F.col("model") == first).alias("n"),
        *[F.sum(F.when(F.col("model") == name, F.col("e"))).alias(name) for name in scored])
