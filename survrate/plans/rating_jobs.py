"""Rating jobs: read ``rating_train`` / ``rating_test`` (or raw rating lines)
from a folder and run preparation, similarity, prediction and scoring.

Default support thresholds: 3 for the factor model (and for the shared
preparation jobs), 70 for item-based CF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survrate.operators import als as A
from survrate.operators import evaluation as E
from survrate.operators import item_cf as CF
from survrate.operators import ratings as R
from survrate.operators import blending, histories, new_users, recommendations, resampling, weight_updates
from survrate.operators import similarity as S
from survrate.sources import reports
from survrate.sources.csv_lines import judge_rating_lines, parse_rating_lines, read_rating_lines
from survrate.sources.tables import read_test, read_train
from survrate.storage import materialize, run_dir, shared_dir

PREP_SUPPORT = R.ALS_SUPPORT


def _pruned(spark: SparkSession, folder: str, threshold: int) -> DataFrame:
    return R.prune(read_train(spark, folder), threshold)


def _pruned_once(spark: SparkSession, folder: str, threshold: int) -> DataFrame:
    """The pruned rows computed once, for jobs that read them several times."""
    return materialize(_pruned(spark, folder, threshold))


# ---------------------------------------------------------------- preparation

def low_support_keys(spark: SparkSession, folder: str, threshold: int = PREP_SUPPORT) -> DataFrame:
    """Users and items with at most ``threshold`` training rows."""
    return R.low_support_keys(read_train(spark, folder), threshold)


def pruned_training_ratings(spark: SparkSession, folder: str, threshold: int = PREP_SUPPORT) -> DataFrame:
    """Training rows of users and items above the support threshold (one pass)."""
    return _pruned(spark, folder, threshold)


def support_kcore_pruning(spark: SparkSession, folder: str, threshold: int = PREP_SUPPORT) -> DataFrame:
    """Training rows surviving repeated pruning (the k-core)."""
    return R.kcore_prune(read_train(spark, folder), threshold)


def support_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, users and items kept by single-pass pruning at several thresholds."""
    return R.support_threshold_sweep(read_train(spark, folder))


def test_cohorts(spark: SparkSession, folder: str, threshold: int = PREP_SUPPORT) -> DataFrame:
    """Every test row tagged warm / new_user / new_item / new_both."""
    tagged = R.tag_cohorts(read_test(spark, folder), _pruned(spark, folder, threshold))
    return tagged.select("user_id", "item_id", "rating", "cohort")


def cohort_summary(spark: SparkSession, folder: str, threshold: int = PREP_SUPPORT) -> DataFrame:
    """Test rows and distinct pairs per cohort."""
    return R.cohort_summary(R.tag_cohorts(read_test(spark, folder), _pruned(spark, folder, threshold)))


def new_both_distinct_rows(spark: SparkSession, folder: str, threshold: int = PREP_SUPPORT) -> DataFrame:
    """Distinct test rows with both user and item unknown (set semantics)."""
    return R.new_both_distinct_rows(read_test(spark, folder), _pruned(spark, folder, threshold))


def global_mean_rating(spark: SparkSession, folder: str, threshold: int = PREP_SUPPORT) -> DataFrame:
    """Mean training rating over all rows and over the pruned rows."""
    return R.global_mean_rating(read_train(spark, folder), threshold)


def user_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's training row count and mean rating."""
    return R.mean_by(read_train(spark, folder), "user_id").select(
        "user_id", F.col("n").cast("long").alias("n"), "mean_rating")


def item_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's training row count and mean rating."""
    return R.mean_by(read_train(spark, folder), "item_id").select(
        "item_id", F.col("n").cast("long").alias("n"), "mean_rating")


def cold_start_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback predictions for cold test rows as each model makes them:
    ``als`` (threshold 3, means over pruned rows) and ``item_cf``
    (threshold 70, means over all rows)."""
    train, test = read_train(spark, folder), read_test(spark, folder)
    out = []
    for variant, threshold, pruned_means in (("als", R.ALS_SUPPORT, True), ("item_cf", R.ITEM_CF_SUPPORT, False)):
        pruned = materialize(R.prune(train, threshold))
        tagged = materialize(R.tag_cohorts(test, pruned))
        preds = R.cold_start_predictions(tagged, pruned if pruned_means else train)
        out.append(preds.select(F.lit(variant).alias("variant"), "user_id", "item_id", "rating", "cohort", "prediction"))
    return out[0].unionByName(out[1])


def id_dictionary(spark: SparkSession, folder: str, threshold: int = PREP_SUPPORT) -> DataFrame:
    """Dense indices of the pruned users and items, in byte order of the id."""
    return R.id_dictionary(_pruned(spark, folder, threshold))


def encoded_training_ratings(spark: SparkSession, folder: str, threshold: int = PREP_SUPPORT) -> DataFrame:
    """Pruned training ratings with ids replaced by dense indices."""
    pruned = _pruned_once(spark, folder, threshold)
    return R.encode_ratings(pruned, R.id_dictionary(pruned))


def train_test_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows whose (user, item) pair also occurs in training."""
    return R.train_test_overlap(read_train(spark, folder), read_test(spark, folder))


def unseen_test_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows whose (user, item) pair training does not hold."""
    return R.unseen_test_ratings(read_train(spark, folder), read_test(spark, folder))


def duplicate_training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Training pairs rated more than once and how the ratings differ."""
    return R.duplicate_training_pairs(read_train(spark, folder))


def latest_rating_per_pair(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The latest rating per (user, item), written as a table keyed by the
    pair (its files hash-partitioned on user and item)."""
    latest = R.latest_rating_per_pair(read_train(spark, folder))
    path = output or run_dir(spark, "latest_rating_per_pair")
    latest.repartition("user_id", "item_id").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def item_popularity_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most rated items with reviewer counts and means."""
    return R.item_popularity_topk(read_train(spark, folder))


def approx_distinct_raters_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct reviewers per item."""
    return R.approx_distinct_raters_per_item(read_train(spark, folder))


def rating_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality issue counts of the training and test tables."""
    return R.rating_quality_report(read_train(spark, folder), read_test(spark, folder))


def ratings_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rating CSV lines parsed into rows, with rejected lines marked."""
    return parse_rating_lines(read_rating_lines(spark, folder))


# ----------------------------------------------------------------- similarity

def co_rating_pairs(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Every ordered pair of one user's pruned rows."""
    return S.co_rating_pairs(_pruned_once(spark, folder, threshold))


def co_rating_volume_per_user(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Co-rating pairs each user contributes, and its share."""
    return S.co_rating_volume_per_user(_pruned_once(spark, folder, threshold))


def item_pair_support(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Co-rating pairs and distinct users per ordered item pair."""
    return S.item_pair_support(_pruned_once(spark, folder, threshold))


def co_rated_means(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Each item's mean over the co-raters of an item pair."""
    return S.co_rated_means(_pruned_once(spark, folder, threshold))


def item_pearson_weights(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Pearson weights between co-rated items."""
    return S.item_pearson_weights(_pruned_once(spark, folder, threshold))


def user_pearson_weights(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Pearson weights between users over co-rated items."""
    return S.user_pearson_weights(_pruned_once(spark, folder, threshold))


def item_top_neighbors(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Each item's twenty most similar other items."""
    return S.top_neighbors(S.item_pearson_weights(_pruned_once(spark, folder, threshold)))


def item_weights_update(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT,
                        output: str | None = None, known: str | None = None) -> DataFrame:
    """Item pairs whose similarity changes as rating files arrive, and the updated weights as a table.

    ``known`` is the ``output`` of an earlier run, which the files bring up to date; without
    it, the training ratings make the first weights.  Lines that do not parse are kept apart.
    """
    path = output or run_dir(spark, "item_weights_update")
    if known is None:
        known = f"{path}/start"
        weight_updates.start_weights(read_train(spark, folder), f"{known}/weights", threshold)
    lines = judge_rating_lines(read_rating_lines(spark, folder))
    lines.filter("status = 'rejected'").select("file_id", "line_no", "line").write.parquet(f"{path}/quarantine")
    ratings = lines.filter("status = 'ok'").select("file_id", "user_id", "item_id", "rating")
    return weight_updates.update_weights(f"{known}/weights", ratings, f"{path}/weights", threshold)


# --------------------------------------------------------------- ratings over time

def rating_features_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every training rating with the user, item and overall means just before it."""
    return histories.features_as_of(read_train(spark, folder))


def item_rating_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The moment at which each item's ratings became better or worse."""
    return histories.rating_shifts(read_train(spark, folder))


# -------------------------------------------------------------------- item CF

def _holdout_neighbors(spark: SparkSession, folder: str, threshold: int) -> DataFrame:
    pruned = _pruned_once(spark, folder, threshold)
    tagged = materialize(R.tag_cohorts(read_test(spark, folder), pruned))
    return CF.warm_neighbors(tagged, pruned, CF.holdout_weights(tagged, pruned), CF.HOLDOUT)


def neighbor_weights(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Weighted pairs of one user's warm test rows (the holdout neighbour set)."""
    return _holdout_neighbors(spark, folder, threshold)


def weighted_predictions(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Weighted-average scores per (user, target item) before and after clamping."""
    return CF.weighted_predictions(_holdout_neighbors(spark, folder, threshold))


def _item_cf_scored(spark: SparkSession, folder: str, history: str, threshold: int) -> DataFrame:
    shared_dir(spark)
    scored = CF.predict(read_train(spark, folder), read_test(spark, folder), threshold, history)
    return scored.checkpoint(eager=True)


def _both_modes(spark: SparkSession, folder: str, threshold: int) -> dict[str, DataFrame]:
    """Scored predictions for both history modes, from the same item weights."""
    train = read_train(spark, folder)
    pruned = materialize(R.prune(train, threshold))
    tagged = materialize(R.tag_cohorts(read_test(spark, folder), pruned))
    weights = materialize(S.item_pearson_weights(pruned))
    return {mode: materialize(CF.predict_from(train, pruned, tagged, weights, mode)) for mode in (CF.HOLDOUT, CF.TRAIN)}


def _publish(spark: SparkSession, scored: DataFrame, job: str, output: str | None, digits: int | None) -> str:
    """Write the sorted prediction report and the error metrics of a run."""
    path = output or run_dir(spark, job)
    reports.write_predictions(scored, f"{path}/predictions")
    E.error_metrics(scored, digits).write.mode("errorifexists").parquet(f"{path}/metrics")
    return path


def item_cf_prediction(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT,
                       output: str | None = None) -> DataFrame:
    """Item CF predictions with neighbours from the warm test rows; writes
    the prediction report and the metrics."""
    scored = _item_cf_scored(spark, folder, CF.HOLDOUT, threshold)
    _publish(spark, scored, "item_cf_prediction", output, 6)
    return scored


def item_cf_prediction_train(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT,
                             output: str | None = None) -> DataFrame:
    """Held-out item CF predictions with neighbours from training history;
    writes the prediction report and the metrics."""
    scored = _item_cf_scored(spark, folder, CF.TRAIN, threshold)
    _publish(spark, scored, "item_cf_prediction_train", output, 6)
    return scored


def item_cf_metrics(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """RMSE and error buckets of the holdout-history item CF predictions."""
    return E.error_metrics(_item_cf_scored(spark, folder, CF.HOLDOUT, threshold), 6)


def item_cf_metrics_train(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """RMSE and error buckets of the held-out item CF predictions."""
    return E.error_metrics(_item_cf_scored(spark, folder, CF.TRAIN, threshold), 6)


def prediction_errors(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Held-out item CF predictions with their errors and buckets."""
    return E.prediction_errors(_item_cf_scored(spark, folder, CF.TRAIN, threshold), 6)


def prediction_coverage(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """One prediction per test row? Counts for both history modes."""
    test = read_test(spark, folder)
    scored = _both_modes(spark, folder, threshold)
    holdout = E.prediction_coverage(scored[CF.HOLDOUT], test, "holdout")
    train = E.prediction_coverage(scored[CF.TRAIN], test, "train")
    return holdout.unionByName(train)


def predictions_report_lines(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT,
                             output: str | None = None) -> DataFrame:
    """The sorted text report of held-out item CF predictions."""
    lines = reports.prediction_report_lines(_item_cf_scored(spark, folder, CF.TRAIN, threshold))
    reports.write_text_report(lines, output or run_dir(spark, "predictions_report"))
    return lines


def cohort_error_metrics(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """RMSE and mean absolute error per cohort for both item CF history
    modes: ``mode, cohort, n, rmse, mae``."""
    out = []
    for mode, scored in _both_modes(spark, folder, threshold).items():
        m = E.cohort_error_metrics(scored, 6)
        out.append(m.select(F.lit(mode).alias("mode"), "cohort", "n", "rmse", "mae"))
    return out[0].unionByName(out[1])


def item_cf_topk_sensitivity(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """Held-out item CF RMSE with each target limited to its 5, 10, 20 or
    all most similar rated items."""
    return CF.topk_sensitivity(read_train(spark, folder), read_test(spark, folder), threshold)


def item_cf_recommendations(spark: SparkSession, folder: str, threshold: int = R.ITEM_CF_SUPPORT) -> DataFrame:
    """The ten best items by item CF that each known user has not rated."""
    return recommendations.item_cf_recommendations(read_train(spark, folder), threshold)


def global_mean_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of predicting the overall training mean for every test row."""
    return E.constant_baseline_metrics(read_test(spark, folder), R.global_mean(read_train(spark, folder)))


# ------------------------------------------------------------------------ ALS

def _als_model(spark: SparkSession, folder: str, threshold: int) -> A.FactorModel:
    return A.fit_set(A.training_set(read_train(spark, folder), threshold))


def als_factor_model(spark: SparkSession, folder: str, threshold: int = R.ALS_SUPPORT,
                     output: str | None = None) -> DataFrame:
    """Fit and save the rank-3 factor model; return every user's and item's
    factors as read back from the saved model."""
    model = _als_model(spark, folder, threshold)
    path = model.save(output or run_dir(spark, "als_model"))
    return A.FactorModel.load(spark, path).factors()


def als_warm_predictions(spark: SparkSession, folder: str, threshold: int = R.ALS_SUPPORT) -> DataFrame:
    """Factor-model predictions for the warm test rows."""
    scored = A.predict_from(_als_model(spark, folder, threshold), read_test(spark, folder))
    return scored.filter(F.col("cohort") == R.WARM).select("user_id", "item_id", "rating", "prediction")


def als_top_items_per_user(spark: SparkSession, folder: str, threshold: int = R.ALS_SUPPORT) -> DataFrame:
    """Ten best-scoring items for every known user."""
    model = _als_model(spark, folder, threshold)
    return A.top_items_per_user(model)


def als_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out warm RMSE over ranks and regularisation strengths."""
    return A.parameter_sweep(read_train(spark, folder), read_test(spark, folder))


def _als_scored(spark: SparkSession, folder: str, threshold: int) -> DataFrame:
    shared_dir(spark)
    return A.predict(read_train(spark, folder), read_test(spark, folder), threshold).checkpoint(eager=True)


def als_prediction(spark: SparkSession, folder: str, threshold: int = R.ALS_SUPPORT,
                   output: str | None = None) -> DataFrame:
    """ALS predictions with pruned-mean fallbacks; writes the prediction
    report and the metrics."""
    scored = _als_scored(spark, folder, threshold)
    _publish(spark, scored, "als_prediction", output, None)
    return scored


def als_metrics(spark: SparkSession, folder: str, threshold: int = R.ALS_SUPPORT) -> DataFrame:
    """RMSE and error buckets of the ALS predictions."""
    return E.error_metrics(_als_scored(spark, folder, threshold), None)


def als_cohort_metrics(spark: SparkSession, folder: str, threshold: int = R.ALS_SUPPORT) -> DataFrame:
    """Rows, RMSE and mean absolute error of the ALS predictions per cohort:
    ``cohort, n, rmse, mae`` -- to compare with item CF cohort by cohort."""
    return E.cohort_error_metrics(_als_scored(spark, folder, threshold), None)


def als_ranking_metrics(spark: SparkSession, folder: str, threshold: int = R.ALS_SUPPORT) -> DataFrame:
    """Held-out items found by the factor model's top tens and by the most popular items."""
    return recommendations.als_ranking_metrics(read_train(spark, folder), read_test(spark, folder), threshold)


def als_temporal_backtest(spark: SparkSession, folder: str, threshold: int = R.ALS_SUPPORT) -> DataFrame:
    """Errors of the factor model for each year when trained on the years before."""
    return A.temporal_backtest(read_train(spark, folder), threshold)


def als_retrain_from_files(spark: SparkSession, folder: str, threshold: int = R.ALS_SUPPORT,
                           output: str | None = None) -> DataFrame:
    """Add the ratings of new files to training, refit and predict the test ratings.

    Writes the prediction report, the metrics and the lines that do not parse.
    """
    path = output or run_dir(spark, "als_retrain_from_files")
    lines = judge_rating_lines(read_rating_lines(spark, folder))
    lines.filter("status = 'rejected'").select("file_id", "line_no", "line").write.parquet(f"{path}/quarantine")
    ratings = ["user_id", "item_id", "rating"]
    train = read_train(spark, folder).select(ratings).unionByName(lines.filter("status = 'ok'").select(ratings))
    scored = materialize(A.predict(train, read_test(spark, folder), threshold))
    _publish(spark, scored, "als_retrain_from_files", path, None)
    return scored


def _unseen_scored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Predictions of the mean, item CF and the factor model for test pairs new to training."""
    train = read_train(spark, folder)
    unseen = materialize(R.unseen_test_ratings(train, read_test(spark, folder)))
    mean = R.global_mean(train).select(F.col("mean_rating").alias("prediction"))
    keys = R.kept_keys(train, R.ALS_SUPPORT)
    return {
        "global_mean": unseen.crossJoin(F.broadcast(mean)),
        "item_cf": CF.predict(train, unseen, R.ITEM_CF_SUPPORT, CF.TRAIN, keys=keys),
        "als": A.predict(train, unseen, R.ALS_SUPPORT, keys=keys),
    }


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the mean, item CF and the factor model on test pairs new to training."""
    return R.union_rows(*[E.model_errors(own, name) for name, own in _unseen_scored(spark, folder).items()])


def model_difference_interval(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model leads over another, and the range that chance allows."""
    scored = _unseen_scored(spark, folder)
    errors = materialize(E.user_errors(scored))
    return resampling.difference_intervals(
        errors, [("item_cf", "global_mean"), ("als", "global_mean"), ("als", "item_cf")])


def blended_prediction(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Predictions that combine item CF with the factor model; writes the report and the metrics."""
    scored = materialize(blending.blend(read_train(spark, folder), read_test(spark, folder)))
    _publish(spark, scored, "blended_prediction", output, None)
    return scored


def new_user_factors(spark: SparkSession, folder: str, threshold: int = R.ALS_SUPPORT,
                     output: str | None = None) -> DataFrame:
    """The factor model with factors for users it was not fitted on, from their first ratings.

    Writes predictions for the new users' test ratings, and their errors beside those of
    the items' mean ratings.
    """
    path = output or run_dir(spark, "new_user_factors")
    ratings = ["user_id", "item_id", "rating"]
    lines = judge_rating_lines(read_rating_lines(spark, folder)).filter("status = 'ok'")
    every = read_train(spark, folder).select(ratings).unionByName(lines.select(ratings))
    known = materialize(_als_model(spark, folder, threshold).known())
    factors = materialize(new_users.with_new_users(known, every))
    scored = materialize(new_users.predict_new_users(factors, read_test(spark, folder)))
    reports.write_predictions(scored, f"{path}/predictions")
    means = known.filter("kind = 'item'").select(F.col("id").alias("item_id"), F.col("mean_rating").alias("prediction"))
    by_mean = scored.drop("prediction").join(means, "item_id")
    E.model_errors(scored, "new_user_factors").unionByName(
        E.model_errors(by_mean, "item_mean")).write.parquet(f"{path}/metrics")
    return factors
