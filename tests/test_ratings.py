
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle_check import assert_same_rows
from survrate.operators import ratings as R
from survrate.plans import rating_jobs as jobs
from survrate.plans import rating_sql as sql
from survrate.sources.tables import read_test, read_train

CASES = [
    (jobs.low_support_keys, sql.LOW_SUPPORT_KEYS_SQL),
    (jobs.pruned_training_ratings, sql.PRUNED_TRAINING_RATINGS_SQL),
    (jobs.support_threshold_sweep, sql.SUPPORT_THRESHOLD_SWEEP_SQL),
    (jobs.test_cohorts, sql.TEST_COHORTS_SQL),
    (jobs.cohort_summary, sql.COHORT_SUMMARY_SQL),
    (jobs.new_both_distinct_rows, sql.NEW_BOTH_DISTINCT_ROWS_SQL),
    (jobs.global_mean_rating, sql.GLOBAL_MEAN_RATING_SQL),
    (jobs.user_mean_ratings, sql.USER_MEAN_RATINGS_SQL),
    (jobs.item_mean_ratings, sql.ITEM_MEAN_RATINGS_SQL),
    (jobs.cold_start_fallback, sql.COLD_START_FALLBACK_SQL),
    (jobs.id_dictionary, sql.ID_DICTIONARY_SQL),
    (jobs.encoded_training_ratings, sql.ENCODED_TRAINING_RATINGS_SQL),
    (jobs.train_test_overlap, sql.TRAIN_TEST_OVERLAP_SQL),
    (jobs.duplicate_training_pairs, sql.DUPLICATE_TRAINING_PAIRS_SQL),
    (jobs.latest_rating_per_pair, sql.LATEST_RATING_PER_PAIR_SQL),
    (jobs.item_popularity_topk, sql.ITEM_POPULARITY_TOPK_SQL),
    (jobs.rating_quality_report, sql.RATING_QUALITY_REPORT_SQL),
    (jobs.ratings_text_scan, sql.RATINGS_TEXT_SCAN_SQL),
    (jobs.co_rating_pairs, sql.CO_RATING_PAIRS_SQL),
    (jobs.co_rating_volume_per_user, sql.CO_RATING_VOLUME_PER_USER_SQL),
    (jobs.item_pair_support, sql.ITEM_PAIR_SUPPORT_SQL),
    (jobs.co_rated_means, sql.CO_RATED_MEANS_SQL),
    (jobs.item_pearson_weights, sql.ITEM_PEARSON_WEIGHTS_SQL),
    (jobs.user_pearson_weights, sql.USER_PEARSON_WEIGHTS_SQL),
    (jobs.item_top_neighbors, sql.ITEM_TOP_NEIGHBORS_SQL),
    (jobs.neighbor_weights, sql.NEIGHBOR_WEIGHTS_SQL),
    (jobs.weighted_predictions, sql.WEIGHTED_PREDICTIONS_SQL),
    (jobs.item_cf_prediction, sql.ITEM_CF_PREDICTION_SQL),
    (jobs.item_cf_prediction_train, sql.ITEM_CF_PREDICTION_TRAIN_SQL),
    (jobs.item_cf_metrics, sql.ITEM_CF_METRICS_SQL),
    (jobs.item_cf_metrics_train, sql.ITEM_CF_METRICS_TRAIN_SQL),
    (jobs.prediction_errors, sql.PREDICTION_ERRORS_SQL),
    (jobs.prediction_coverage, sql.PREDICTION_COVERAGE_SQL),
    (jobs.global_mean_baseline_metrics, sql.GLOBAL_MEAN_BASELINE_METRICS_SQL),
    (jobs.cohort_error_metrics, sql.COHORT_ERROR_METRICS_SQL),
    (jobs.unseen_test_ratings, sql.UNSEEN_TEST_RATINGS_SQL),
    (jobs.item_cf_recommendations, sql.ITEM_CF_RECOMMENDATIONS_SQL),
    (jobs.rating_features_as_of, sql.RATING_FEATURES_AS_OF_SQL),
    (jobs.item_rating_shifts, sql.ITEM_RATING_SHIFTS_SQL),
    (jobs.item_weights_update, sql.ITEM_WEIGHTS_UPDATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, query):
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), query)


def test_approx_distinct_raters_within_error(spark, sf001):
    est = jobs.approx_distinct_raters_per_item(spark, sf001)
    train = spark.read.parquet(f"{sf001}/rating_train.parquet")
    exact = train.groupBy("item_id").agg(F.count_distinct("user_id").alias("exact"))
    rows = est.join(exact, "item_id").collect()
    assert len(rows) == est.count() == exact.count()
    rel = []
    for r in rows:
        assert abs(r.est_users - r.exact) <= 0.10 * r.exact + 1
        assert 1 <= r.est_users <= r.n_rows * 1.1 + 1
        rel.append(abs(r.est_users - r.exact) / r.exact)
    assert sum(rel) / len(rel) <= 0.05


def test_kcore_rounds_do_not_rewrite_the_ratings(spark, monkeypatch):
    # Made-up ratings: ten users who rated the same ten items, and a chain that loses its ends round by round.
    chain = [(f"u{n // 2}", f"i{(n + 1) // 2}") for n in range(12)]
    rows = [(f"a{n}", f"b{m}") for n in range(10) for m in range(10)]
    written, write = [], R.stored
    monkeypatch.setattr(R, "stored", lambda df, label: written.append(write(df, label)) or written[-1])
    kept = R.kcore_prune(spark.createDataFrame(rows + chain, "user_id string, item_id string"), 1)
    assert sorted(map(tuple, kept.collect())) == sorted(rows)
    assert sum(len({"user_id", "item_id"} - set(df.columns)) == 0 and df.count() >= len(rows) for df in written) == 1


def planned_joins(df) -> set[str]:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return {name for name in ("BroadcastHashJoin", "SortMergeJoin") if name in plan}


@pytest.fixture
def small_broadcasts(spark):
    """Tables that are larger than 20 kB are not broadcast, so that small tables behave as large ones do."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20k")
    yield
    spark.conf.set(name, before)


def test_pruning_higher_moves_no_ratings(spark, sf001, small_broadcasts):
    train = read_train(spark, sf001)
    pruned = R.prune(train, R.ITEM_CF_SUPPORT, R.kept_keys(train, R.ALS_SUPPORT))
    assert planned_joins(pruned) == {"BroadcastHashJoin"}
    assert pruned.count() == R.prune(train, R.ITEM_CF_SUPPORT).count() > 0


def test_unseen_ratings_are_found_without_moving_training_ids(spark, sf001, small_broadcasts):
    unseen = R.unseen_test_ratings(read_train(spark, sf001), read_test(spark, sf001))
    assert planned_joins(unseen) == {"BroadcastHashJoin"}
    assert_same_rows(unseen.select("user_id", "item_id", "rating", "rated_at"), sf001, sql.UNSEEN_TEST_RATINGS_SQL)
