"""Plan checks: every job stays in the JVM (no Python UDF) and column
pruning reaches the Parquet scans."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle_check import assert_same_rows
from survrate.operators import histories, survey
from survrate.operators import ratings as R
from survrate.plans import layout_jobs, rating_jobs, rating_sql, survey_jobs
from survrate.sources.tables import read_survey, read_train

JOBS = [
    survey_jobs.salary_counts, survey_jobs.salary_stats, survey_jobs.annualized_salaries,
    survey_jobs.survey_quality_report, survey_jobs.survey_csv_scan, survey_jobs.salary_quantiles_by_country,
    layout_jobs.count_under_layouts, rating_jobs.test_cohorts, rating_jobs.item_pearson_weights,
    rating_jobs.user_pearson_weights, rating_jobs.item_top_neighbors, rating_jobs.weighted_predictions,
    rating_jobs.rating_quality_report, rating_jobs.ratings_text_scan, rating_jobs.latest_rating_per_pair,
    rating_jobs.approx_distinct_raters_per_item, rating_jobs.item_cf_metrics_train,
]


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, job):
    plan = executed_plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = executed_plan(survey.salary_counts(read_survey(spark, data_dir("sf0.001"))))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<country:string,salary:string>" for s in schemas)
    assert "PushedFilters: [IsNotNull(salary)" in plan


def test_pairs_of_users_are_not_shuffled(spark):
    plan = executed_plan(rating_jobs.user_pearson_weights(spark, data_dir("sf0.01")))
    final = plan.split("== Initial Plan ==")[0]
    # The sums per user and item are shuffled once, and nothing after them.
    assert len(re.findall(r"\bExchange\b", final)) == 1


def test_features_move_the_ratings_once_for_each_mean(spark):
    d = data_dir("sf0.01")
    final = executed_plan(rating_jobs.rating_features_as_of(spark, d)).split("== Initial Plan ==")[0]
    assert len(re.findall(r"\bExchange\b", final)) == 3
    # With short slices, busy users and items are cut as well.
    assert_same_rows(histories.features_as_of(read_train(spark, d), slice_rows=100), d, rating_sql.RATING_FEATURES_AS_OF_SQL)


@pytest.fixture
def strict_skew(spark):
    """Joins that shuffle, and limits so low that a hot key is split even in a small table."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key) for key in limits}
    for key, value in limits.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_a_hot_item_is_split_between_tasks(spark, strict_skew):
    train = read_train(spark, data_dir("sf0.01")).repartition(8).withColumn(
        "item_id", F.when(F.rand(1) < 0.5, F.lit("hot")).otherwise(F.col("item_id"))).cache()
    assert "skew=true" in executed_plan(R.prune(train, 3))
    tagged = R.tag_cohorts(train, train.filter("item_id = 'hot'"))
    assert "skew=true" in executed_plan(tagged)
    # Half of the rows fall back to the mean of the hot item.
    cold = tagged.withColumn("cohort", F.lit(R.NEW_USER)).repartition(8)
    assert "skew=true" in executed_plan(R.cold_start_predictions(cold, train))
