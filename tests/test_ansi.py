"""Results do not depend on the session's ANSI mode."""

import pytest

from conftest import data_dir
from oracle_check import assert_same_rows
from survrate.plans import rating_jobs, rating_sql, survey_jobs, survey_sql

CASES = [
    (survey_jobs.annualized_salaries, survey_sql.ANNUALIZED_SALARIES_SELECT_SQL),
    (survey_jobs.stats_report_lines, survey_sql.STATS_REPORT_LINES_SQL),
    (rating_jobs.ratings_text_scan, rating_sql.RATINGS_TEXT_SCAN_SQL),
    (rating_jobs.item_cf_metrics_train, rating_sql.ITEM_CF_METRICS_TRAIN_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_without_ansi(spark, job, query):
    key = "spark.sql.ansi.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        folder = data_dir("odd")
        assert_same_rows(job(spark, folder), folder, query)
    finally:
        spark.conf.set(key, before)
