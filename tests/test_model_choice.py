"""Jobs that help to choose and watch a model: comparison, backtest, ranking and retraining."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from survrate.plans import rating_jobs as jobs
from survrate.sources.tables import read_test, read_train


def test_model_comparison_scores_unseen_pairs(spark, sf001):
    rows = {r.model: r for r in jobs.model_comparison(spark, sf001).collect()}
    train = read_train(spark, sf001).collect()
    pairs = {(r.user_id, r.item_id) for r in train}
    mean = sum(r.rating for r in train) / len(train)
    errors = [abs(r.rating - mean) for r in read_test(spark, sf001).collect() if (r.user_id, r.item_id) not in pairs]
    assert {r.n for r in rows.values()} == {len(errors)}
    assert math.isclose(rows["global_mean"].mae, sum(errors) / len(errors), rel_tol=1e-9)
    assert math.isclose(rows["global_mean"].rmse, math.sqrt(sum(e * e for e in errors) / len(errors)), rel_tol=1e-9)
    cf = [abs(r.rating - r.prediction) for r in jobs.item_cf_prediction_train(spark, sf001).collect()
          if (r.user_id, r.item_id) not in pairs]
    assert math.isclose(rows["item_cf"].mae, sum(cf) / len(cf), rel_tol=1e-9)
    assert rows["als"].rmse < rows["global_mean"].rmse


def test_backtest_trains_on_earlier_years_only(spark, sf001):
    rows = jobs.als_temporal_backtest(spark, sf001).orderBy("year").collect()
    per_year = Counter(r.rated_at.year for r in read_train(spark, sf001).collect())
    years = sorted(per_year)
    assert [(r.year, r.n_test) for r in rows] == [(y, per_year[y]) for y in years[1:]]
    assert [r.n_train for r in rows] == [sum(per_year[x] for x in years if x < y) for y in years[1:]]
    assert sum(r.rmse for r in rows) < sum(r.baseline_rmse for r in rows)


def test_ranking_metrics_of_popular_items(spark, sf001):
    rows = {r.model: r for r in jobs.als_ranking_metrics(spark, sf001).collect()}
    train = read_train(spark, sf001).collect()
    users, items = (Counter(getattr(r, key) for r in train) for key in ("user_id", "item_id"))
    pruned = [r for r in train if users[r.user_id] > 3 and items[r.item_id] > 3]
    popular = Counter(r.item_id for r in pruned)
    order = sorted(popular, key=lambda i: (-popular[i], i))
    known, rated = {r.user_id for r in pruned}, defaultdict(set)
    for r in train:
        rated[r.user_id].add(r.item_id)
    relevant = {(r.user_id, r.item_id) for r in read_test(spark, sf001).collect()
                if r.user_id in known and r.item_id in popular and r.item_id not in rated[r.user_id]}
    tested = {u for u, _ in relevant}
    lists = [(u, i) for u in tested for i in [i for i in order if i not in rated[u]][:10]]
    hits = len(relevant.intersection(lists))
    row = rows["popular"]
    assert (row.n_users, row.n_relevant, row.n_hits) == (len(tested), len(relevant), hits)
    assert math.isclose(row.precision, hits / len(lists)) and math.isclose(row.recall, hits / len(relevant))
    assert (rows["als"].n_users, rows["als"].n_relevant) == (len(tested), len(relevant))
    assert math.isclose(rows["als"].precision, rows["als"].n_hits / len(lists))


def test_retraining_adds_the_ratings_of_new_files(spark, sf001, tmp_path):
    scored = jobs.als_retrain_from_files(spark, sf001, output=str(tmp_path / "out"))
    assert scored.count() == read_test(spark, sf001).count()
    assert scored.filter("prediction IS NULL OR isnan(prediction)").count() == 0
    lines = jobs.ratings_text_scan(spark, sf001)
    ratings = read_train(spark, sf001).select("user_id", "item_id", "rating").unionByName(
        lines.filter("status = 'ok'").select("user_id", "item_id", "rating"))
    cohorts = jobs.R.tag_cohorts(read_test(spark, sf001), jobs.R.prune(ratings, 3))
    expected = {r.cohort: r["count"] for r in cohorts.groupBy("cohort").count().collect()}
    assert {r.cohort: r["count"] for r in scored.groupBy("cohort").count().collect()} == expected
    held = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert held.count() == lines.filter(F.col("status") == "rejected").count()
