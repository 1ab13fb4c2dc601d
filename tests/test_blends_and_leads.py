"""New users' factors, blended predictions and intervals of a model's lead."""

import itertools
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from survrate.operators import resampling
from survrate.operators.new_users import fit_new_users
from survrate.plans import rating_jobs as jobs
from survrate.sources.tables import read_test, read_train


def test_factors_of_new_users_solve_their_ridge_regression(spark, sf001, tmp_path):
    rows = jobs.new_user_factors(spark, sf001, output=str(tmp_path / "out")).collect()
    by_kind = defaultdict(dict)
    for r in rows:
        by_kind[r.kind][r.id] = r
    assert sum(map(len, by_kind.values())) == len(rows)
    pruned = jobs.pruned_training_ratings(spark, sf001).collect()
    assert set(by_kind["user"]) == {r.user_id for r in pruned}
    assert sum(r.n for r in by_kind["item"].values()) == len(pruned)
    lines = jobs.ratings_text_scan(spark, sf001).filter("status = 'ok'").collect()
    own = defaultdict(list)
    for r in [*read_train(spark, sf001).collect(), *lines]:
        if r.user_id not in by_kind["user"] and r.item_id in by_kind["item"]:
            own[r.user_id].append((by_kind["item"][r.item_id].features, r.rating))
    assert set(own) == set(by_kind["new_user"])
    centre = np.mean([r.features for r in by_kind["user"].values()], axis=0)
    for user, ratings in own.items():
        v, y = np.array([f for f, _ in ratings]), np.array([x for _, x in ratings])
        expected = np.linalg.solve(v.T @ v + len(y) * np.eye(v.shape[1]), v.T @ y + len(y) * centre)
        found = by_kind["new_user"][user]
        assert found.n == len(y) and np.allclose(found.features, expected, atol=1e-4)
    errors = {r.model: r for r in spark.read.parquet(str(tmp_path / "out" / "metrics")).collect()}
    assert errors["new_user_factors"].n == errors["item_mean"].n > 0
    assert errors["new_user_factors"].rmse < errors["item_mean"].rmse


def test_new_users_without_ratings_of_known_items_get_no_factors(spark):
    # Made-up factors and ratings.
    known = spark.createDataFrame(
        [("user", "u", 1, [1.0, 0.0]), ("item", "i", 1, [0.0, 2.0])], "kind string, id string, n long, features array<float>")
    ratings = spark.createDataFrame(
        [("u", "i", 5.0), ("v", "other", 4.0), ("w", "i", 3.0), ("w", "i", 5.0)], "user_id string, item_id string, rating double")
    (row,) = fit_new_users(known, ratings).collect()
    # (2 * 4 + 2) * x = 2 * (3 + 5) in the second place; the first stays at the mean.
    assert (row.id, row.n) == ("w", 2) and np.allclose(row.features, [1.0, 1.6])
    assert fit_new_users(known, ratings.limit(0)).count() == 0


def test_blend_beats_both_models_and_never_reads_test_ratings(spark, sf001, tmp_path):
    scored = jobs.blended_prediction(spark, sf001, output=str(tmp_path / "out"))
    columns = ["item_cf", "als", "prediction"]
    errors = scored.agg(*[F.sqrt(F.avg((F.col("rating") - F.col(c)) ** 2)).alias(c) for c in columns]).first()
    assert errors.prediction < min(errors.item_cf, errors.als)
    rows = scored.collect()
    key = ["user_id", "item_id", "rating"]
    assert sorted(tuple(r[c] for c in key) for r in rows) == sorted(
        tuple(r[c] for c in key) for r in read_test(spark, sf001).collect())
    by_pair = {(r.user_id, r.item_id): r for r in rows}
    assert all(r.prediction == by_pair[r.user_id, r.item_id].prediction for r in rows)
    for r in jobs.item_cf_prediction_train(spark, sf001).collect():
        assert math.isclose(by_pair[r.user_id, r.item_id].item_cf, r.prediction, rel_tol=1e-9)
    assert spark.read.parquet(str(tmp_path / "out" / "metrics")).count() == 5


def test_blend_with_too_few_ratings_to_learn_from(spark):
    # Made-up ratings: pruning leaves just enough for one fit on all of them, and none without a fifth.
    train = spark.createDataFrame(
        [(f"u{u}", f"i{i}", float(1 + (u + i) % 5)) for u in range(4) for i in range(4)],
        "user_id string, item_id string, rating double")
    scored = jobs.blending.blend(train, train.limit(3)).collect()
    assert len(scored) == 3 and all(math.isfinite(r.prediction) for r in scored)


def test_interval_matches_all_possible_draws(spark):
    # Made-up errors of five users: all 5 ** 5 draws can be listed.
    users = [("a", 1, 1.0, 2.0), ("b", 3, 2.5, 1.0), ("c", 2, 0.5, 4.0), ("d", 7, 9.0, 6.0), ("e", 1, 0.1, 3.0)]
    errors = spark.createDataFrame(users, "user_id string, n long, one double, two double")
    leads = []
    for drawn in itertools.product(users, repeat=len(users)):
        n, one, two = (sum(u[k] for u in drawn) for k in (1, 2, 3))
        leads.append(math.sqrt(one / n) - math.sqrt(two / n))
    low, high = np.quantile(leads, [0.025, 0.975])
    # Blocks of two users, so that draws are shared out between blocks.
    (row,) = resampling.difference_intervals(errors, [("one", "two")], draws=20_000, size=2).collect()
    assert (row.n, row.n_users) == (14, 5)
    assert math.isclose(row.difference, math.sqrt(13.1 / 14) - math.sqrt(16 / 14))
    assert abs(row.low - low) < 0.05 * (high - low) and abs(row.high - high) < 0.05 * (high - low)
    (empty,) = resampling.difference_intervals(errors.limit(0), [("one", "two")]).collect()
    assert tuple(empty) == ("one", "two", 0, 0, None, None, None)


def test_blocks_share_out_every_user_of_a_draw():
    parts = [resampling.users_per_draw(block, 23, draws=500, size=4) for block in range(6)]
    assert (sum(parts) == 23).all()
    # The last block holds three users, the others four.
    assert np.allclose([part.mean() for part in parts], [4, 4, 4, 4, 4, 3], atol=0.4)


def test_leads_agree_with_the_comparison(spark, sf001):
    errors = {r.model: r for r in jobs.model_comparison(spark, sf001).collect()}
    rows = jobs.model_difference_interval(spark, sf001).collect()
    assert [(r.model, r.other) for r in rows] == [
        ("item_cf", "global_mean"), ("als", "global_mean"), ("als", "item_cf")]
    for r in rows:
        assert r.n == errors[r.model].n
        assert math.isclose(r.difference, errors[r.model].rmse - errors[r.other].rmse, abs_tol=1e-9)
        assert r.low <= r.difference <= r.high


def test_blending_counts_each_training_set_once(spark, sf001, monkeypatch):
    counted, count = [], jobs.R.counts_of_both
    train = read_train(spark, sf001)
    monkeypatch.setattr(jobs.R, "counts_of_both", lambda rows: counted.append(rows) or count(rows))
    jobs.blending.blend(train, read_test(spark, sf001))
    # Other counts are of pruned rows, for the cohorts of item CF.
    assert len(counted) == 4
