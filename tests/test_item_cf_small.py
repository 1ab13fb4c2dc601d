"""Item CF and fallbacks on a small hand-checked rating set (threshold 1)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from survrate.operators import evaluation as E
from survrate.operators import item_cf as CF
from survrate.sources.tables import read_test, read_train
from survrate.operators import ratings as R
from survrate.operators import similarity as S

T0 = dt.datetime(2016, 1, 1)
SCHEMA = "user_id string, item_id string, rating double, rated_at timestamp"

# Made-up ratings, small enough to check every weight and prediction by hand.
TRAIN = [
    ("u1", "A", 5.0), ("u1", "B", 4.0), ("u1", "C", 1.0),
    ("u2", "A", 3.0), ("u2", "B", 3.0), ("u2", "C", 2.0), ("u2", "E", 3.0),
    ("u3", "A", 1.0), ("u3", "B", 1.0), ("u3", "C", 5.0), ("u3", "D", 2.0),
    ("u4", "A", 4.0),
    ("u5", "F", 5.0), ("u5", "G", 3.0),
    ("u6", "E", 3.0), ("u6", "H", 2.0),
    ("u7", "E", 3.0), ("u7", "H", 4.0),
    ("u8", "B", 4.0), ("u8", "C", 2.0),
]
TEST = [
    ("u1", "E", 4.0), ("u2", "H", 2.0), ("u3", "F", 4.0), ("u4", "B", 3.0), ("u5", "A", 2.0),
    ("u6", "A", 5.0), ("u6", "B", 2.0), ("u7", "A", 4.0), ("u7", "C", 5.0), ("u8", "A", 4.0),
    ("u9", "Z", 1.0),
]
COHORTS = ["warm", "warm", "new_item", "new_user", "new_user", "warm", "warm", "warm", "warm", "warm", "new_both"]
HOLDOUT = [1.0, 2.0, 2.25, 3.0, 3.25, 3.513637, 3.486363, 1.0, 1.0, 4.0, 3.0]
TRAIN_HISTORY = [1.0, 1.0, 2.25, 3.0, 3.25, 1.0, 1.0, 1.0, 1.0, 1.032755, 3.0]


def frames(spark):
    train = spark.createDataFrame([(u, i, r, T0) for u, i, r in TRAIN], SCHEMA)
    test = spark.createDataFrame([(u, i, r, T0) for u, i, r in TEST], SCHEMA)
    return train, test


def by_pair(rows):
    return {(r.user_id, r.item_id): r for r in rows}


def test_pruning_and_means(spark):
    train, _ = frames(spark)
    pruned = R.prune(train, 1)
    assert pruned.count() == 16
    means = {r.scope: r.mean_rating for r in R.global_mean_rating(train, 1).collect()}
    assert means == {"all": 3.0, "pruned": 2.875}


def test_weights(spark):
    train, _ = frames(spark)
    w = {(r.item_i, r.item_j): r.weight for r in S.item_pearson_weights(R.prune(train, 1)).collect()}
    assert len(w) == 19
    expect = {("A", "A"): 1.0, ("B", "B"): 1.0, ("C", "C"): 1.0, ("H", "H"): 1.0,
              ("A", "B"): 0.981981, ("A", "C"): -0.960769, ("B", "C"): -0.952579,
              ("A", "E"): 0.0, ("B", "E"): 0.0, ("C", "E"): 0.0, ("E", "E"): 0.0, ("E", "H"): 0.0}
    for (i, j), v in expect.items():
        assert w[(i, j)] == pytest.approx(v, abs=1e-6)
        assert w[(j, i)] == pytest.approx(v, abs=1e-6)


@pytest.mark.parametrize("history,expected,hist,rmse", [
    ("holdout", HOLDOUT, [3, 4, 1, 2, 1], 2.068015),
    ("train", TRAIN_HISTORY, [1, 4, 2, 2, 2], 2.512325),
])
def test_predictions_and_metrics(spark, history, expected, hist, rmse):
    train, test = frames(spark)
    scored = CF.predict(train, test, threshold=1, history=history)
    got = by_pair(scored.collect())
    assert len(got) == len(TEST) == scored.count()
    for (u, i, _), cohort, p in zip(TEST, COHORTS, expected):
        assert got[(u, i)].cohort == cohort
        assert got[(u, i)].prediction == pytest.approx(p, abs=1e-6)
    metrics = E.error_metrics(scored).orderBy("bucket").collect()
    assert [m.n for m in metrics] == hist
    assert metrics[0].rmse == pytest.approx(rmse, abs=1e-6)


def test_als_fallbacks_use_pruned_means(spark):
    train, test = frames(spark)
    pruned = R.prune(train, 1)
    tagged = R.tag_cohorts(test, pruned)
    cold = by_pair(R.cold_start_predictions(tagged, pruned).collect())
    assert cold[("u3", "F")].prediction == pytest.approx(7 / 3)
    assert cold[("u4", "B")].prediction == pytest.approx(3.0)
    assert cold[("u5", "A")].prediction == pytest.approx(3.0)
    assert cold[("u9", "Z")].prediction == pytest.approx(2.875)


def test_train_history_ignores_test_labels(spark):
    train, test = frames(spark)
    flipped = test.withColumn("rating", F.lit(6.0) - F.col("rating"))
    a = by_pair(CF.predict(train, test, 1, "train").collect())
    b = by_pair(CF.predict(train, flipped, 1, "train").collect())
    assert {k: v.prediction for k, v in a.items()} == {k: v.prediction for k, v in b.items()}


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    assert sorted(r.x for r in R.intersect_rows(a, b).collect()) == [2]
    assert sorted(r.x for r in R.subtract_rows(a, b).collect()) == [1, 1]
    assert R.union_rows(a, b).count() == 5
    with_nulls = spark.createDataFrame([(1, None), (1, None), (2, "x")], "x int, y string")
    drop = spark.createDataFrame([(1, None)], "x int, y string")
    assert [tuple(r) for r in R.subtract_rows(with_nulls, drop).collect()] == [(2, "x")]


def test_zero_denominator_and_clamp(spark):
    # Made-up neighbour rows: one target with only zero weights, one with a
    # negative ratio, one above the scale.
    rows = [("u", "a", "x", 5.0, 0.0), ("u", "b", "x", 4.0, -1.0), ("u", "c", "x", 5.0, 1.0), ("u", "c", "y", 5.0, 0.1)]
    nb = spark.createDataFrame(rows, "user_id string, item_i string, item_j string, rating_j double, weight double")
    got = {r.item_id: r for r in CF.weighted_predictions(nb).collect()}
    assert got["a"].ratio is None and got["a"].prediction == 1.0
    assert got["b"].ratio == -4.0 and got["b"].prediction == 1.0
    assert got["c"].prediction == 5.0


def test_error_buckets_edges(spark):
    rows = [(5.0, 1.0), (4.0, 3.0), (1.0, 1.0), (3.0, 1.0000005), (2.0, float("nan"))]
    scored = spark.createDataFrame(rows, "rating double, prediction double")
    errs = E.prediction_errors(scored).orderBy("rating").collect()
    assert [r.bucket for r in errs] == [0, 4, 1, 1, 4]
    m = E.error_metrics(scored).orderBy("bucket").collect()
    assert [x.n for x in m] == [1, 2, 0, 0, 2]
    assert math.isnan(m[0].rmse)


def test_unknown_history_is_rejected(spark):
    train, test = frames(spark)
    with pytest.raises(ValueError):
        CF.predict(train, test, 1, "labels")


def test_predictions_leave_out_weights_of_zero(spark, sf001, monkeypatch):
    zeros, pair = [], CF.warm_neighbors
    monkeypatch.setattr(CF, "warm_neighbors", lambda tagged, pruned, weights, *rest: zeros.append(
        weights.filter("weight = 0").count()) or pair(tagged, pruned, weights, *rest))
    CF.predict(read_train(spark, sf001), read_test(spark, sf001), 20)
    assert zeros == [0]
