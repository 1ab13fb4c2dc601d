"""Properties that must hold on the scale tables and on random small inputs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from survrate.operators import layout as L
from survrate.operators import ratings as R
from survrate.operators import similarity as S
from survrate.plans import layout_jobs, rating_jobs
from survrate.sources import reports
from survrate.sources.tables import read_test, read_train


def test_cohorts_partition_test_rows(spark, odd):
    tagged = rating_jobs.test_cohorts(spark, odd, threshold=70)
    assert tagged.count() == read_test(spark, odd).count()
    summary = {r.cohort: r for r in R.cohort_summary(R.tag_cohorts(read_test(spark, odd), R.prune(read_train(spark, odd), 70))).collect()}
    assert set(summary) == set(R.COHORTS)
    assert sum(r.n_rows for r in summary.values()) == tagged.count()
    assert all(summary[c].n_rows > 0 for c in R.COHORTS)


def test_weights_symmetric_and_bounded(spark, sf001):
    w = {(r.item_i, r.item_j): r for r in rating_jobs.item_pearson_weights(spark, sf001).collect()}
    for (i, j), r in w.items():
        assert -1 - 1e-9 <= r.weight <= 1 + 1e-9
        assert w[(j, i)].weight == pytest.approx(r.weight, abs=1e-12)
        assert w[(j, i)].n_common == r.n_common


def brute_kcore(rows, t):
    rows = list(rows)
    while True:
        u, i = {}, {}
        for a, b, *_ in rows:
            u[a] = u.get(a, 0) + 1
            i[b] = i.get(b, 0) + 1
        keep = [r for r in rows if u[r[0]] > t and i[r[1]] > t]
        if len(keep) == len(rows):
            return keep
        rows = keep


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kcore_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(f"u{rnd.randint(0, 12)}", f"i{rnd.randint(0, 9)}", float(rnd.randint(1, 5))) for _ in range(120)]
    rows += rows[:5]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double")
    got = sorted(tuple(r) for r in R.kcore_prune(df, 3).collect())
    assert got == sorted(brute_kcore(rows, 3))
    one_pass = sorted(tuple(r) for r in R.prune(df, 3).collect())
    assert set(got) <= set(one_pass)


def test_pairing_salts_heavy_groups(spark):
    from survrate.operators.pairing import pair_within_groups

    rows = [("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(20)]
    left = spark.createDataFrame(rows, "g string, a int")
    right = spark.createDataFrame(rows, "g string, b int")
    pairs = pair_within_groups(left, right, "g", block=16)
    assert pairs.count() == 300 * 300 + 20
    assert pairs.select("g", "a", "b").distinct().count() == 300 * 300 + 20


def test_pairing_spreads_identical_rows(spark):
    from pyspark.sql import functions as F

    from survrate.operators.pairing import pair_within_groups

    copies = spark.createDataFrame([("hot", 1)] * 400 + [("cold", 2)] * 3, "g string, b int").repartition(4)
    left = spark.createDataFrame([("hot", 7), ("cold", 8)], "g string, a int")
    pairs = pair_within_groups(left, copies, "g", block=50)
    assert pairs.groupBy("g").count().orderBy("g").collect() == [("cold", 3), ("hot", 400)]
    # The 400 copies land in several join partitions, not one.  Broadcasting
    # and coalescing of small partitions are switched off so the shuffled
    # join's own partitions show.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        spread = pairs.filter("g = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert spread > 1


def test_user_weights_match_pairs_definition(spark, sf001):
    pruned = R.prune(read_train(spark, sf001), 70)
    w = S.user_pearson_weights(pruned)
    total = w.agg(F.sum("n_common")).first()[0]
    per_item = pruned.groupBy("item_id").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    assert total == per_item


def test_range_assignment_laws(spark, odd):
    rows = layout_jobs.range_layout_assignment(spark, odd).collect()
    ranges = {}
    for r in rows:
        ranges.setdefault(r.country, set()).add(r.range_id)
    assert all(len(v) == 1 for v in ranges.values())
    key = lambda c: (c is not None, c or "")
    zero = [c for c, v in ranges.items() if v == {0}]
    one = [c for c, v in ranges.items() if v == {1}]
    assert zero and one
    assert max(map(key, zero)) < min(map(key, one))
    order = [(r.range_id, key(r.country)) for r in rows]
    assert order == sorted(order)


def test_layouts_agree(spark, odd):
    counts = layout_jobs.count_under_layouts(spark, odd)
    std = {r.country: r.n for r in counts.filter("layout = 'standard'").collect()}
    part = {r.country: r.n for r in counts.filter("layout = 'partition'").collect()}
    assert std == part
    valid = layout_jobs.layout_rows(spark, odd).count()
    assert sum(std.values()) == valid
    comparison = layout_jobs.layout_comparison(spark, odd).collect()
    for layout in ("standard", "partition"):
        sizes = [r.n_rows for r in comparison if r.layout == layout]
        assert sum(sizes) == valid
    assert len([r for r in comparison if r.layout == "partition"]) == 2


def test_range_layout_uses_many_tasks(spark, odd):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        ranged = L.range_layout(layout_jobs.layout_rows(spark, odd))
        tasks = ranged.select("range_id", F.spark_partition_id().alias("task")).distinct().collect()
        assert {row.range_id for row in tasks} == {0, 1} and len({row.task for row in tasks}) > 4
    finally:
        spark.conf.unset(name)


@pytest.mark.parametrize("countries,expected", [
    ("", (False, None)), ("aaa", (False, None)), ("abbb", (True, "a")), ("aaab", (True, "a")),
    ("aabbccdd", (True, "b")), ("-----b", (True, None)),
])
def test_split_key(spark, countries, expected):
    rows = [(None if c == "-" else c,) for c in countries]
    assert L.split_key(spark.createDataFrame(rows, "country string")) == expected


def test_report_round_trip(spark, odd, tmp_path):
    lines = reports.count_report_lines(rating_free_counts(spark, odd))
    path = str(tmp_path / "report")
    reports.write_text_report(lines, path)
    written = [r.value for r in spark.read.text(path).collect()]
    assert written == [r.line for r in lines.orderBy("line_no").collect()]
    assert written[0].startswith("Total,")


def rating_free_counts(spark, folder):
    from survrate.plans import survey_jobs

    return survey_jobs.salary_counts(spark, folder)


def test_prediction_report_sorted(spark, sf001):
    lines = rating_jobs.predictions_report_lines(spark, sf001).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    keys = [(r.user_id, r.item_id) for r in lines]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))
    for r in lines[:200]:
        assert r.line == f"{r.user_id}, {r.item_id}, {r.prediction!r}"


def test_dictionary_dense_and_sorted(spark, odd):
    d = rating_jobs.id_dictionary(spark, odd).collect()
    for kind in ("user", "item"):
        ids = sorted((r.id for r in d if r.kind == kind), key=lambda s: s.encode())
        idx = {r.id: r.idx for r in d if r.kind == kind}
        assert [idx[i] for i in ids] == list(range(len(ids)))


def test_als_cohort_metrics_cover_test_rows(spark, sf001):
    m = rating_jobs.als_cohort_metrics(spark, sf001).collect()
    assert sum(r.n for r in m) == read_test(spark, sf001).count()
    assert all(math.isfinite(r.rmse) and r.mae <= r.rmse + 1e-12 for r in m)
    warm = [r for r in m if r.cohort == "warm"]
    pruned = R.prune(read_train(spark, sf001), R.ALS_SUPPORT)
    mean = pruned.agg(F.avg("rating")).first()[0]
    tagged = R.tag_cohorts(read_test(spark, sf001), pruned).filter("cohort = 'warm'")
    baseline = tagged.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert warm and warm[0].rmse < baseline


def test_partition_profile_counts_every_row(spark, odd):
    from survrate.sources.tables import read_survey

    survey = read_survey(spark, odd).repartition(5)
    profile = L.partition_profile(survey).collect()
    assert [r.partition_id for r in profile] == list(range(5))
    assert sum(r.n_rows for r in profile) == survey.count()
    assert sum(r.n_rows for r in layout_jobs.partition_profile(spark, odd).collect()) == survey.count()


def test_layout_report_lines(spark, odd, tmp_path):
    lines = layout_jobs.layout_report_lines(spark, odd, output=str(tmp_path / "r")).orderBy("line_no").collect()
    assert [r.layout for r in lines] == ["standard", "partition"]
    valid = layout_jobs.layout_rows(spark, odd).count()
    for r in lines:
        label, *sizes = r.line.split(",")
        assert label == r.layout and sum(map(int, sizes)) == valid
    assert len(lines[1].line.split(",")) == 3



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layout_jobs_match_sql(spark, folder):
    from oracle_check import assert_same_rows
    from survrate.plans import layout_sql

    d = data_dir(folder)
    assert_same_rows(layout_jobs.range_layout_assignment(spark, d), d, layout_sql.RANGE_LAYOUT_ASSIGNMENT_SQL)
    assert_same_rows(layout_jobs.count_under_layouts(spark, d), d, layout_sql.COUNT_UNDER_LAYOUTS_SQL)


def test_salted_paths_match_sql(spark):
    """With a tiny block nearly every user and item is salted; results must not change."""
    from oracle_check import assert_same_rows
    from survrate.operators import item_cf as CF
    from survrate.plans import rating_sql

    d = data_dir("sf0.01")
    train, test = read_train(spark, d), read_test(spark, d)
    pruned = R.prune(train, 70)
    w = S.item_pearson_weights(pruned, block=8)
    assert_same_rows(w, d, rating_sql.ITEM_PEARSON_WEIGHTS_SQL)
    assert_same_rows(S.user_pearson_weights(pruned, block=8), d, rating_sql.USER_PEARSON_WEIGHTS_SQL)
    for history, query in (("holdout", rating_sql.ITEM_CF_PREDICTION_SQL), ("train", rating_sql.ITEM_CF_PREDICTION_TRAIN_SQL)):
        assert_same_rows(CF.predict(train, test, 70, history, block=8), d, query)


def test_topk_sensitivity_unlimited_equals_plain_item_cf(spark, sf001):
    rows = {r.k: r for r in rating_jobs.item_cf_topk_sensitivity(spark, sf001).collect()}
    assert set(rows) == {5, 10, 20, 0}
    n_test = read_test(spark, sf001).count()
    assert all(r.n == n_test for r in rows.values())
    plain = rating_jobs.item_cf_metrics_train(spark, sf001).first().rmse
    assert rows[0].rmse == pytest.approx(plain, rel=1e-9)
