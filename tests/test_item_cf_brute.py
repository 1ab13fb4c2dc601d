"""Item CF on random small inputs against a brute-force implementation that
follows the definition row by row."""

import datetime as dt
import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from survrate.operators import item_cf as CF

T0 = dt.datetime(2017, 1, 1)
SCHEMA = "user_id string, item_id string, rating double, rated_at timestamp"

# Made-up ids and ratings drawn at random for each example.
users = st.sampled_from([f"u{i}" for i in range(6)])
items = st.sampled_from(list("abcdef"))
stars = st.sampled_from([1.0, 1.5, 2.0, 3.0, 3.5, 4.0, 5.0])
row = st.tuples(users, items, stars)


def brute(train, test, t, history):
    uc = Counter(u for u, _, _ in train)
    ic = Counter(i for _, i, _ in train)
    pruned = [(u, i, r) for u, i, r in train if uc[u] > t and ic[i] > t]
    known_u = {u for u, _, _ in pruned}
    known_i = {i for _, i, _ in pruned}
    by_user = defaultdict(list)
    for u, i, r in pruned:
        by_user[u].append((i, r))
    mom = defaultdict(lambda: [0.0] * 6)
    for rows in by_user.values():
        for a, x in rows:
            for b, y in rows:
                m = mom[(a, b)]
                m[0] += 1; m[1] += x; m[2] += y; m[3] += x * x; m[4] += y * y; m[5] += x * y
    w = {}
    for k, (n, sx, sy, sxx, syy, sxy) in mom.items():
        rx, ry = n * sxx - sx * sx, n * syy - sy * sy
        w[k] = 0.0 if rx <= 1e-12 * n * sxx or ry <= 1e-12 * n * syy else (n * sxy - sx * sy) / (math.sqrt(rx) * math.sqrt(ry))
    mean = lambda xs: sum(xs) / len(xs)
    item_mean = {i: mean([r for _, j, r in train if j == i]) for i in ic}
    user_mean = {u: mean([r for v, _, r in train if v == u]) for u in uc}
    overall = mean([r for _, _, r in train])
    warm_rows = [(u, i, r) for u, i, r in test if u in known_u and i in known_i]
    out = []
    for u, i, r in test:
        if u in known_u and i in known_i:
            hist = [(j, rj) for v, j, rj in warm_rows if v == u] if history == "holdout" else by_user[u]
            pairs = [(rj, w[(i, j)]) for j, rj in hist if (i, j) in w]
            num = sum(rj * wj for rj, wj in pairs)
            den = sum(abs(wj) for _, wj in pairs)
            p = 1.0 if den == 0 else max(1.0, min(5.0, num / den))
            out.append((u, i, r, p, "warm"))
        elif i in known_i:
            out.append((u, i, r, item_mean[i], "new_user"))
        elif u in known_u:
            out.append((u, i, r, user_mean[u], "new_item"))
        else:
            out.append((u, i, r, overall, "new_both"))
    return sorted(out)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(train=st.lists(row, min_size=6, max_size=40), test=st.lists(row, min_size=1, max_size=12),
       t=st.sampled_from([1, 2]), history=st.sampled_from(["holdout", "train"]))
def test_item_cf_matches_brute_force(spark, train, test, t, history):
    train = train + train[:2]  # repeated rows
    test = test + test[:1]
    tr = spark.createDataFrame([(u, i, r, T0) for u, i, r in train], SCHEMA)
    te = spark.createDataFrame([(u, i, r, T0) for u, i, r in test], SCHEMA)
    got = sorted(tuple(x) for x in CF.predict(tr, te, t, history).collect())
    want = brute(train, test, t, history)
    assert len(got) == len(want)
    for g, e in zip(got, want):
        assert g[:3] == e[:3] and g[4] == e[4]
        assert math.isclose(g[3], e[3], rel_tol=1e-9, abs_tol=1e-9), (g, e)


def brute_topk(train, test, t, k):
    """num/den per warm (user, target) from its k best-weighted rated items."""
    uc = Counter(u for u, _, _ in train)
    ic = Counter(i for _, i, _ in train)
    pruned = [(u, i, r) for u, i, r in train if uc[u] > t and ic[i] > t]
    by_user = defaultdict(list)
    for u, i, r in pruned:
        by_user[u].append((i, r))
    mom = defaultdict(lambda: [0.0] * 6)
    for rows in by_user.values():
        for a, x in rows:
            for b, y in rows:
                m = mom[(a, b)]
                m[0] += 1; m[1] += x; m[2] += y; m[3] += x * x; m[4] += y * y; m[5] += x * y
    w = {}
    for key, (n, sx, sy, sxx, syy, sxy) in mom.items():
        rx, ry = n * sxx - sx * sx, n * syy - sy * sy
        w[key] = 0.0 if rx <= 1e-12 * n * sxx or ry <= 1e-12 * n * syy else (n * sxy - sx * sy) / (math.sqrt(rx) * math.sqrt(ry))
    known_u = set(by_user)
    known_i = {i for _, i, _ in pruned}
    out = {}
    for u, i in {(u, i) for u, i, _ in test if u in known_u and i in known_i}:
        items = defaultdict(lambda: [0.0, 0])
        for j, r in by_user[u]:
            if (i, j) in w:
                items[j][0] += r
                items[j][1] += 1
        ranked = sorted(items, key=lambda j: (-w[(i, j)], j))
        chosen = ranked if k == 0 else ranked[:k]
        if chosen:
            out[(u, i)] = (sum(w[(i, j)] * items[j][0] for j in chosen), sum(abs(w[(i, j)]) * items[j][1] for j in chosen))
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(train=st.lists(row, min_size=10, max_size=50), test=st.lists(row, min_size=1, max_size=10))
def test_topk_scores_match_brute_force(spark, train, test):
    from survrate.operators import ratings as R
    from survrate.operators.similarity import item_pearson_weights

    train = train + train[:3]
    tr = spark.createDataFrame([(u, i, r, T0) for u, i, r in train], SCHEMA)
    te = spark.createDataFrame([(u, i, r, T0) for u, i, r in test], SCHEMA)
    pruned = R.prune(tr, 1)
    tagged = R.tag_cohorts(te, pruned)
    neighbors = CF.warm_neighbors(tagged, pruned, item_pearson_weights(pruned), "train")
    got = {}
    for r in CF.topk_scores(neighbors, [1, 2, 0]).collect():
        got[(r.k, r.user_id, r.item_id)] = (r.num, r.den)
    for k in (1, 2, 0):
        want = brute_topk(train, test, 1, k)
        mine = {key[1:]: v for key, v in got.items() if key[0] == k}
        assert set(mine) == set(want)
        for key, (num, den) in want.items():
            assert math.isclose(mine[key][0], num, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(mine[key][1], den, rel_tol=1e-9, abs_tol=1e-9)
