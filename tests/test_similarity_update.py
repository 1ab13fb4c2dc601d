"""Weights brought up to date file by file equal weights computed at once."""

from pyspark.sql import functions as F

from oracle_check import normalise
from survrate.operators.similarity import item_pearson_weights
from survrate.operators import ratings as R
from survrate.operators import weight_updates
from survrate.operators.weight_updates import start_weights, stored_weights, update_weights
from survrate.sources.tables import read_train
from survrate.storage import stored


def weights(df):
    return normalise([tuple(r) for r in df.select("item_i", "item_j", "n_common", "weight").collect()], 9)


def test_files_one_by_one_or_at_once(spark, sf001, tmp_path):
    rows = read_train(spark, sf001).select("user_id", "item_id", "rating").withColumn(
        "file_id", F.pmod(F.xxhash64("user_id", "item_id"), F.lit(4)))
    old, first, second = (rows.filter(F.col("file_id").isin(*files)) for files in ((0, 1), (2,), (3,)))
    start, one, both, again = (str(tmp_path / name) for name in ("start", "one", "both", "again"))
    start_weights(old, start, 20)
    changed = update_weights(start, first, one, 20)
    assert changed.count() > 0 and changed.filter("n_common <= old_n_common").count() == 0
    # The second go holds a file that is known already.
    update_weights(one, first.unionByName(second), both, 20)
    expected = weights(item_pearson_weights(R.prune(rows, 20)))
    assert weights(stored_weights(spark, both)) == expected
    assert update_weights(both, rows.filter("file_id > 1"), again, 20).count() == 0
    assert weights(stored_weights(spark, again)) == expected


def test_an_update_writes_the_sums_once(spark, tmp_path, monkeypatch):
    # Made-up ratings: three users who rated the same two items.
    rows = spark.sql("SELECT concat('u', u.id) AS user_id, concat('i', i.id) AS item_id, 4D AS rating, u.id AS file_id"
                     " FROM range(3) u CROSS JOIN range(2) i")
    start_weights(rows.filter("file_id < 2"), str(tmp_path / "start"), 1)
    written = []
    monkeypatch.setattr(weight_updates, "stored", lambda df, label: written.append(label) or stored(df, label))
    changed = update_weights(str(tmp_path / "start"), rows.filter("file_id = 2"), str(tmp_path / "next"), 1)
    assert {(r.item_i, r.item_j, r.old_n_common, r.n_common) for r in changed.collect()} == {
        (a, b, 2, 3) for a in ("i0", "i1") for b in ("i0", "i1")}
    assert sorted(written) == ["kept-keys", "kept-sums", "touched-users"]
