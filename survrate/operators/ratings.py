"""Rating preparation: support pruning, cold-start cohorts, means, fallbacks,
dictionaries and data checks.

Ratings are DataFrames of ``user_id, item_id, rating[, rated_at]``.  Ids are
compared exactly (case, spaces and Unicode are part of an id).

Scale notes: per-key counts and means are partial-then-final aggregates, so
the business that holds a tenth of all rows is combined map-side.  Tables per
key are written out before ratings are joined to them.  The join then
broadcasts a key table whose size is under the broadcast threshold, and Spark
splits the rows of a hot key between tasks where it is not.  Explicit
broadcasts are only of tables with a fixed bound: a one-row mean or the top
``k`` items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survrate.operators.ordering import number_rows
from survrate.storage import stored

# Support thresholds: a key with at most this many training rows is rare.
ALS_SUPPORT = 3
ITEM_CF_SUPPORT = 70

# Cold-start cohorts of a test row relative to the pruned training rows.
WARM, NEW_USER, NEW_ITEM, NEW_BOTH = "warm", "new_user", "new_item", "new_both"
COHORTS = [WARM, NEW_USER, NEW_ITEM, NEW_BOTH]

# Well-formed ids: 22 characters of this alphabet.
ID_PATTERN = r"^[A-Za-z0-9_-]{22}\z"


def key_counts(ratings: DataFrame, key: str) -> DataFrame:
    """``(key, n)``: rows per key, repeats counted."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def counts_of_both(ratings: DataFrame) -> DataFrame:
    """``(is_item, user_id, item_id, n)``: rows per user and rows per item, from one scan.

    The id of the other kind is NULL.
    """
    return ratings.groupingSets([[F.col("user_id")], [F.col("item_id")]], "user_id", "item_id").agg(
        F.grouping("user_id").alias("is_item"), F.count(F.lit(1)).alias("n"))


def sums_of_both(ratings: DataFrame) -> DataFrame:
    """``counts_of_both`` with each key's ``total`` of ratings, and how many of its rows have one."""
    return ratings.groupingSets([[F.col("user_id")], [F.col("item_id")]], "user_id", "item_id").agg(
        F.grouping("user_id").alias("is_item"), F.count(F.lit(1)).alias("n"),
        F.count("rating").alias("rated"), F.sum("rating").alias("total"))


def of_each_kind(keys: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The users and the items of ``counts_of_both``, each with ``columns``."""
    return (keys.filter("is_item = 0").select("user_id", *columns),
            keys.filter("is_item = 1").select("item_id", *columns))


def numbered_keys(keys: DataFrame) -> DataFrame:
    """``kind, id, idx`` and the other columns of ``keys``, a result like that of ``counts_of_both``.

    Users and items are numbered from 0 each, in ascending order of the id.
    """
    others = [c for c in keys.columns if c not in ("is_item", "user_id", "item_id")]
    named = keys.select(F.when(F.col("is_item") == 1, "item").otherwise("user").alias("kind"),
                        F.coalesce("user_id", "item_id").alias("id"), *others).dropna(subset=["id"])
    placed = stored(number_rows(named, [F.desc("kind"), F.asc("id")], "place"), "numbered-keys")
    users = placed.filter("kind = 'user'").count()
    index = F.col("place") - F.when(F.col("kind") == "item", users).otherwise(0)
    return placed.select("kind", "id", index.cast("int").alias("idx"), *others)


def low_support_keys(train: DataFrame, threshold: int) -> DataFrame:
    """Users and items with at most ``threshold`` training rows, as
    ``kind, id, n``."""
    users = key_counts(train, "user_id").filter(F.col("n") <= threshold).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n")
    items = key_counts(train, "item_id").filter(F.col("n") <= threshold).select(
        F.lit("item").alias("kind"), F.col("item_id").alias("id"), "n")
    return users.unionByName(items)


def kept_keys(train: DataFrame, threshold: int) -> DataFrame:
    """The part of ``counts_of_both`` above the threshold, written out.  It serves higher thresholds as well."""
    return stored(counts_of_both(train).filter(F.col("n") > threshold), "kept-keys")


def prune(train: DataFrame, threshold: int, keys: DataFrame | None = None) -> DataFrame:
    """Training rows whose user and item both have more than ``threshold``
    rows, counted once over the unpruned rows (a single pass, not a k-core).

    Rows are kept by semi-joins to the *kept* keys rather than anti-joins to
    the rare ones: with heavy-tailed activity most users are rare, so the kept
    sets are the small side, which can be broadcast instead of shuffling the
    ratings.  Jobs that prune the same rows more than once pass their ``kept_keys``.  Those
    above this threshold are written out, so that their own size decides on the broadcast.
    """
    keys = kept_keys(train, threshold) if keys is None else stored(keys.filter(F.col("n") > threshold), "kept-keys")
    kept_users, kept_items = of_each_kind(keys)
    return (train.join(kept_users, "user_id", "left_semi").join(kept_items, "item_id", "left_semi")
            .select(*train.columns))


def kcore_prune(train: DataFrame, threshold: int) -> DataFrame:
    """Remove rows of rare users or items, recounting until none is rare.

    After the first pruning, a round only looks up the rows of users and items that have
    just become rare, and takes those rows off the counts of the others.  These are few,
    so a round scans the rows but neither moves nor writes them.  Every round removes at
    least one user or item, so the loop ends; the result is the largest subset where
    every user and item has more than ``threshold`` rows.
    """
    rows = stored(prune(train, threshold), "kcore-rows")
    counts = stored(counts_of_both(rows).select("is_item", F.coalesce("user_id", "item_id").alias("id"), "n"), "kcore-counts")

    def ids(keys: DataFrame, is_item: int, name: str) -> DataFrame:
        return keys.filter(F.col("is_item") == is_item).select(F.col("id").alias(name))

    while True:
        rare = stored(counts.filter(F.col("n") <= threshold), "kcore-rare")
        enough = counts.filter(F.col("n") > threshold)
        if rare.isEmpty():
            return (rows.join(ids(enough, 0, "user_id"), "user_id", "left_semi")
                    .join(ids(enough, 1, "item_id"), "item_id", "left_semi").select(*train.columns))
        of_items = key_counts(rows.join(ids(rare, 0, "user_id"), "user_id", "left_semi"), "item_id")
        of_users = key_counts(rows.join(ids(rare, 1, "item_id"), "item_id", "left_semi"), "user_id")
        lost = stored(of_users.select(F.lit(0).alias("is_item"), F.col("user_id").alias("id"), F.col("n").alias("lost"))
                      .unionByName(of_items.select(F.lit(1).alias("is_item"), F.col("item_id").alias("id"),
                                                   F.col("n").alias("lost"))), "kcore-lost")
        counts = stored(enough.join(lost, ["is_item", "id"], "left").select(
            "is_item", "id", (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n")), "kcore-counts")


# Thresholds compared by ``support_threshold_sweep``.
SWEEP_THRESHOLDS = [0, 1, 2, 3, 5, 10, 15, 20, 30, 50, 70, 100]


def support_threshold_sweep(train: DataFrame, thresholds: list[int] = SWEEP_THRESHOLDS) -> DataFrame:
    """Rows, users and items that survive single-pass pruning at each
    threshold: ``threshold, n_rows, n_users, n_items``.

    A row survives threshold ``t`` exactly when ``min(user count, item count)
    > t``, and a user (item) is kept when its best row survives.  So one pass
    tags every row with that minimum, three aggregations histogram it, and a
    join against the (fixed, small) threshold list sums each histogram above
    the threshold -- no pruning is run per threshold.
    """
    spark = train.sparkSession
    users, items = of_each_kind(stored(counts_of_both(train), "key-counts"), "n")
    tagged = train.select("user_id", "item_id").join(users.withColumnRenamed("n", "nu"), "user_id").join(
        items.withColumnRenamed("n", "ni"), "item_id").select("user_id", "item_id", F.least("nu", "ni").alias("m"))
    row_hist = tagged.groupBy("m").agg(F.count(F.lit(1)).alias("c"))
    user_hist = tagged.groupBy("user_id").agg(F.max("m").alias("m")).groupBy("m").agg(F.count(F.lit(1)).alias("c"))
    item_hist = tagged.groupBy("item_id").agg(F.max("m").alias("m")).groupBy("m").agg(F.count(F.lit(1)).alias("c"))
    ts = spark.createDataFrame([(t,) for t in thresholds], "threshold int")

    def above(hist: DataFrame, name: str) -> DataFrame:
        # ``hist`` has one row per distinct count value; ``ts`` is the fixed list.
        j = F.broadcast(ts).join(hist, F.col("m") > F.col("threshold"), "left")
        return j.groupBy("threshold").agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias(name))

    return (above(row_hist, "n_rows").join(above(user_hist, "n_users"), "threshold")
            .join(above(item_hist, "n_items"), "threshold").orderBy("threshold"))


def cohort_of(known_user: Column, known_item: Column) -> Column:
    """The cold-start cohort of a row, from whether its user and its item are known."""
    return (F.when(known_user & known_item, F.lit(WARM)).when(known_item, F.lit(NEW_USER))
            .when(known_user, F.lit(NEW_ITEM)).otherwise(F.lit(NEW_BOTH)))


def tag_cohorts(test: DataFrame, pruned: DataFrame) -> DataFrame:
    """Every test row with its cohort: ``warm`` (user and item known),
    ``new_user`` (only the item known), ``new_item`` (only the user known),
    ``new_both``.  One pass: two left joins to the distinct known ids."""
    users, items = of_each_kind(stored(counts_of_both(pruned), "known-keys"))
    tagged = (test.join(users.withColumn("known_user", F.lit(True)), "user_id", "left")
              .join(items.withColumn("known_item", F.lit(True)), "item_id", "left"))
    cohort = cohort_of(F.col("known_user").isNotNull(), F.col("known_item").isNotNull())
    return tagged.select(*test.columns, cohort.alias("cohort"))


def cohort_summary(tagged: DataFrame) -> DataFrame:
    """Rows and distinct (user, item) pairs per cohort, all four present."""
    per_pair = tagged.groupBy("cohort", "user_id", "item_id").agg(F.count(F.lit(1)).alias("k"))
    per_cohort = per_pair.groupBy("cohort").agg(
        F.sum("k").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_pairs"))
    names = tagged.sparkSession.createDataFrame([(c,) for c in COHORTS], "cohort string")
    return names.join(per_cohort, "cohort", "left").select(
        "cohort", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"))


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in both, each once (set semantics)."""
    return a.intersect(b)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b``; survivors keep their repeats.
    NULLs compare equal, as in Spark's set operations."""
    other = b.distinct().select(*[F.col(c).alias(f"__b_{c}") for c in a.columns])
    same = None
    for c in a.columns:
        cond = a[c].eqNullSafe(other[f"__b_{c}"])
        same = cond if same is None else same & cond
    return a.join(other, same, "left_anti")


def union_rows(*frames: DataFrame) -> DataFrame:
    """Concatenation keeping repeats."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def new_both_distinct_rows(test: DataFrame, pruned: DataFrame) -> DataFrame:
    """Distinct test rows whose user and item are both absent from the pruned
    rows: the set intersection of the rows with an unknown user and the rows
    with an unknown item."""
    users, items = of_each_kind(stored(counts_of_both(pruned), "known-keys"))
    unknown_user = test.join(users, "user_id", "left_anti").select(*test.columns)
    unknown_item = test.join(items, "item_id", "left_anti").select(*test.columns)
    return intersect_rows(unknown_user, unknown_item)


def global_mean(ratings: DataFrame) -> DataFrame:
    """One row: ``n`` and ``mean_rating`` over all rows."""
    return ratings.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def mean_by(ratings: DataFrame, key: str) -> DataFrame:
    """``(key, n, mean_rating)`` per key."""
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def global_mean_rating(train: DataFrame, threshold: int) -> DataFrame:
    """The mean over all training rows and over the pruned rows."""
    return (global_mean(train).select(F.lit("all").alias("scope"), "n", "mean_rating")
            .unionByName(global_mean(prune(train, threshold)).select(F.lit("pruned").alias("scope"), "n", "mean_rating")))


def cold_start_predictions(tagged: DataFrame, means_source: DataFrame) -> DataFrame:
    """Fallback predictions for the cold rows of ``tagged``.

    ``new_user`` takes the item's mean, ``new_item`` the user's mean and
    ``new_both`` the mean of all rows of ``means_source``; the cohort alone
    picks the mean.  Means are computed only for the keys the cold rows need
    (a semi-join to their distinct ids before aggregating), so a large user
    base is not aggregated to answer a few cold rows.  The global mean is one
    row and is broadcast.
    """
    cold = tagged.filter(F.col("cohort") != WARM)
    needed = stored(cold.filter(F.col("cohort") != NEW_BOTH).select(
        F.when(F.col("cohort") == NEW_ITEM, F.col("user_id")).alias("user_id"),
        F.when(F.col("cohort") == NEW_USER, F.col("item_id")).alias("item_id")).distinct(), "fallback-keys")

    def means(key: str, name: str) -> DataFrame:
        wanted = needed.filter(F.col(key).isNotNull()).select(key)
        own = mean_by(means_source.join(wanted, key, "left_semi"), key)
        return stored(own.select(key, F.col("mean_rating").alias(name)), "fallback-means")

    item_means, user_means = means("item_id", "item_mean"), means("user_id", "user_mean")
    overall = F.broadcast(global_mean(means_source).select(F.col("mean_rating").alias("overall_mean")))
    joined = (cold.join(item_means, "item_id", "left").join(user_means, "user_id", "left")
              .crossJoin(overall))
    prediction = (F.when(F.col("cohort") == NEW_USER, F.col("item_mean"))
                  .when(F.col("cohort") == NEW_ITEM, F.col("user_mean"))
                  .otherwise(F.col("overall_mean")))
    return joined.select(*tagged.columns, prediction.alias("prediction"))


def id_dictionary(pruned: DataFrame) -> DataFrame:
    """Dense 0-based indices of the distinct users and items, in ascending
    UTF-8 byte order of the id, as ``kind, id, idx``."""
    def index(key: str, kind: str) -> DataFrame:
        ids = pruned.select(F.col(key).alias("id")).distinct()
        numbered = number_rows(ids, [F.col("id")], "idx")
        return numbered.select(F.lit(kind).alias("kind"), "id", F.col("idx").cast("int").alias("idx"))

    return index("user_id", "user").unionByName(index("item_id", "item"))


def encode_ratings(pruned: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ids by their dictionary indices: ``user_idx, item_idx, rating``."""
    users = dictionary.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    items = dictionary.filter(F.col("kind") == "item").select(F.col("id").alias("item_id"), F.col("idx").alias("item_idx"))
    return pruned.join(users, "user_id").join(items, "item_id").select("user_idx", "item_idx", "rating")


def index_ids(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ids by their dictionary indices, with all rows and other columns kept.

    An id that is not in the dictionary becomes NULL.
    """
    for kind in ("user", "item"):
        key = f"{kind}_id"
        own = dictionary.filter(F.col("kind") == kind).select(F.col("id").alias(key), "idx")
        ratings = ratings.join(own, key, "left").withColumn(key, F.col("idx")).drop("idx")
    return ratings


def train_test_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows whose (user, item) pair also occurs in training, with the
    pair's training count and mean."""
    tested = test.select("user_id", "item_id").distinct()
    pairs = train.join(tested, ["user_id", "item_id"], "left_semi").groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_train"), F.avg("rating").alias("train_mean"))
    return test.join(pairs, ["user_id", "item_id"]).select("user_id", "item_id", "rating", "n_train", "train_mean")


def unseen_test_ratings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows whose (user, item) pair does not occur in training, repeats kept.

    Hashes of the pairs come first, so that training ratings need not be moved with their
    ids.  Only training pairs whose hash is that of a test pair are compared by their ids.
    """
    pair = ["user_id", "item_id"]
    hashed = F.xxhash64(*pair).alias("hash")
    met = stored(test.select(hashed).join(train.select(hashed), "hash", "left_semi").distinct(), "met-hashes")
    seen = stored(train.select(*pair, hashed).join(met, "hash", "left_semi").select(*pair).distinct(), "seen-pairs")
    return test.join(seen, pair, "left_anti").select(*test.columns)


def duplicate_training_pairs(train: DataFrame) -> DataFrame:
    """(user, item) pairs with two or more training rows and how they differ.

    Exact repeats are collapsed first by an aggregation keyed by the whole
    row, whose partial step combines a flood of identical copies map-side;
    the per-pair aggregation then counts rows, distinct rows and distinct
    ratings over the collapsed rows.
    """
    rows = train.groupBy("user_id", "item_id", "rating", "rated_at").agg(F.count(F.lit(1)).alias("copies"))
    agg = rows.groupBy("user_id", "item_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_distinct("rating").cast("long").alias("n_ratings"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))
    return agg.filter(F.col("n_rows") >= 2).select(
        "user_id", "item_id", "n_rows", (F.col("n_rows") - F.col("distinct_rows")).alias("n_exact_repeats"),
        "n_ratings", "min_rating", "max_rating", "first_rated_at", "last_rated_at")


def latest_rating_per_pair(train: DataFrame) -> DataFrame:
    """One current row per (user, item): greatest ``rated_at``, then highest
    rating; ``n_versions`` counts the pair's rows.  A ``max`` over a struct
    ordered by (rated_at, rating) keeps this a partial aggregate."""
    latest = F.max(F.struct("rated_at", "rating"))
    agg = train.groupBy("user_id", "item_id").agg(latest.alias("v"), F.count(F.lit(1)).alias("n_versions"))
    return agg.select("user_id", "item_id", F.col("v.rating").alias("rating"),
                      F.col("v.rated_at").alias("rated_at"), F.col("n_versions").cast("long").alias("n_versions"))


def item_popularity_topk(train: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated items with distinct reviewers and mean rating.

    Rows per item come from one partial aggregate; only the ``k`` winners are
    then joined back for their exact distinct-reviewer counts.
    """
    per_item = mean_by(train, "item_id")
    order = [F.desc("n"), F.asc("item_id")]
    top = per_item.orderBy(*order).limit(k)
    # ``top`` has at most ``k`` rows: a bounded broadcast.
    reviewers = (train.join(F.broadcast(top.select("item_id")), "item_id", "left_semi")
                 .select("item_id", "user_id").distinct()
                 .groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users")))
    ranked = top.join(reviewers, "item_id").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "item_id",
        F.col("n").cast("long").alias("n"), F.col("n_users").cast("long").alias("n_users"), "mean_rating")
    return ranked


def approx_distinct_raters_per_item(train: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct reviewers per item.

    The sketch is a fixed-size partial aggregate, so the hot item costs one
    small register array per task instead of a distinct set.
    """
    return train.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("est_users"))


def rating_quality_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Data-quality issue counts for both rating tables, zero counts kept."""

    def issues(df: DataFrame, source: str) -> DataFrame:
        r = F.col("rating")
        out_of_range = F.isnan(r) | (r < 1) | (r > 5)
        half_step = (r * 2) == F.floor(r * 2)
        ids_ok = F.col("user_id").rlike(ID_PATTERN) & F.col("item_id").rlike(ID_PATTERN)
        per_row = df.groupBy("user_id", "item_id", "rating", "rated_at").agg(F.count(F.lit(1)).alias("c"))
        per_pair = per_row.groupBy("user_id", "item_id").agg(
            F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.when(out_of_range, F.col("c")).otherwise(0)).alias("oor"),
            F.sum(F.when(~out_of_range & ~half_step, F.col("c")).otherwise(0)).alias("nhs"),
            F.sum(F.when(~ids_ok, F.col("c")).otherwise(0)).alias("bad_id"))
        totals = per_pair.agg(
            F.sum(F.col("rows") - F.col("distinct_rows")).alias("exact_repeat"),
            F.sum(F.col("rows") - 1).alias("repeated_pair"),
            F.sum("oor").alias("rating_out_of_range"),
            F.sum("nhs").alias("rating_not_half_step"),
            F.sum("bad_id").alias("id_malformed"))
        names = ["exact_repeat", "repeated_pair", "rating_out_of_range", "rating_not_half_step", "id_malformed"]
        stacked = ", ".join(f"'{n}', coalesce(`{n}`, 0L)" for n in names)
        return totals.selectExpr(f"stack({len(names)}, {stacked}) as (issue, n)").select(
            F.lit(source).alias("source"), "issue", F.col("n").cast("long").alias("n"))

    return issues(train, "train").unionByName(issues(test, "test"))
