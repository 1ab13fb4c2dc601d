"""DuckDB SQL stating what each rating job returns, over tables registered as
views under their own names.  The test suite runs these beside the Spark jobs
and compares the rows (floats with a tolerance).

The Pearson SQL pairs raw rows exactly as the definition reads, with no
pre-aggregation or symmetry, so it checks the optimised Spark plan
independently.
"""

PREP_T = 3
CF_T = 70


def pruned_cte(t: int) -> str:
    """Training rows whose user and item both have more than ``t`` rows."""
    return f"""pruned AS (
  SELECT r.* FROM rating_train r
  WHERE r.user_id IN (SELECT user_id FROM rating_train GROUP BY user_id HAVING count(*) > {t})
    AND r.item_id IN (SELECT item_id FROM rating_train GROUP BY item_id HAVING count(*) > {t})
)"""


def cohorts_cte(t: int) -> str:
    """Test rows tagged with their cold-start cohort."""
    return pruned_cte(t) + """,
cohorts AS (
  SELECT s.user_id, s.item_id, s.rating, s.rated_at,
         CASE WHEN ku.user_id IS NOT NULL AND ki.item_id IS NOT NULL THEN 'warm'
              WHEN ki.item_id IS NOT NULL THEN 'new_user'
              WHEN ku.user_id IS NOT NULL THEN 'new_item'
              ELSE 'new_both' END AS cohort
  FROM rating_test s
  LEFT JOIN (SELECT DISTINCT user_id FROM pruned) ku ON s.user_id = ku.user_id
  LEFT JOIN (SELECT DISTINCT item_id FROM pruned) ki ON s.item_id = ki.item_id
)"""


def moments_cte(group: str, member: str, left: str, right: str) -> str:
    """Co-moment sums over every ordered pair of pruned rows sharing ``group``."""
    return f""",
pair_rows AS (
  SELECT a.{member} AS {left}, b.{member} AS {right}, a.rating AS x, b.rating AS y
  FROM pruned a JOIN pruned b ON a.{group} = b.{group}
),
moments AS (
  SELECT {left}, {right}, CAST(count(*) AS DOUBLE) AS n, sum(x) AS sx, sum(y) AS sy,
         sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy
  FROM pair_rows GROUP BY {left}, {right}
)"""


WEIGHT_EXPR = """CASE WHEN n * sxx - sx * sx <= 1e-12 * n * sxx OR n * syy - sy * sy <= 1e-12 * n * syy THEN 0.0
            ELSE (n * sxy - sx * sy) / (sqrt(n * sxx - sx * sx) * sqrt(n * syy - sy * sy)) END"""


def weights_cte(t: int) -> str:
    return cohorts_cte(t) + moments_cte("user_id", "item_id", "item_i", "item_j") + f""",
weights AS (
  SELECT item_i, item_j, CAST(n AS BIGINT) AS n_common, {WEIGHT_EXPR} AS weight FROM moments
)"""


CLAMP_EXPR = "CASE WHEN den IS NULL OR den = 0 THEN 1.0 ELSE greatest(1.0, least(5.0, num / den)) END"


def holdout_neighbors_cte(t: int) -> str:
    return weights_cte(t) + """,
warm AS (SELECT * FROM cohorts WHERE cohort = 'warm'),
neighbors AS (
  SELECT a.user_id, a.item_id AS item_i, b.item_id AS item_j, b.rating AS rating_j, w.weight
  FROM warm a JOIN warm b ON a.user_id = b.user_id
  JOIN weights w ON w.item_i = a.item_id AND w.item_j = b.item_id
)"""


def train_neighbors_cte(t: int) -> str:
    return weights_cte(t) + """,
warm AS (SELECT * FROM cohorts WHERE cohort = 'warm'),
targets AS (SELECT DISTINCT user_id, item_id FROM warm),
neighbors AS (
  SELECT a.user_id, a.item_id AS item_i, h.item_id AS item_j, h.rating AS rating_j, w.weight
  FROM targets a JOIN pruned h ON a.user_id = h.user_id
  JOIN weights w ON w.item_i = a.item_id AND w.item_j = h.item_id
)"""


def fallback_select(means_source: str) -> str:
    """Cold cohort predictions from means over ``means_source``."""
    return f"""
  SELECT c.user_id, c.item_id, c.rating, c.cohort,
         CASE c.cohort WHEN 'new_user' THEN im.m WHEN 'new_item' THEN um.m
              ELSE (SELECT avg(rating) FROM {means_source}) END AS prediction
  FROM cohorts c
  LEFT JOIN (SELECT item_id, avg(rating) AS m FROM {means_source} GROUP BY item_id) im ON c.item_id = im.item_id
  LEFT JOIN (SELECT user_id, avg(rating) AS m FROM {means_source} GROUP BY user_id) um ON c.user_id = um.user_id
  WHERE c.cohort <> 'warm'"""


def item_cf_scored_cte(t: int, neighbors_cte: str) -> str:
    return neighbors_cte + f""",
scores AS (
  SELECT user_id, item_i AS item_id, sum(rating_j * weight) AS num, sum(abs(weight)) AS den
  FROM neighbors GROUP BY user_id, item_i
),
scored AS (
  SELECT w.user_id, w.item_id, w.rating, {CLAMP_EXPR} AS prediction, 'warm' AS cohort
  FROM warm w LEFT JOIN scores s ON w.user_id = s.user_id AND w.item_id = s.item_id
  UNION ALL
  SELECT user_id, item_id, rating, prediction, cohort FROM ({fallback_select('rating_train')})
)"""


BUCKETS_VALUES = """(VALUES (0, '>= 0 and < 1'), (1, '>= 1 and < 2'), (2, '>= 2 and < 3'),
        (3, '>= 3 and < 4'), (4, '>= 4')) AS k(bucket, label)"""


def metrics_select(error_expr: str) -> str:
    return f""",
errs AS (SELECT {error_expr} AS e FROM scored),
bucketed AS (SELECT CASE WHEN isnan(e) OR e >= 4 THEN 4 ELSE CAST(floor(e) AS INTEGER) END AS bucket FROM errs)
SELECT CAST(k.bucket AS INTEGER) AS bucket, k.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       (SELECT sqrt(avg(e * e)) FROM errs) AS rmse
FROM {BUCKETS_VALUES}
LEFT JOIN (SELECT bucket, count(*) AS n FROM bucketed GROUP BY bucket) c ON c.bucket = k.bucket
"""


QUANTIZED_ERROR = "abs(rating - floor(prediction * 1e6 + 0.5) / 1e6)"

# ------------------------------------------------------------------ queries

LOW_SUPPORT_KEYS_SQL = f"""
SELECT 'user' AS kind, user_id AS id, CAST(count(*) AS BIGINT) AS n FROM rating_train
GROUP BY user_id HAVING count(*) <= {PREP_T}
UNION ALL
SELECT 'item', item_id, CAST(count(*) AS BIGINT) FROM rating_train
GROUP BY item_id HAVING count(*) <= {PREP_T}
"""

PRUNED_TRAINING_RATINGS_SQL = f"""
WITH {pruned_cte(PREP_T)}
SELECT user_id, item_id, rating, rated_at FROM pruned
"""

TEST_COHORTS_SQL = f"""
WITH {cohorts_cte(PREP_T)}
SELECT user_id, item_id, rating, cohort FROM cohorts
"""

COHORT_SUMMARY_SQL = f"""
WITH {cohorts_cte(PREP_T)}
SELECT k.cohort, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(c.n_pairs, 0) AS BIGINT) AS n_pairs
FROM (VALUES ('warm'), ('new_user'), ('new_item'), ('new_both')) AS k(cohort)
LEFT JOIN (SELECT cohort, count(*) AS n_rows, count(DISTINCT (user_id, item_id)) AS n_pairs
           FROM cohorts GROUP BY cohort) c ON c.cohort = k.cohort
"""

NEW_BOTH_DISTINCT_ROWS_SQL = f"""
WITH {pruned_cte(PREP_T)}
SELECT DISTINCT user_id, item_id, rating, rated_at FROM rating_test
WHERE user_id NOT IN (SELECT user_id FROM pruned) AND item_id NOT IN (SELECT item_id FROM pruned)
"""

GLOBAL_MEAN_RATING_SQL = f"""
WITH {pruned_cte(PREP_T)}
SELECT 'all' AS scope, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM rating_train
UNION ALL
SELECT 'pruned', CAST(count(*) AS BIGINT), avg(rating) FROM pruned
"""

USER_MEAN_RATINGS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM rating_train GROUP BY user_id
"""

ITEM_MEAN_RATINGS_SQL = """
SELECT item_id, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM rating_train GROUP BY item_id
"""

COLD_START_FALLBACK_SQL = f"""
WITH {cohorts_cte(3)}
SELECT 'als' AS variant, user_id, item_id, rating, cohort, prediction FROM ({fallback_select('pruned')})
UNION ALL
SELECT * FROM (
  WITH {cohorts_cte(70)}
  SELECT 'item_cf' AS variant, user_id, item_id, rating, cohort, prediction FROM ({fallback_select('rating_train')})
)
"""

ID_DICTIONARY_SQL = f"""
WITH {pruned_cte(PREP_T)}
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM pruned)
UNION ALL
SELECT 'item', item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT item_id FROM pruned)
"""

ENCODED_TRAINING_RATINGS_SQL = f"""
WITH {pruned_cte(PREP_T)},
users AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
          FROM (SELECT DISTINCT user_id FROM pruned)),
items AS (SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS item_idx
          FROM (SELECT DISTINCT item_id FROM pruned))
SELECT u.user_idx, i.item_idx, p.rating
FROM pruned p JOIN users u ON p.user_id = u.user_id JOIN items i ON p.item_id = i.item_id
"""

TRAIN_TEST_OVERLAP_SQL = """
SELECT s.user_id, s.item_id, s.rating, p.n_train, p.train_mean
FROM rating_test s
JOIN (SELECT user_id, item_id, CAST(count(*) AS BIGINT) AS n_train, avg(rating) AS train_mean
      FROM rating_train GROUP BY user_id, item_id) p
  ON s.user_id = p.user_id AND s.item_id = p.item_id
"""

DUPLICATE_TRAINING_PAIRS_SQL = """
SELECT user_id, item_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count(DISTINCT (rating, rated_at)) AS BIGINT) AS n_exact_repeats,
       CAST(count(DISTINCT rating) AS BIGINT) AS n_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM rating_train GROUP BY user_id, item_id HAVING count(*) >= 2
"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, item_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
       CAST(count(*) AS BIGINT) AS n_versions
FROM rating_train GROUP BY user_id, item_id
"""

ITEM_POPULARITY_TOPK_SQL = """
WITH per AS (
  SELECT item_id, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
         avg(rating) AS mean_rating
  FROM rating_train GROUP BY item_id
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n, n_users, mean_rating
FROM per ORDER BY n DESC, item_id LIMIT 10
"""

RATING_QUALITY_REPORT_SQL = """
WITH src AS (
  SELECT 'train' AS source, user_id, item_id, rating, rated_at FROM rating_train
  UNION ALL SELECT 'test', user_id, item_id, rating, rated_at FROM rating_test
),
per AS (
  SELECT source,
    count(*) - count(DISTINCT (user_id, item_id, rating, rated_at)) AS exact_repeat,
    count(*) - count(DISTINCT (user_id, item_id)) AS repeated_pair,
    count(*) FILTER (WHERE isnan(rating) OR rating < 1 OR rating > 5) AS rating_out_of_range,
    count(*) FILTER (WHERE NOT (isnan(rating) OR rating < 1 OR rating > 5)
                     AND rating * 2 <> floor(rating * 2)) AS rating_not_half_step,
    count(*) FILTER (WHERE NOT (regexp_full_match(user_id, '[A-Za-z0-9_-]{22}')
                                AND regexp_full_match(item_id, '[A-Za-z0-9_-]{22}'))) AS id_malformed
  FROM src GROUP BY source
),
sources AS (SELECT * FROM (VALUES ('train'), ('test')) AS s(source))
SELECT s.source, i.issue, CAST(coalesce(CASE i.issue
    WHEN 'exact_repeat' THEN p.exact_repeat WHEN 'repeated_pair' THEN p.repeated_pair
    WHEN 'rating_out_of_range' THEN p.rating_out_of_range
    WHEN 'rating_not_half_step' THEN p.rating_not_half_step
    ELSE p.id_malformed END, 0) AS BIGINT) AS n
FROM sources s
CROSS JOIN (VALUES ('exact_repeat'), ('repeated_pair'), ('rating_out_of_range'),
                   ('rating_not_half_step'), ('id_malformed')) AS i(issue)
LEFT JOIN per p ON p.source = s.source
"""

RATINGS_TEXT_SCAN_SQL = r"""
WITH headers AS (SELECT file_id, line AS header FROM rating_lines WHERE line_no = 0),
body AS (
  SELECT l.file_id, l.line_no, l.line FROM rating_lines l LEFT JOIN headers h ON l.file_id = h.file_id
  WHERE h.header IS NULL OR l.line <> h.header
),
parts AS (SELECT file_id, line_no, string_split(line, ',') AS p FROM body),
judged AS (
  SELECT file_id, line_no, p,
         regexp_replace(p[3], '^[ \t]+|[ \t]+$', '', 'g') AS stars
  FROM parts
),
flagged AS (
  SELECT *, coalesce(len(p) >= 3 AND regexp_matches(stars, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false) AS ok
  FROM judged
)
SELECT file_id, line_no,
       CASE WHEN ok THEN p[1] END AS user_id,
       CASE WHEN ok THEN p[2] END AS item_id,
       CASE WHEN ok THEN TRY_CAST(stars AS DOUBLE) END AS rating,
       CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status
FROM flagged
"""

CO_RATING_PAIRS_SQL = f"""
WITH {pruned_cte(CF_T)}
SELECT a.user_id, a.item_id AS item_i, b.item_id AS item_j, a.rating AS rating_i, b.rating AS rating_j
FROM pruned a JOIN pruned b ON a.user_id = b.user_id
"""

CO_RATING_VOLUME_PER_USER_SQL = f"""
WITH {pruned_cte(CF_T)},
per AS (SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows FROM pruned GROUP BY user_id)
SELECT user_id, n_rows, n_rows * n_rows AS n_pairs,
       CAST(n_rows * n_rows AS DOUBLE) / sum(n_rows * n_rows) OVER () AS share
FROM per
"""

ITEM_PAIR_SUPPORT_SQL = f"""
WITH {pruned_cte(CF_T)}
SELECT a.item_id AS item_i, b.item_id AS item_j, CAST(count(*) AS BIGINT) AS n_common,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS n_users
FROM pruned a JOIN pruned b ON a.user_id = b.user_id
GROUP BY a.item_id, b.item_id
"""

CO_RATED_MEANS_SQL = f"""
WITH {pruned_cte(CF_T)}{moments_cte("user_id", "item_id", "item_i", "item_j")}
SELECT item_i, item_j, sx / n AS mean_i, sy / n AS mean_j FROM moments
"""

ITEM_PEARSON_WEIGHTS_SQL = f"""
WITH {pruned_cte(CF_T)}{moments_cte("user_id", "item_id", "item_i", "item_j")}
SELECT item_i, item_j, CAST(n AS BIGINT) AS n_common, {WEIGHT_EXPR} AS weight FROM moments
"""

USER_PEARSON_WEIGHTS_SQL = f"""
WITH {pruned_cte(CF_T)}{moments_cte("item_id", "user_id", "user_u", "user_v")}
SELECT user_u, user_v, CAST(n AS BIGINT) AS n_common, {WEIGHT_EXPR} AS weight FROM moments
"""

ITEM_TOP_NEIGHBORS_SQL = f"""
WITH {weights_cte(CF_T)},
ranked AS (
  SELECT item_i, item_j, weight, n_common,
         row_number() OVER (PARTITION BY item_i ORDER BY weight DESC, item_j) AS rank
  FROM weights WHERE item_i <> item_j AND weight > 0
)
SELECT item_i, CAST(rank AS INTEGER) AS rank, item_j, weight, n_common FROM ranked WHERE rank <= 20
"""

NEIGHBOR_WEIGHTS_SQL = f"""
WITH {holdout_neighbors_cte(CF_T)}
SELECT user_id, item_i, item_j, rating_j, weight FROM neighbors
"""

WEIGHTED_PREDICTIONS_SQL = f"""
WITH {holdout_neighbors_cte(CF_T)},
agg AS (SELECT user_id, item_i AS item_id, sum(rating_j * weight) AS num, sum(abs(weight)) AS den
        FROM neighbors GROUP BY user_id, item_i)
SELECT user_id, item_id, num, den, CASE WHEN den = 0 THEN NULL ELSE num / den END AS ratio,
       {CLAMP_EXPR} AS prediction
FROM agg
"""

ITEM_CF_PREDICTION_SQL = f"""
WITH {item_cf_scored_cte(CF_T, holdout_neighbors_cte(CF_T))}
SELECT user_id, item_id, rating, prediction, cohort FROM scored
"""

ITEM_CF_PREDICTION_TRAIN_SQL = f"""
WITH {item_cf_scored_cte(CF_T, train_neighbors_cte(CF_T))}
SELECT user_id, item_id, rating, prediction, cohort FROM scored
"""

ITEM_CF_METRICS_SQL = f"WITH {item_cf_scored_cte(CF_T, holdout_neighbors_cte(CF_T))}" + metrics_select(QUANTIZED_ERROR)

ITEM_CF_METRICS_TRAIN_SQL = f"WITH {item_cf_scored_cte(CF_T, train_neighbors_cte(CF_T))}" + metrics_select(QUANTIZED_ERROR)

PREDICTION_ERRORS_SQL = f"""
WITH {item_cf_scored_cte(CF_T, train_neighbors_cte(CF_T))},
q AS (SELECT *, floor(prediction * 1e6 + 0.5) / 1e6 AS p FROM scored)
SELECT user_id, item_id, rating, prediction, cohort, abs(rating - p) AS abs_error,
       (rating - p) * (rating - p) AS squared_error,
       CAST(CASE WHEN isnan(abs(rating - p)) OR abs(rating - p) >= 4 THEN 4
                 ELSE floor(abs(rating - p)) END AS INTEGER) AS bucket
FROM q
"""

PREDICTION_COVERAGE_SQL = """
SELECT mode, CAST(n AS BIGINT) AS n_predictions, CAST(n AS BIGINT) AS n_test, CAST(0 AS BIGINT) AS n_missing
FROM (VALUES ('holdout'), ('train')) AS m(mode), (SELECT count(*) AS n FROM rating_test)
"""

GLOBAL_MEAN_BASELINE_METRICS_SQL = f"""
WITH m AS (SELECT avg(rating) AS g FROM rating_train),
errs AS (SELECT abs(rating - (SELECT g FROM m)) AS e FROM rating_test),
bucketed AS (SELECT CASE WHEN e >= 4 THEN 4 ELSE CAST(floor(e) AS INTEGER) END AS bucket FROM errs)
SELECT CAST(k.bucket AS INTEGER) AS bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       (SELECT sqrt(avg(e * e)) FROM errs) AS rmse, (SELECT g FROM m) AS global_mean
FROM {BUCKETS_VALUES}
LEFT JOIN (SELECT bucket, count(*) AS n FROM bucketed GROUP BY bucket) c ON c.bucket = k.bucket
"""

COHORT_ERROR_METRICS_SQL = f"""
WITH {item_cf_scored_cte(CF_T, holdout_neighbors_cte(CF_T))},
errs AS (SELECT cohort, abs(rating - floor(prediction * 1e6 + 0.5) / 1e6) AS e FROM scored)
SELECT 'holdout' AS mode, cohort, CAST(count(*) AS BIGINT) AS n, sqrt(avg(e * e)) AS rmse, avg(e) AS mae
FROM errs GROUP BY cohort
UNION ALL
SELECT * FROM (
  WITH {item_cf_scored_cte(CF_T, train_neighbors_cte(CF_T))},
  errs AS (SELECT cohort, abs(rating - floor(prediction * 1e6 + 0.5) / 1e6) AS e FROM scored)
  SELECT 'train' AS mode, cohort, CAST(count(*) AS BIGINT) AS n, sqrt(avg(e * e)) AS rmse, avg(e) AS mae
  FROM errs GROUP BY cohort
)
"""

SUPPORT_THRESHOLD_SWEEP_SQL = """
WITH ts AS (SELECT * FROM (VALUES (0), (1), (2), (3), (5), (10), (15), (20), (30), (50), (70), (100)) AS v(threshold)),
uc AS (SELECT user_id, count(*) AS n FROM rating_train GROUP BY user_id),
ic AS (SELECT item_id, count(*) AS n FROM rating_train GROUP BY item_id),
kept AS (
  SELECT ts.threshold, r.user_id, r.item_id
  FROM ts, rating_train r JOIN uc ON r.user_id = uc.user_id JOIN ic ON r.item_id = ic.item_id
  WHERE uc.n > ts.threshold AND ic.n > ts.threshold
)
SELECT CAST(ts.threshold AS INTEGER) AS threshold,
       CAST(count(k.user_id) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT k.user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT k.item_id) AS BIGINT) AS n_items
FROM ts LEFT JOIN kept k ON k.threshold = ts.threshold
GROUP BY ts.threshold
"""


UNSEEN_TEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at FROM rating_test s
WHERE NOT EXISTS (SELECT 1 FROM rating_train r WHERE r.user_id = s.user_id AND r.item_id = s.item_id)
"""

# Every unrated item of every known user is scored, then ranked.
ITEM_CF_RECOMMENDATIONS_SQL = f"""
WITH {weights_cte(CF_T)},
sums AS (
  SELECT p.user_id, w.item_i AS item_id, sum(p.rating * w.weight) AS num, sum(abs(w.weight)) AS den
  FROM pruned p JOIN weights w ON w.item_j = p.item_id GROUP BY ALL
),
scored AS (
  SELECT u.user_id, i.item_id,
         CASE WHEN coalesce(den, 0) = 0 THEN 1.0
              ELSE floor(greatest(1.0, least(5.0, num / den)) * 1e6 + 0.5) / 1e6 END AS score
  FROM (SELECT DISTINCT user_id FROM pruned) u CROSS JOIN (SELECT DISTINCT item_id FROM pruned) i
  LEFT JOIN sums s ON s.user_id = u.user_id AND s.item_id = i.item_id
  WHERE NOT EXISTS (SELECT 1 FROM rating_train r WHERE r.user_id = u.user_id AND r.item_id = i.item_id)
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
       item_id, score
FROM scored QUALIFY rank <= 10
"""

RATING_FEATURES_AS_OF_SQL = """
WITH numbered AS (
  SELECT *, count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean,
         count(*) OVER i AS item_n, avg(rating) OVER i AS item_mean, count(*) OVER a AS all_n, avg(rating) OVER a AS all_mean
  FROM rating_train
  WINDOW u AS (PARTITION BY user_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         i AS (PARTITION BY item_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         a AS (ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT user_id, item_id, rating, rated_at, user_n, user_mean, item_n, item_mean, all_n, all_mean FROM numbered
"""

# Sums of halves are exact, so |n * sum_before - n_before * sum| ties where |S| does.
ITEM_RATING_SHIFTS_SQL = """
WITH items AS (
  SELECT item_id, count(*) AS n, sum(rating) AS total, stddev_pop(rating) AS spread
  FROM rating_train GROUP BY item_id HAVING min(rating) < max(rating)
),
moments AS (
  SELECT item_id, rated_at, coalesce(sum(count(*)) OVER w, 0) AS n_before, coalesce(sum(sum(rating)) OVER w, 0) AS total_before
  FROM rating_train GROUP BY item_id, rated_at
  WINDOW w AS (PARTITION BY item_id ORDER BY rated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
ranked AS (
  SELECT *, abs(n * total_before - n_before * total) AS drift,
         row_number() OVER (PARTITION BY item_id ORDER BY abs(n * total_before - n_before * total) DESC, rated_at) AS place
  FROM moments JOIN items USING (item_id) WHERE n_before > 0
)
SELECT item_id, rated_at AS shift_at, CAST(n_before AS BIGINT) AS n_before, CAST(n - n_before AS BIGINT) AS n_after,
       total_before / n_before AS mean_before, (total - total_before) / (n - n_before) AS mean_after,
       drift / n / (spread * sqrt(n)) AS score, drift / n / (spread * sqrt(n)) > 1.358 AS shifted
FROM ranked WHERE place = 1
"""


def _weights_select(ratings: str) -> str:
    """Item weights over ``ratings`` (a table), all rows paired anew."""
    return f"""
  SELECT item_i, item_j, n AS n_common, {WEIGHT_EXPR} AS weight FROM (
    SELECT a.item_id AS item_i, b.item_id AS item_j, CAST(count(*) AS DOUBLE) AS n, sum(a.rating) AS sx, sum(b.rating) AS sy,
           sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy, sum(a.rating * b.rating) AS sxy
    FROM {ratings}_kept a JOIN {ratings}_kept b ON a.user_id = b.user_id GROUP BY 1, 2)"""


def _kept_select(ratings: str) -> str:
    return f"""
  SELECT * FROM {ratings}
  WHERE user_id IN (SELECT user_id FROM {ratings} GROUP BY user_id HAVING count(*) > {CF_T})
    AND item_id IN (SELECT item_id FROM {ratings} GROUP BY item_id HAVING count(*) > {CF_T})"""


ITEM_WEIGHTS_UPDATE_SQL = f"""
WITH before AS (SELECT user_id, item_id, rating FROM rating_train),
after AS (
  SELECT * FROM before UNION ALL
  SELECT user_id, item_id, rating FROM ({RATINGS_TEXT_SCAN_SQL}) WHERE status = 'ok'
),
before_kept AS ({_kept_select("before")}), after_kept AS ({_kept_select("after")}),
old AS ({_weights_select("before")}), new AS ({_weights_select("after")})
SELECT new.item_i, new.item_j, CAST(coalesce(old.n_common, 0) AS BIGINT) AS old_n_common,
       CAST(new.n_common AS BIGINT) AS n_common, old.weight AS old_weight, new.weight
FROM new LEFT JOIN old ON new.item_i = old.item_i AND new.item_j = old.item_j
WHERE new.n_common > coalesce(old.n_common, 0)
"""
