"""DuckDB SQL stating what the layout jobs return, over tables registered as
views under their own names."""

# Per-country counts under both layouts (raw country, raw salary test).
COUNT_UNDER_LAYOUTS_SQL = """
WITH c AS (
  SELECT country, CAST(count(*) AS BIGINT) AS n
  FROM survey_responses
  WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0')
  GROUP BY country
)
SELECT 'standard' AS layout, country, n FROM c
UNION ALL
SELECT 'partition' AS layout, country, n FROM c
"""

# Each valid row's range: the split is the weighted median of the per-country
# counts (country ascending, NULL first), never leaving range 1 empty.
RANGE_LAYOUT_ASSIGNMENT_SQL = """
WITH rows AS (
  SELECT respondent, country FROM survey_responses
  WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0')
),
c AS (SELECT country, count(*) AS n FROM rows GROUP BY country),
r AS (
  SELECT country,
         sum(n) OVER (ORDER BY country ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER () AS total,
         row_number() OVER (ORDER BY country ASC NULLS FIRST) AS pos,
         count(*) OVER () AS keys
  FROM c
),
best AS (SELECT pos FROM r WHERE pos < keys ORDER BY abs(cum * 2 - total), pos LIMIT 1)
SELECT rows.respondent, rows.country,
       CAST(CASE WHEN (SELECT count(*) FROM best) = 0 THEN 0
                 WHEN r.pos <= (SELECT pos FROM best) THEN 0 ELSE 1 END AS INTEGER) AS range_id
FROM rows JOIN r ON rows.country IS NOT DISTINCT FROM r.country
"""
