"""DuckDB SQL stating the final tables of the streaming jobs once all input
has been processed; the test suite compares the streamed tables with it."""

from survrate.plans.rating_sql import RATINGS_TEXT_SCAN_SQL
from survrate.plans.survey_sql import SURVEY_CSV_SCAN_SQL

# Usable raw salaries per cleaned country; no total row.
SURVEY_COUNTS_STREAM_SQL = """
SELECT replace(country, ',', '') AS country, CAST(count(*) AS BIGINT) AS n
FROM survey_responses
WHERE salary IS NOT NULL AND salary NOT IN ('NA', '0')
GROUP BY 1
"""

# Rows and mean rating per item over every training row.
ITEM_MEAN_RATINGS_STREAM_SQL = """
SELECT item_id, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM rating_train GROUP BY item_id
"""

# Rows and rating sum per item and UTC day.
DAILY_ITEM_RATING_COUNTS_STREAM_SQL = """
SELECT item_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n,
       sum(rating) AS rating_sum
FROM rating_train GROUP BY 1, 2
"""

# The ingested survey records equal a batch parse of every export line.
SURVEY_LINES_INGEST_STREAM_SQL = SURVEY_CSV_SCAN_SQL

# The ingested ratings equal the valid lines of a batch parse.
RATING_LINES_INGEST_STREAM_SQL = f"""
SELECT file_id, line_no, user_id, item_id, rating
FROM ({RATINGS_TEXT_SCAN_SQL}) AS scanned
WHERE status = 'ok'
"""

# Runs of at least five ratings of an item, at most twelve hours from one to the next.
REVIEW_BURST_SESSIONS_STREAM_SQL = """
WITH gaps AS (
  SELECT *, coalesce(epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER w > 43200000000, true) AS opens
  FROM rating_train WINDOW w AS (PARTITION BY item_id ORDER BY rated_at)
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY item_id ORDER BY rated_at ROWS UNBOUNDED PRECEDING) AS session FROM gaps
)
SELECT item_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n, avg(rating) AS mean_rating
FROM numbered GROUP BY item_id, session HAVING count(*) >= 5
"""
