"""Reference SQL (DuckDB dialect) stating exactly what some queries return,
over the tables registered as views under their own names. Tests compare
the Spark queries with these."""

# Whole-word match of 'health' in lower-cased text (no ASCII letter, digit
# or underscore directly before or after).
_HEALTH = r"regexp_matches(lower(text), '(^|[^a-z0-9_])health([^a-z0-9_]|$)')"

# draw(seed, id): first eight hex digits of md5('<seed>:<id>') over 2^32.
_DRAW = "(('0x' || substr(md5('{seed}:' || id), 1, 8))::UBIGINT / 4294967296.0)"

FILTER_LANGUAGE = "SELECT * FROM post_archive WHERE lang = 'en'"

FILTER_DATE_RANGE = """
SELECT * FROM post_archive
WHERE created_at >= TIMESTAMP '2018-03-14 00:00:00' AND created_at < TIMESTAMP '2018-03-16 00:00:00'
"""

FILTER_RADIUS = """
SELECT * FROM post_archive
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND 2 * 6371.0088 * asin(sqrt(
        pow(sin(radians(43.672267 - lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(43.672267)) * pow(sin(radians(-79.390415 - lon) / 2), 2))) <= 100
"""

FILTER_KEYWORD = f"SELECT * FROM post_archive WHERE text IS NOT NULL AND {_HEALTH}"

KEYWORD_VOLUME_BY_DAY = f"""
SELECT CAST(created_at AS DATE) AS day, lang, count(DISTINCT id) AS posts
FROM post_archive WHERE created_at IS NOT NULL AND text IS NOT NULL AND {_HEALTH}
GROUP BY 1, 2
"""

TRAINING_LABEL_COUNTS = """
SELECT sentiment, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM training_posts GROUP BY sentiment
"""

COUNT_RAW_ROWS = """
SELECT 'post_archive' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM post_archive
UNION ALL SELECT 'landed_posts', count(*), count(DISTINCT id) FROM landed_posts
UNION ALL SELECT 'training_posts', count(*), count(DISTINCT id) FROM training_posts
"""

LATE_ARRIVAL_PROFILE = """
SELECT CAST(captured_at AS DATE) AS capture_date, count(*) AS rows,
       count(*) FILTER (WHERE captured_at - created_at > INTERVAL 1 HOUR) AS late_rows,
       max(floor(date_diff('microsecond', created_at, captured_at) / 1000000.0))::BIGINT AS max_lag_seconds
FROM post_archive GROUP BY 1
"""

MOST_ACTIVE_AUTHORS = """
SELECT "user".id AS user_id, count(DISTINCT id) AS posts,
       arg_max("user".screen_name, (captured_at, id)) AS screen_name
FROM post_archive GROUP BY 1 ORDER BY posts DESC, user_id ASC LIMIT 20
"""

DEDUPE_ARCHIVE_POSTS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY captured_at DESC) AS rn FROM post_archive)
WHERE rn = 1
"""

MOST_RECENT_POSTS = """
SELECT * FROM post_archive
ORDER BY created_at DESC NULLS LAST, id DESC, captured_at DESC LIMIT 1000
"""

FLATTEN_POSTS = """
SELECT CAST(id AS VARCHAR) AS id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at, text AS tweet, source,
       CAST("user".id AS VARCHAR) AS user_id, "user".name AS user_name, "user".screen_name AS user_screen_name,
       coalesce("user".location, 'None') AS user_location
FROM post_archive
"""

DROP_INCOMPLETE_POSTS = """
SELECT * FROM landed_posts
WHERE coalesce(id, '') <> '' AND coalesce(created_at, '') <> '' AND coalesce(tweet, '') <> ''
  AND coalesce(source, '') <> '' AND coalesce(user_id, '') <> '' AND coalesce(user_name, '') <> ''
  AND coalesce(user_screen_name, '') <> '' AND coalesce(user_location, '') <> ''
"""

SAMPLE_TRAINING_ROWS = "SELECT * FROM training_posts WHERE " + _DRAW.format(seed=0) + " < 0.5"

SPLIT_TRAINING_ROWS = (
    "SELECT sentiment, id, created_at, type, username, tweet, "
    "CASE WHEN d < 0.98 THEN 'train' WHEN d < 0.99 THEN 'validation' ELSE 'test' END AS split "
    "FROM (SELECT *, " + _DRAW.format(seed=2000) + " AS d FROM training_posts)"
)

REMAP_LABELS = """
SELECT *, CAST(CASE WHEN sentiment = 4 THEN 1 ELSE sentiment END AS INTEGER) AS cleaned_sentiment
FROM training_posts
"""

ORACLES: dict[str, str] = {
    "filter_language": FILTER_LANGUAGE,
    "filter_date_range": FILTER_DATE_RANGE,
    "filter_radius": FILTER_RADIUS,
    "filter_keyword": FILTER_KEYWORD,
    "keyword_volume_by_day": KEYWORD_VOLUME_BY_DAY,
    "training_label_counts": TRAINING_LABEL_COUNTS,
    "count_raw_rows": COUNT_RAW_ROWS,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "most_active_authors": MOST_ACTIVE_AUTHORS,
    "most_recent_posts": MOST_RECENT_POSTS,
    "flatten_posts": FLATTEN_POSTS,
    "drop_incomplete_posts": DROP_INCOMPLETE_POSTS,
    "sample_training_rows": SAMPLE_TRAINING_ROWS,
    "split_training_rows": SPLIT_TRAINING_ROWS,
    "remap_labels": REMAP_LABELS,
}
