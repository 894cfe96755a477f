"""The jobs of `trendlake.plans.jobs` restated as DuckDB SQL over the landed tables.

Tests run both and compare the rows. Each constant is named for the job it
restates. The tables are views named `trend_responses`, `trend_places`,
`flow_runs` and `old_lake`. The report clock is the local time of the latest
request, as in the jobs, and the sample seed is 42.
"""

ISO_INSTANT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"

# Valid responses, the counted one per place and minute, their observations
# with each snapshot's median, and the categorized lake rows.
BASE_CTES = f"""
parsed AS (
  SELECT response_id, run_id, collector, place_id, requested_at, landed_at, http_status, body,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' THEN json_extract(body, '$[0]') END AS first
  FROM trend_responses
), valid AS (
  SELECT response_id, run_id, collector, place_id, requested_at, landed_at, http_status, body,
         CAST(json_extract_string(first, '$.as_of') AS TIMESTAMPTZ) AS as_of,
         json_extract(first, '$.trends') AS trends
  FROM parsed
  WHERE coalesce(regexp_full_match(json_extract_string(first, '$.as_of'), '{ISO_INSTANT}'), false)
    AND coalesce(json_array_length(json_extract(first, '$.trends')), 0) > 0
), snaps AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY place_id, date_trunc('minute', as_of)
                             ORDER BY landed_at DESC, response_id DESC) = 1
), obs AS (
  SELECT s.place_id, s.as_of, CAST(u.o - 1 AS BIGINT) AS pos,
         json_extract_string(u.t, '$.name') AS name,
         CASE WHEN json_type(u.t, '$.tweet_volume') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(u.t, '$.tweet_volume') AS BIGINT) END AS tweet_volume,
         json_extract_string(u.t, '$.url') AS url
  FROM snaps s, unnest(json_extract(s.trends, '$[*]')) WITH ORDINALITY AS u(t, o)
), labeled AS (
  SELECT *, coalesce(starts_with(name, '#'), false) AS is_hashtag,
         median(CASE WHEN NOT coalesce(starts_with(name, '#'), false) THEN tweet_volume END)
           OVER (PARTITION BY place_id, as_of) AS median_volume,
         CAST(timezone('Africa/Lagos', as_of) AS DATE) AS date,
         CAST(hour(timezone('Africa/Lagos', as_of)) AS INTEGER) AS hour,
         CAST(minute(timezone('Africa/Lagos', as_of)) AS INTEGER) AS minute
  FROM obs
), fanout AS (
  SELECT place_id, as_of, pos, name, tweet_volume, date, hour, minute, c.category
  FROM labeled, unnest(CASE WHEN is_hashtag THEN ['hashtags']
                            WHEN tweet_volume IS NULL THEN ['emerging_trends']
                            WHEN tweet_volume >= median_volume THEN ['trending', 'top_trending']
                            ELSE ['trending', 'low_trending'] END) AS c(category)
), lake AS (
  SELECT place_id, as_of, pos, name, tweet_volume, date, hour, minute, category FROM fanout
), clock AS (
  SELECT timezone('Africa/Lagos', max(requested_at)) AS now FROM trend_responses
), recent AS (
  SELECT lake.* FROM lake, clock
  WHERE lake.date = CAST(clock.now AS DATE) AND lake.hour IN (hour(clock.now), hour(clock.now) - 1)
), current_rows AS (
  SELECT lake.* FROM lake, clock
  WHERE lake.date = CAST(clock.now AS DATE) AND lake.hour = hour(clock.now)
), latest_rows AS (
  SELECT * EXCLUDE (newest) FROM (
    SELECT *, max(minute) OVER (PARTITION BY place_id, category) AS newest FROM current_rows
  ) WHERE minute = newest
)"""


def _sql(body: str) -> str:
    body = body.strip()
    if body.startswith(","):
        return f"WITH {BASE_CTES.strip()}{body}\n"
    return f"WITH {BASE_CTES.strip()}\n{body}\n"


def _bucket(seed: int = 42) -> str:
    return (
        f"CAST(('0x' || substr(md5('{seed}|' || place_id || '|' || strftime(date, '%Y-%m-%d') || '|' || hour"
        " || '|' || minute || '|' || pos), 1, 8)) AS BIGINT) % 10000"
    )


def _threshold() -> str:
    return "CASE WHEN category = 'hashtags' THEN 6000 ELSE 7000 END"


PAYLOAD_SCAN_SQL = """
SELECT response_id, place_id, landed_at,
       CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' THEN json_extract_string(body, '$[0].as_of') END AS as_of_text,
       CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
            THEN CAST(json_array_length(body, '$[0].trends') AS INTEGER) END AS trend_count
FROM trend_responses
"""

LOCAL_TIMESTAMP_SQL = f"""
WITH scan AS ({PAYLOAD_SCAN_SQL}), parsed AS (
  SELECT response_id, as_of_text,
         CASE WHEN regexp_full_match(as_of_text, '{ISO_INSTANT}') THEN CAST(as_of_text AS TIMESTAMPTZ) END AS as_of
  FROM scan WHERE as_of_text IS NOT NULL
)
SELECT response_id, as_of_text, as_of, timezone('Africa/Lagos', as_of) AS local_time FROM parsed
"""

TRENDS_FLATTEN_SQL = _sql("SELECT place_id, as_of, pos, name, tweet_volume, url FROM obs")
SNAPSHOT_STAMP_SQL = _sql("SELECT place_id, as_of, pos, date, hour, minute FROM labeled")
HASHTAG_FLAG_SQL = _sql("SELECT place_id, as_of, pos, name, is_hashtag FROM labeled")
INGEST_RESPONSES_SQL = _sql("SELECT * FROM lake")

PAYLOAD_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT response_id, place_id, landed_at, http_status,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'ARRAY' OR json_array_length(body) = 0 THEN 'no_payload'
              WHEN NOT coalesce(regexp_full_match(json_extract_string(body, '$[0].as_of'), '{ISO_INSTANT}'), false) THEN 'bad_as_of'
              WHEN coalesce(json_array_length(body, '$[0].trends'), 0) = 0 THEN 'no_trends'
         END AS reason
  FROM trend_responses
) WHERE reason IS NOT NULL
"""

FILTER_EMERGING_SQL = _sql(
    "SELECT place_id, as_of, pos, name, tweet_volume FROM labeled WHERE tweet_volume IS NULL AND NOT is_hashtag"
)
FILTER_TRENDING_SQL = _sql(
    "SELECT place_id, as_of, pos, name, tweet_volume FROM labeled WHERE tweet_volume IS NOT NULL AND NOT is_hashtag"
)
FILTER_TOP_TRENDING_SQL = _sql(
    "SELECT place_id, as_of, pos, name, tweet_volume FROM labeled"
    " WHERE tweet_volume IS NOT NULL AND NOT is_hashtag AND tweet_volume >= median_volume"
)
FILTER_LOW_TRENDING_SQL = _sql(
    "SELECT place_id, as_of, pos, name, tweet_volume FROM labeled"
    " WHERE tweet_volume IS NOT NULL AND NOT is_hashtag AND tweet_volume < median_volume"
)
FILTER_HASHTAGS_SQL = _sql("SELECT place_id, as_of, pos, name, tweet_volume FROM labeled WHERE is_hashtag")
CATEGORY_FANOUT_SQL = _sql("SELECT place_id, as_of, pos, name, tweet_volume, category FROM lake")
SNAPSHOT_MEDIAN_SQL = _sql(
    """
SELECT place_id, as_of, CAST(median(tweet_volume) AS DOUBLE) AS median_volume, count(*) AS trending_rows
FROM labeled WHERE tweet_volume IS NOT NULL AND NOT is_hashtag GROUP BY place_id, as_of
"""
)
SORT_BY_VOLUME_SQL = _sql(
    """
SELECT place_id, as_of,
       CAST(row_number() OVER (PARTITION BY place_id, as_of ORDER BY tweet_volume DESC NULLS LAST, pos) AS INTEGER) AS rank,
       pos, name, tweet_volume
FROM obs
"""
)
SNAPSHOT_PATH_SQL = _sql(
    """
SELECT DISTINCT place_id, as_of, category,
       'data/' || strftime(date, '%Y-%m-%d') || '/' || category || '/' || hour || '-h' || minute || '.parquet' AS path
FROM lake
"""
)

RECENT_HOURS_SQL = _sql("SELECT * FROM recent")
CURRENT_HOUR_SQL = _sql("SELECT * FROM current_rows")
LATEST_MINUTE_SQL = _sql(
    "SELECT place_id, category, max(minute) AS latest_minute FROM current_rows GROUP BY place_id, category"
)
LATEST_SNAPSHOT_SQL = _sql("SELECT * FROM latest_rows")
BERNOULLI_SAMPLE_SQL = _sql(f"SELECT * FROM lake WHERE {_bucket()} < {_threshold()}")
APPEARANCE_COUNT_SQL = _sql(
    "SELECT place_id, category, name, count(*) AS count FROM recent GROUP BY place_id, category, name"
)
SNAPSHOT_ROLLUP_SQL = _sql(
    """
SELECT place_id, category, name, max(date) AS date, max(hour) AS hour, max(tweet_volume) AS tweet_volume
FROM latest_rows GROUP BY place_id, category, name
"""
)
SORT_BY_COUNT_SQL = _sql(
    """
SELECT place_id, category,
       CAST(row_number() OVER (PARTITION BY category, place_id ORDER BY count DESC, name ASC NULLS FIRST) AS INTEGER) AS rank,
       name, count
FROM (SELECT place_id, category, name, count(*) AS count FROM recent GROUP BY place_id, category, name)
WHERE category IN ('top_trending', 'low_trending')
"""
)
COUNT_TO_HOURS_SQL = _sql(
    "SELECT place_id, category, name, count(*) * 15 / 60.0 AS hour FROM recent GROUP BY place_id, category, name"
)
RENAME_COLUMNS_SQL = COUNT_TO_HOURS_SQL


def _duration_body(category: str) -> str:
    return f"SELECT place_id, name, count(*) * 0.25 AS hour FROM recent WHERE category = '{category}' GROUP BY place_id, name"


def _latest_body(category: str) -> str:
    return f"""
SELECT place_id, name, max(date) AS date, max(hour) AS hour, max(tweet_volume) AS tweet_volume
FROM latest_rows WHERE category = '{category}' AND {_bucket()} < {_threshold()}
GROUP BY place_id, name
"""


def _duration_sql(category: str) -> str:
    return _sql(_duration_body(category))


def _latest_sql(category: str) -> str:
    return _sql(_latest_body(category))


TOP_TRENDING_1HR_SQL = _duration_sql("top_trending")
LOW_TRENDING_1HR_SQL = _duration_sql("low_trending")
HASHTAGS_1HR_SQL = _duration_sql("hashtags")
EMERGING_TRENDS_1HR_SQL = _duration_sql("emerging_trends")
TOP_TRENDING_SQL = _latest_sql("top_trending")
LOW_TRENDING_SQL = _latest_sql("low_trending")
EMERGING_TRENDS_SQL = _latest_sql("emerging_trends")
HASHTAGS_SQL = _latest_sql("hashtags")

TOP_BY_VOLUME_2H_SQL = _sql(
    """
SELECT place_id, name, max(tweet_volume) AS tweet_volume, count(DISTINCT as_of) AS snapshots
FROM lake, clock
WHERE category = 'top_trending'
  AND timezone('Africa/Lagos', as_of) > clock.now - INTERVAL 2 HOUR
  AND timezone('Africa/Lagos', as_of) <= clock.now
GROUP BY place_id, name
"""
)
EMERGING_LAST_HOUR_SQL = _sql(
    """
SELECT place_id, name, min(as_of) AS first_seen, count(DISTINCT as_of) AS snapshots
FROM lake, clock
WHERE category = 'emerging_trends'
  AND timezone('Africa/Lagos', as_of) > clock.now - INTERVAL 60 MINUTE
  AND timezone('Africa/Lagos', as_of) <= clock.now
GROUP BY place_id, name
"""
)

# Topic analytics ---------------------------------------------------------------

_SIGHTINGS = """
seq AS (
  SELECT place_id, as_of, row_number() OVER (PARTITION BY place_id ORDER BY as_of) AS seq
  FROM (SELECT DISTINCT place_id, as_of FROM snaps)
), sightings AS (
  SELECT o.place_id, o.as_of, o.name, max(o.tweet_volume) AS tweet_volume, min(o.pos) AS pos, s.seq
  FROM obs o JOIN seq s USING (place_id, as_of)
  WHERE o.name IS NOT NULL
  GROUP BY o.place_id, o.as_of, o.name, s.seq
)"""

TREND_SESSIONS_SQL = _sql(
    f""", {_SIGHTINGS.strip()}
SELECT place_id, name, min(as_of) AS session_start, max(as_of) AS session_end, count(*) AS snapshots,
       max(tweet_volume) AS peak_volume
FROM (SELECT *, seq - row_number() OVER (PARTITION BY place_id, name ORDER BY seq) AS island FROM sightings)
GROUP BY place_id, name, island
"""
)

_DAILY = """
SELECT place_id, date, name, count(*) AS snapshots, min(as_of) AS first_seen, max(as_of) AS last_seen,
       max(tweet_volume) AS peak_volume, count(*) * 0.25 AS hours
FROM (SELECT place_id, date, name, as_of, max(tweet_volume) AS tweet_volume
      FROM labeled WHERE name IS NOT NULL GROUP BY place_id, date, name, as_of)
GROUP BY place_id, date, name
"""

TOPIC_DAILY_SUMMARY_SQL = _sql(_DAILY)

NATIONAL_SPREAD_SQL = _sql(
    """
SELECT s.date, s.name, s.places, s.first_seen, s.first_place_id, p.name AS first_place_name
FROM (
  SELECT date, name, count(DISTINCT place_id) AS places, min(as_of) AS first_seen,
         arg_min(place_id, (as_of, place_id)) AS first_place_id
  FROM labeled WHERE name IS NOT NULL GROUP BY date, name
) s LEFT JOIN trend_places p ON p.place_id = s.first_place_id
"""
)

_RISING = f""", {_SIGHTINGS.strip()}, vols AS (
  SELECT place_id, as_of, name, max(tweet_volume) AS tweet_volume, seq
  FROM (SELECT o.*, s.seq FROM obs o JOIN seq s USING (place_id, as_of)
        WHERE o.name IS NOT NULL AND o.tweet_volume IS NOT NULL)
  GROUP BY place_id, as_of, name, seq
), rising AS (
  SELECT c.place_id, c.as_of, c.name, c.tweet_volume, p.tweet_volume AS prev_volume,
         c.tweet_volume - p.tweet_volume AS change,
         CAST(c.tweet_volume AS DOUBLE) / CAST(p.tweet_volume AS DOUBLE) AS ratio
  FROM vols c LEFT JOIN vols p ON p.place_id = c.place_id AND p.name = c.name AND p.seq = c.seq - 1
)"""

RISING_TOPICS_SQL = _sql(_RISING + "\nSELECT * FROM rising")
VOLUME_SPIKES_SQL = _sql(
    _RISING + "\nSELECT * FROM rising WHERE prev_volume IS NOT NULL AND tweet_volume >= 3 * prev_volume"
)

RANK_MOVEMENT_SQL = _sql(
    f""", {_SIGHTINGS.strip()}
SELECT c.place_id, c.as_of, c.name, c.pos, p.pos AS prev_pos, p.pos - c.pos AS moved
FROM sightings c LEFT JOIN sightings p ON p.place_id = c.place_id AND p.name = c.name AND p.seq = c.seq - 1
"""
)

EMERGING_TO_VOLUME_SQL = _sql(
    """
SELECT e.place_id, e.name, e.first_emerging, min(t.as_of) AS first_volume,
       CAST(floor(date_diff('microsecond', e.first_emerging, min(t.as_of)) / 60000000) AS BIGINT) AS minutes
FROM (SELECT place_id, name, min(as_of) AS first_emerging FROM lake
      WHERE category = 'emerging_trends' AND name IS NOT NULL GROUP BY place_id, name) e
LEFT JOIN (SELECT DISTINCT place_id, name, as_of FROM lake WHERE category = 'trending' AND name IS NOT NULL) t
  ON t.place_id = e.place_id AND t.name = e.name AND t.as_of >= e.first_emerging
GROUP BY e.place_id, e.name, e.first_emerging
"""
)

_TOP_PER_DAY = f"""
SELECT place_id, date, CAST(rank AS INTEGER) AS rank, name, hours, peak_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id, date
                               ORDER BY hours DESC, peak_volume DESC NULLS LAST, name ASC) AS rank
  FROM ({_DAILY})
) WHERE rank <= 10
"""

TOP_TOPICS_PER_DAY_SQL = _sql(_TOP_PER_DAY)

HASHTAG_SHARE_SQL = _sql(
    """
SELECT place_id, date, hour, count(*) AS trends,
       sum(CASE WHEN is_hashtag THEN 1 ELSE 0 END) / count(*) AS hashtag_share,
       sum(CASE WHEN tweet_volume IS NULL AND NOT is_hashtag THEN 1 ELSE 0 END) / count(*) AS emerging_share
FROM labeled GROUP BY place_id, date, hour
"""
)

TOWN_LEADERBOARD_SQL = _sql(
    f"""
SELECT t.place_id, p.name AS place_name, t.date, t.name, t.hours, t.peak_volume
FROM ({_TOP_PER_DAY}) t JOIN trend_places p ON p.place_id = t.place_id
WHERE t.rank = 1 AND p.place_type.name = 'Town'
"""
)

# Audits ------------------------------------------------------------------------------

_COUNTRY = "(SELECT min(place_id) FROM trend_places WHERE place_type.name = 'Country')"

MISSED_POLLS_SQL = _sql(
    f"""
SELECT r.run_id, r.collector, r.scheduled_at, r.state,
       (SELECT count(*) FROM trend_responses t WHERE t.run_id = r.run_id AND t.place_id = {_COUNTRY}) AS responses
FROM flow_runs r
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.run_id = r.run_id AND v.place_id = {_COUNTRY})
"""
)

RUN_SLA_SQL = """
SELECT collector, CAST(timezone('Africa/Lagos', scheduled_at) AS DATE) AS date, count(*) AS runs,
       count(*) FILTER (WHERE state = 'Completed') AS completed,
       count(*) FILTER (WHERE state = 'Failed') AS failed,
       count(*) FILTER (WHERE state = 'Crashed') AS crashed,
       count(*) FILTER (WHERE state = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE report_exit_code <> 0) AS report_failures,
       count(*) FILTER (WHERE date_diff('microsecond', scheduled_at, started_at) > 60000000) AS late_starts,
       count(*) FILTER (WHERE date_diff('microsecond', scheduled_at, ended_at) > 900000000) AS over_budget,
       max(date_diff('microsecond', started_at, ended_at) / 1000000.0) AS max_seconds
FROM flow_runs GROUP BY collector, CAST(timezone('Africa/Lagos', scheduled_at) AS DATE)
"""

RUN_RECONCILIATION_SQL = _sql(
    """
SELECT r.run_id, r.collector, r.state,
       coalesce(a.responses, 0) AS responses, coalesce(a.distinct_responses, 0) AS distinct_responses,
       coalesce(v.valid, 0) AS valid, coalesce(a.places, 0) AS places
FROM flow_runs r
LEFT JOIN (SELECT run_id, count(*) AS responses, count(DISTINCT response_id) AS distinct_responses,
                  count(DISTINCT place_id) AS places
           FROM trend_responses GROUP BY run_id) a ON a.run_id = r.run_id
LEFT JOIN (SELECT run_id, count(DISTINCT response_id) AS valid FROM valid GROUP BY run_id) v ON v.run_id = r.run_id
"""
)

ORPHAN_RESPONSES_SQL = """
SELECT response_id, run_id, place_id,
       CASE WHEN run_id IS NULL THEN 'no_run'
            WHEN run_id NOT IN (SELECT run_id FROM flow_runs) THEN 'unknown_run'
            ELSE 'unknown_place' END AS issue
FROM (SELECT DISTINCT response_id, run_id, place_id FROM trend_responses) t
WHERE run_id IS NULL OR run_id NOT IN (SELECT run_id FROM flow_runs)
   OR place_id NOT IN (SELECT place_id FROM trend_places)
"""

DUPLICATE_SNAPSHOTS_SQL = _sql(
    """
SELECT place_id, date_trunc('minute', as_of) AS minute_start, count(*) AS copies,
       count(DISTINCT response_id) AS distinct_responses, count(DISTINCT collector) AS collectors,
       count(DISTINCT body) AS distinct_bodies, arg_max(response_id, (landed_at, response_id)) AS kept_response_id
FROM valid GROUP BY place_id, date_trunc('minute', as_of) HAVING count(*) > 1
"""
)

LATE_ARRIVALS_SQL = _sql(
    """
SELECT DISTINCT response_id, place_id, as_of, landed_at,
       date_diff('microsecond', as_of, landed_at) / 1000000.0 AS lag_seconds,
       CAST(timezone('Africa/Lagos', landed_at) AS DATE) <> CAST(timezone('Africa/Lagos', as_of) AS DATE) AS crosses_day
FROM valid WHERE date_diff('microsecond', as_of, landed_at) > 3600000000
"""
)

LEGACY_PATH_DRIFT_SQL = r"""
SELECT path, path_date, path_hour, path_minute, row_date, row_hour, row_minute,
       path_date IS DISTINCT FROM row_date AS date_differs
FROM (
  SELECT path,
         try_cast(regexp_extract(path, '^data/(\d{4}-\d{2}-\d{2})/([^/]+)/(\d+)-h(\d+)\.parquet$', 1) AS DATE) AS path_date,
         try_cast(regexp_extract(path, '^data/(\d{4}-\d{2}-\d{2})/([^/]+)/(\d+)-h(\d+)\.parquet$', 3) AS INTEGER) AS path_hour,
         try_cast(regexp_extract(path, '^data/(\d{4}-\d{2}-\d{2})/([^/]+)/(\d+)-h(\d+)\.parquet$', 4) AS INTEGER) AS path_minute,
         min(date) AS row_date, CAST(min(hour) AS INTEGER) AS row_hour, CAST(min(minute) AS INTEGER) AS row_minute,
         max(date) AS max_date, CAST(max(hour) AS INTEGER) AS max_hour, CAST(max(minute) AS INTEGER) AS max_minute
  FROM old_lake GROUP BY path
)
WHERE path_date IS DISTINCT FROM row_date OR path_hour IS DISTINCT FROM row_hour
   OR path_minute IS DISTINCT FROM row_minute
   OR row_date <> max_date OR row_hour <> max_hour OR row_minute <> max_minute
"""

LEGACY_CATEGORY_AUDIT_SQL = """
WITH trends AS (
  SELECT date, hour, minute, __index_level_0__ AS pos, min(name) AS name,
         max(CAST(tweet_volume AS BIGINT)) AS tweet_volume,
         list(DISTINCT split_part(path, '/', 3)) AS stored_categories
  FROM old_lake GROUP BY date, hour, minute, __index_level_0__
), medians AS (
  SELECT *, coalesce(starts_with(name, '#'), false) AS is_hashtag,
         median(CASE WHEN NOT coalesce(starts_with(name, '#'), false) THEN tweet_volume END)
           OVER (PARTITION BY date, hour, minute) AS median_volume
  FROM trends
), labelled AS (
  SELECT *, CASE WHEN is_hashtag THEN ['hashtags']
                 WHEN tweet_volume IS NULL THEN ['emerging_trends']
                 WHEN tweet_volume >= median_volume THEN ['trending', 'top_trending']
                 ELSE ['trending', 'low_trending'] END AS expected_categories
  FROM medians
)
SELECT date, hour, minute, pos, category, stored, expected FROM (
  SELECT date, hour, minute, pos, c.category,
         list_contains(stored_categories, c.category) AS stored,
         list_contains(expected_categories, c.category) AS expected
  FROM labelled, unnest(['emerging_trends', 'trending', 'hashtags', 'top_trending', 'low_trending']) AS c(category)
) WHERE stored <> expected
"""

COLLECTOR_AGREEMENT_SQL = _sql(
    f"""
SELECT as_of, count(DISTINCT collector) AS collectors, count(DISTINCT CAST(json(trends) AS VARCHAR)) AS bodies,
       count(DISTINCT CAST(json(trends) AS VARCHAR)) = 1 AS agree
FROM valid WHERE place_id = {_COUNTRY} GROUP BY as_of
"""
)

SNAPSHOT_STATS_SQL = _sql(
    """
SELECT place_id, as_of, count(*) AS trends,
       count(*) FILTER (WHERE is_hashtag) AS hashtags,
       count(*) FILTER (WHERE NOT is_hashtag AND tweet_volume IS NULL) AS emerging,
       count(*) FILTER (WHERE NOT is_hashtag AND tweet_volume >= median_volume) AS top,
       count(*) FILTER (WHERE NOT is_hashtag AND tweet_volume < median_volume) AS low,
       CAST(max(median_volume) AS DOUBLE) AS median_volume, max(tweet_volume) AS max_volume
FROM labeled GROUP BY place_id, as_of
"""
)

HOURLY_CATEGORY_CUBE_SQL = _sql(
    """
SELECT place_id, date, hour, category, CAST(grouping(place_id, date, hour, category) AS INTEGER) AS level,
       count(*) AS rows, count(DISTINCT (place_id, as_of)) AS snapshots
FROM lake WHERE category <> 'trending'
GROUP BY CUBE (place_id, date, hour, category)
"""
)

# Sketches and graphs: exact forms ------------------------------------------------------

HEAVY_HITTER_TOPICS_SQL = _sql(
    """
SELECT name, CAST(count(*) AS DOUBLE) AS est_count FROM obs WHERE name IS NOT NULL GROUP BY name
HAVING count(*) >= 0.001 * (SELECT count(*) FROM obs WHERE name IS NOT NULL)
"""
)

COOCCURRING_TOPICS_SQL = _sql(
    """, names AS (SELECT DISTINCT place_id, as_of, name FROM obs WHERE name IS NOT NULL)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS snapshots, count(DISTINCT a.place_id) AS places
FROM names a JOIN names b ON a.place_id = b.place_id AND a.as_of = b.as_of AND a.name < b.name
GROUP BY a.name, b.name HAVING count(*) >= 50
"""
)

# Exact distinct counts and ranks that the approximate jobs are held to.
EXACT_DISTINCT_TOPICS_SQL = _sql(
    """
SELECT date, count(DISTINCT name) AS distinct_names, count(*) AS observations
FROM labeled WHERE name IS NOT NULL GROUP BY date
"""
)
EXACT_PLACE_JACCARD_SQL = _sql(
    """, sets AS (SELECT DISTINCT place_id, name FROM obs WHERE name IS NOT NULL),
sizes AS (SELECT place_id, count(*) AS size FROM sets GROUP BY place_id HAVING count(*) >= 100)
SELECT a.place_id AS place_a, b.place_id AS place_b,
       count(*) / (max(sa.size) + max(sb.size) - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.name = b.name AND a.place_id < b.place_id
JOIN sizes sa ON sa.place_id = a.place_id JOIN sizes sb ON sb.place_id = b.place_id
GROUP BY a.place_id, b.place_id
"""
)

# Storage and publishing ------------------------------------------------------------------

LAKE_WRITE_SQL = INGEST_RESPONSES_SQL
WAREHOUSE_OVERWRITE_SQL = TOP_TRENDING_1HR_SQL
LAKE_DAY_SCAN_SQL = _sql(
    """
SELECT lake.* FROM lake, clock
WHERE lake.date = CAST(clock.now AS DATE)
  AND lake.category IN ('hashtags', 'top_trending', 'low_trending', 'emerging_trends')
"""
)
DROP_INDEX_COLUMN_SQL = "SELECT * EXCLUDE (__index_level_0__) FROM old_lake"
_LEGACY_ROWS = f"""
SELECT {_COUNTRY} AS place_id, CAST(NULL AS TIMESTAMPTZ) AS as_of, __index_level_0__ AS pos, name,
       CAST(tweet_volume AS BIGINT) AS tweet_volume, date, CAST(hour AS INTEGER) AS hour,
       CAST(minute AS INTEGER) AS minute, split_part(path, '/', 3) AS category
FROM old_lake
"""
LEGACY_LAKE_IMPORT_SQL = _LEGACY_ROWS
LAKE_RETENTION_SQL = _sql(
    f"""
SELECT u.* FROM (SELECT * FROM lake UNION ALL {_LEGACY_ROWS}) u, clock
WHERE date_diff('day', u.date, CAST(clock.now AS DATE)) < 30
"""
)

_REPORT_UNION = " UNION ALL ".join(
    [
        f"SELECT '{c}' AS report, place_id, name, date, CAST(hour AS INTEGER) AS hour, tweet_volume, CAST(NULL AS DOUBLE) AS hours FROM ({_latest_body(c)})"
        for c in ("hashtags", "top_trending", "low_trending", "emerging_trends")
    ]
    + [
        f"SELECT '{c}_1hr' AS report, place_id, name, CAST(NULL AS DATE) AS date, CAST(NULL AS INTEGER) AS hour, CAST(NULL AS BIGINT) AS tweet_volume, hour AS hours FROM ({_duration_body(c)})"
        for c in ("hashtags", "top_trending", "low_trending", "emerging_trends")
    ]
)
REFRESH_REPORTS_SQL = _sql(_REPORT_UNION)

# Streaming results, once every landed row is processed ------------------------------------

STREAM_INGEST_SQL = INGEST_RESPONSES_SQL
STREAM_REFRESH_SQL = REFRESH_REPORTS_SQL
STREAM_HOURLY_COUNTS_SQL = _sql(
    """
SELECT place_id, category, date_trunc('hour', timezone('Africa/Lagos', as_of)) AS hour_start,
       count(*) AS rows, count(DISTINCT as_of) AS snapshots
FROM lake GROUP BY place_id, category, date_trunc('hour', timezone('Africa/Lagos', as_of))
"""
)
STREAM_SNAPSHOT_DEDUP_SQL = _sql(
    """
SELECT place_id, date_trunc('minute', as_of) AS minute_start, response_id, as_of, landed_at,
       CAST(json_array_length(trends) AS INTEGER) AS trend_count
FROM snaps
"""
)
STREAM_COLLECTOR_HEALTH_SQL = _sql(
    """
SELECT collector, CAST(timezone('Africa/Lagos', requested_at) AS DATE) AS date, count(*) AS landed,
       count(DISTINCT response_id) AS distinct_responses,
       count(DISTINCT response_id) FILTER (WHERE response_id IN (SELECT response_id FROM valid)) AS valid,
       count(DISTINCT response_id) FILTER (WHERE date_diff('microsecond', requested_at, landed_at) > 3600000000) AS late,
       count(DISTINCT response_id) FILTER (WHERE http_status <> 200) AS errors
FROM trend_responses GROUP BY collector, CAST(timezone('Africa/Lagos', requested_at) AS DATE)
"""
)
STREAM_SLIDING_DURATION_SQL = _sql(
    """, wrows AS (
  SELECT place_id, category, name, time_bucket(INTERVAL 15 MINUTE, timezone('Africa/Lagos', as_of)) AS q
  FROM lake WHERE category <> 'trending'
), wins AS (
  SELECT place_id, category, name, q - to_minutes(CAST(15 * k AS INTEGER)) AS window_start
  FROM wrows, range(8) AS r(k)
)
SELECT place_id, category, name, window_start, window_start + INTERVAL 2 HOUR AS window_end, count(*) * 0.25 AS hours
FROM wins GROUP BY place_id, category, name, window_start
"""
)
STREAM_LATEST_PER_PLACE_SQL = _sql(
    """
SELECT o.place_id, o.pos, o.as_of, o.name, o.tweet_volume
FROM obs o JOIN (SELECT place_id, max(as_of) AS newest FROM snaps GROUP BY place_id) n
  ON o.place_id = n.place_id AND o.as_of = n.newest
"""
)
STREAM_TOPIC_SESSIONS_SQL = _sql(
    """, sight AS (SELECT DISTINCT place_id, name, as_of FROM obs WHERE name IS NOT NULL),
breaks AS (
  SELECT *, CASE WHEN lag(as_of) OVER w IS NULL OR as_of - lag(as_of) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM sight WINDOW w AS (PARTITION BY place_id, name ORDER BY as_of)
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY place_id, name ORDER BY as_of) AS sid FROM breaks
)
SELECT place_id, name, min(as_of) AS session_start, max(as_of) + INTERVAL 30 MINUTE AS session_end, count(*) AS sightings
FROM numbered GROUP BY place_id, name, sid
"""
)

TOPIC_STATE_UPSERT_SQL = _sql(
    """, named AS (
  SELECT *, CASE category WHEN 'hashtags' THEN 0 WHEN 'top_trending' THEN 1 WHEN 'low_trending' THEN 2 ELSE 3 END AS priority
  FROM lake WHERE category <> 'trending' AND name IS NOT NULL
), spans AS (
  SELECT place_id, name, min(as_of) AS first_seen, max(as_of) AS last_seen, count(DISTINCT as_of) AS snapshots,
         max(tweet_volume) AS peak_volume
  FROM named GROUP BY place_id, name
)
SELECT s.place_id, s.name, s.first_seen, s.last_seen, s.snapshots, s.peak_volume,
       max(n.tweet_volume) AS last_volume,
       CASE min(n.priority) WHEN 0 THEN 'hashtags' WHEN 1 THEN 'top_trending' WHEN 2 THEN 'low_trending' ELSE 'emerging_trends' END AS last_category
FROM spans s JOIN named n ON n.place_id = s.place_id AND n.name = s.name AND n.as_of = s.last_seen
GROUP BY s.place_id, s.name, s.first_seen, s.last_seen, s.snapshots, s.peak_volume
"""
)

# Labels of the breakout examples: an emerging sighting reaches the top half within two hours.
BREAKOUT_LABELS_SQL = _sql(
    """, ex AS (
  SELECT DISTINCT place_id, as_of, name FROM lake WHERE category = 'emerging_trends' AND name IS NOT NULL
), tops AS (
  SELECT DISTINCT place_id, name, as_of AS top_at FROM lake WHERE category = 'top_trending' AND name IS NOT NULL
)
SELECT e.place_id, e.as_of, e.name, count(t.top_at) > 0 AS label
FROM ex e LEFT JOIN tops t ON t.place_id = e.place_id AND t.name = e.name
  AND t.top_at > e.as_of AND t.top_at <= e.as_of + INTERVAL 2 HOUR
GROUP BY e.place_id, e.as_of, e.name
"""
)

CATEGORY_TRANSITIONS_SQL = _sql(
    """, seq AS (
  SELECT place_id, as_of, row_number() OVER (PARTITION BY place_id ORDER BY as_of) AS seq
  FROM (SELECT DISTINCT place_id, as_of FROM snaps)
), per_snapshot AS (
  SELECT l.place_id, s.seq, l.name,
         CASE min(CASE l.category WHEN 'hashtags' THEN 0 WHEN 'top_trending' THEN 1 WHEN 'low_trending' THEN 2 ELSE 3 END)
              WHEN 0 THEN 'hashtags' WHEN 1 THEN 'top_trending' WHEN 2 THEN 'low_trending' ELSE 'emerging_trends' END AS to_category
  FROM lake l JOIN seq s USING (place_id, as_of)
  WHERE l.name IS NOT NULL AND l.category <> 'trending'
  GROUP BY l.place_id, s.seq, l.name
)
SELECT c.place_id, coalesce(p.to_category, 'new') AS from_category, c.to_category, count(*) AS transitions
FROM per_snapshot c LEFT JOIN per_snapshot p ON p.place_id = c.place_id AND p.seq = c.seq - 1 AND p.name = c.name
GROUP BY c.place_id, coalesce(p.to_category, 'new'), c.to_category
"""
)

TOPIC_LIFECYCLE_SQL = _sql(
    """
, sightings AS (
  SELECT place_id, name, as_of,
         min(CASE category WHEN 'top_trending' THEN 1 WHEN 'low_trending' THEN 2 ELSE 3 END) AS rank
  FROM lake WHERE name IS NOT NULL AND category IN ('top_trending', 'low_trending', 'emerging_trends')
  GROUP BY ALL
), islands AS (
  SELECT *, row_number() OVER (PARTITION BY place_id, name ORDER BY as_of)
            - row_number() OVER (PARTITION BY place_id, name, rank ORDER BY as_of) AS island
  FROM sightings
), runs AS (
  SELECT place_id, name, rank, min(as_of) AS first_seen, max(as_of) AS last_seen, 0.25 * count(*) AS hours
  FROM islands GROUP BY place_id, name, rank, island
)
SELECT place_id, name, row_number() OVER (PARTITION BY place_id, name ORDER BY first_seen) AS stage,
       ['top_trending', 'low_trending', 'emerging_trends'][rank] AS category, first_seen, last_seen, hours
FROM runs
"""
)

NATIONAL_BREAKTHROUGHS_SQL = _sql(
    f"""
, national AS (
  SELECT name, min(as_of) AS national_at FROM obs WHERE place_id = {_COUNTRY} AND name IS NOT NULL GROUP BY name
), early AS (
  SELECT obs.name, obs.place_id, obs.as_of, national_at FROM obs JOIN national USING (name)
  WHERE obs.place_id <> {_COUNTRY}
    AND time_bucket(INTERVAL 15 MINUTE, obs.as_of) < time_bucket(INTERVAL 15 MINUTE, national_at)
)
SELECT name, first(place_id ORDER BY as_of, place_id) AS first_place_id, min(as_of) AS first_seen, national_at,
       count(DISTINCT place_id) AS towns, (epoch_us(national_at) - epoch_us(min(as_of))) // 60000000 AS lead_minutes
FROM early GROUP BY name, national_at
"""
)

RETENTION_REPORT_SQL = _sql(
    f"""
, today AS (SELECT CAST(timezone('Africa/Lagos', max(landed_at)) AS DATE) AS today FROM trend_responses)
SELECT date, category, date_diff('day', date, today) AS age_days, count(*) AS rows
FROM (SELECT * FROM lake UNION ALL {_LEGACY_ROWS}), today
WHERE date_diff('day', date, today) >= 30
GROUP BY date, category, today
"""
)

SCHEDULED_INGEST_SQL = _sql(
    "SELECT lake.*, snaps.response_id, snaps.landed_at FROM lake JOIN snaps USING (place_id, as_of)"
)

PUBLISH_DASHBOARD_SQL = _sql(
    """
SELECT r.place_id, p.name AS place, r.category, r.name, 0.25 * count(*) AS hours,
       EXISTS (SELECT 1 FROM latest_rows l WHERE l.place_id = r.place_id AND l.category = r.category
                 AND l.name IS NOT DISTINCT FROM r.name) AS on_now,
       (SELECT max(l.tweet_volume) FROM latest_rows l WHERE l.place_id = r.place_id AND l.category = r.category
          AND l.name IS NOT DISTINCT FROM r.name) AS tweet_volume
FROM recent r LEFT JOIN trend_places p ON p.place_id = r.place_id
WHERE r.category <> 'trending'
GROUP BY r.place_id, p.name, r.category, r.name
"""
)

HISTORY_ARCHIVE_SQL = _sql(
    f"""
, today AS (SELECT CAST(timezone('Africa/Lagos', max(landed_at)) AS DATE) AS today FROM trend_responses)
SELECT place_id, date, name, 0.25 * count(DISTINCT (hour, minute)) AS hours, max(tweet_volume) AS peak_volume, min(pos) AS best_pos
FROM (SELECT * FROM lake UNION ALL {_LEGACY_ROWS}), today
WHERE date_diff('day', date, today) >= 30
GROUP BY place_id, date, name
"""
)

LAKE_VERSIONS_SQL = _sql(
    """
, landed AS (
  SELECT DISTINCT place_id, date_trunc('minute', as_of) AS minute_start, response_id, as_of, landed_at,
         CAST(json_array_length(trends) AS BIGINT) AS topics
  FROM valid
), counted AS (
  SELECT * FROM landed a
  WHERE NOT EXISTS (SELECT 1 FROM landed b WHERE b.place_id = a.place_id AND b.minute_start = a.minute_start
                      AND b.landed_at = a.landed_at AND b.response_id > a.response_id)
)
SELECT place_id, minute_start, row_number() OVER w AS version, response_id, as_of, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to, topics
FROM counted WINDOW w AS (PARTITION BY place_id, minute_start ORDER BY landed_at)
"""
)

TREND_SURVIVAL_SQL = _sql(
    """
, numbered AS (
  SELECT place_id, as_of, row_number() OVER (PARTITION BY place_id ORDER BY as_of) AS seq,
         as_of = max(as_of) OVER (PARTITION BY place_id) AS newest
  FROM snaps
), ordered AS (
  SELECT *, list_position(['hashtags', 'top_trending', 'low_trending', 'emerging_trends'], category) AS c
  FROM lake WHERE category <> 'trending' AND name IS NOT NULL
), sightings AS (
  SELECT place_id, name, as_of, seq, newest, min(c) AS c
  FROM ordered JOIN numbered USING (place_id, as_of) GROUP BY ALL
), lengths AS (
  SELECT place_id, arg_min(c, seq) AS c, bool_or(newest) AS open,
         CAST(floor(epoch(max(as_of)) / 900) - floor(epoch(min(as_of)) / 900) AS BIGINT) + 1 AS quarters
  FROM (SELECT *, seq - row_number() OVER (PARTITION BY place_id, name ORDER BY seq) AS island FROM sightings)
  GROUP BY place_id, name, island HAVING min(seq) > 1
), steps AS (
  SELECT e.place_id, e.c, e.quarters, e.ended, count(*) AS at_risk
  FROM (SELECT place_id, c, quarters, count(*) AS ended FROM lengths WHERE NOT open GROUP BY ALL) e
  JOIN lengths l ON l.place_id = e.place_id AND l.c = e.c AND l.quarters >= e.quarters
  GROUP BY ALL
)
SELECT a.place_id, ['hashtags', 'top_trending', 'low_trending', 'emerging_trends'][a.c] AS category, a.quarters, a.at_risk, a.ended,
       product(1 - b.ended / b.at_risk) AS surviving
FROM steps a JOIN steps b ON b.place_id = a.place_id AND b.c = a.c AND b.quarters <= a.quarters
GROUP BY ALL
"""
)

LOCAL_TOPICS_SQL = _sql(
    """
, per_place AS (SELECT place_id, count(DISTINCT as_of) AS snapshots FROM obs GROUP BY place_id),
listed AS (SELECT place_id, name, count(DISTINCT as_of) AS n FROM obs WHERE name IS NOT NULL GROUP BY place_id, name),
shares AS (
  SELECT l.place_id, l.name, l.n / p.snapshots AS here,
         coalesce((sum(l.n) OVER (PARTITION BY l.name) - l.n)
                  / nullif((SELECT sum(snapshots) FROM per_place) - p.snapshots, 0), 0) AS elsewhere
  FROM listed l JOIN per_place p USING (place_id)
)
SELECT place_id, CAST(row_number() OVER (PARTITION BY place_id ORDER BY score DESC, name) AS INTEGER) AS rank, name, here, elsewhere, score
FROM (SELECT *, round(here - elsewhere, 6) AS score FROM shares) WHERE score > 0 QUALIFY rank <= 10
"""
)

TREND_ALERTS_SQL = _sql(
    """
, timely AS (
  SELECT response_id, any_value(place_id) AS place_id, any_value(as_of) AS as_of, any_value(landed_at) AS landed_at,
         any_value(trends) AS trends
  FROM valid WHERE landed_at <= as_of + INTERVAL 15 MINUTE GROUP BY response_id
), listed AS (
  SELECT t.*, json_extract_string(u.t, '$.name') AS name,
         CASE WHEN json_type(u.t, '$.tweet_volume') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(u.t, '$.tweet_volume') AS BIGINT) END AS tweet_volume
  FROM timely t, unnest(json_extract(t.trends, '$[*]')) AS u(t)
), judged AS (
  SELECT *, median(tweet_volume) OVER (PARTITION BY response_id) AS middle
  FROM listed WHERE NOT coalesce(starts_with(name, '#'), false) AND tweet_volume IS NOT NULL
)
SELECT place_id, CAST(timezone('Africa/Lagos', as_of) AS DATE) AS date, name, response_id, as_of, landed_at, max(tweet_volume) AS tweet_volume
FROM judged WHERE tweet_volume >= middle AND name IS NOT NULL
GROUP BY place_id, name, response_id, as_of, landed_at
QUALIFY row_number() OVER (PARTITION BY place_id, CAST(timezone('Africa/Lagos', as_of) AS DATE), name ORDER BY landed_at, response_id) = 1
"""
)
