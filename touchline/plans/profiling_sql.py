"""Reference SQL (DuckDB dialect) for the profiling of the current files, used in tests."""

from touchline.plans.bronze_sql import int_sql

# Rows of each file name's latest landing, with the fields the reports read.
CURRENT_CTE = f"""
WITH latest AS (SELECT file_name, max(fetched_at) AS f FROM match_records GROUP BY file_name),
cur AS (
  SELECT m.file_name, m.fetched_at, m.payload,
         {int_sql("json_extract_string(m.payload, '$.id')")} AS match_id,
         split_part(regexp_replace(m.file_name, '\\.json$', ''), '_', 1) AS file_league,
         split_part(regexp_replace(m.file_name, '\\.json$', ''), '_', 2) AS file_season,
         json_extract_string(m.payload, '$.status') AS status,
         TRY_CAST(json_extract_string(m.payload, '$.utcDate') AS TIMESTAMPTZ) AS utc_ts,
         TRY_CAST(json_extract_string(m.payload, '$.lastUpdated') AS TIMESTAMPTZ) AS lu_ts
  FROM match_records m JOIN latest l ON m.file_name = l.file_name AND m.fetched_at = l.f
),
lagged AS (
  SELECT *, CAST(floor((epoch_us(lu_ts) - epoch_us(utc_ts)) / 86400000000.0) AS BIGINT) AS lag_days FROM cur
)
"""

MATCHES_BY_PARTITION_SQL = CURRENT_CTE + "SELECT file_league, file_season, count(*) AS n_matches FROM cur GROUP BY ALL"

DISTINCT_STATUSES_SQL = CURRENT_CTE + "SELECT status, count(*) AS n FROM cur GROUP BY status"

UPDATE_LAG_PERCENTILE_SQL = CURRENT_CTE + (
    "SELECT count(lag_days) AS n_rows, CAST(quantile_cont(lag_days, 0.9) AS DOUBLE) AS p90_days FROM lagged"
)

UPDATE_LAG_BY_LEAGUE_SQL = CURRENT_CTE + (
    "SELECT file_league, file_season, count(lag_days) AS n_rows, "
    "CAST(quantile_cont(lag_days, 0.5) AS DOUBLE) AS p50_days, "
    "CAST(quantile_cont(lag_days, 0.9) AS DOUBLE) AS p90_days FROM lagged GROUP BY ALL"
)

REFEREE_COUNT_SHARE_SQL = CURRENT_CTE + """, r AS (
  SELECT CAST(CASE WHEN json_type(payload, '$.referees') = 'ARRAY' THEN json_array_length(payload, '$.referees') END AS INTEGER) AS n_referees
  FROM cur
)
SELECT n_referees, count(*) AS matches, 100.0 * count(*) / (SELECT count(*) FROM cur) AS pct
FROM r GROUP BY n_referees ORDER BY matches DESC, n_referees ASC NULLS LAST"""

AWARDED_MATCHES_SQL = CURRENT_CTE + f"""SELECT match_id, file_name, json_extract_string(payload, '$.utcDate') AS utc_date,
       {int_sql("json_extract_string(payload, '$.score.fullTime.home')", "INTEGER")} AS home_goals,
       {int_sql("json_extract_string(payload, '$.score.fullTime.away')", "INTEGER")} AS away_goals
FROM cur WHERE status = 'AWARDED'"""

MISSING_HALF_TIME_SQL = CURRENT_CTE + (
    "SELECT match_id, file_name, status FROM cur "
    "WHERE json_extract_string(payload, '$.score.halfTime.away') IS NULL"
)

PREVIEW_KICKOFFS_SQL = CURRENT_CTE + """, ids AS (
  SELECT match_id, min(lu_ts) AS last_updated, min(utc_ts) AS utc_date FROM cur
  WHERE match_id IS NOT NULL GROUP BY match_id ORDER BY match_id LIMIT 3
)
SELECT match_id, last_updated, utc_date FROM ids"""

ENVELOPE_SUMMARY_SQL = f"""
WITH r AS (
  SELECT file_name, fetched_at,
         {int_sql("json_extract_string(payload, '$.id')")} AS match_id,
         TRY_CAST(json_extract_string(payload, '$.utcDate') AS TIMESTAMPTZ) AS kickoff,
         json_extract_string(payload, '$.homeTeam.name') AS home,
         json_extract_string(payload, '$.awayTeam.name') AS away
  FROM match_records
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, fetched_at
                               ORDER BY kickoff ASC NULLS LAST, match_id ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY file_name, fetched_at) AS n_matches
  FROM r
)
SELECT file_name, fetched_at, n_matches, match_id AS first_match_id, home AS first_home, away AS first_away
FROM ranked WHERE rn = 1"""

FILE_LINEAGE_SQL = """
SELECT DISTINCT file_name,
       split_part(regexp_replace(file_name, '\\.json$', ''), '_', 1) AS file_league,
       split_part(regexp_replace(file_name, '\\.json$', ''), '_', 2) AS file_season
FROM match_records"""
