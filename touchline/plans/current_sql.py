"""Reference SQL (DuckDB dialect) for the current-matches queries, used in tests."""

from touchline.plans.bronze_sql import BRONZE_CTE, int_sql

LATEST_MATCH_VERSIONS_SQL = f"""
WITH v AS (
  SELECT {int_sql("json_extract_string(payload, '$.id')")} AS match_id, file_name, fetched_at,
         TRY_CAST(json_extract_string(payload, '$.lastUpdated') AS TIMESTAMPTZ) AS last_updated,
         json_extract_string(payload, '$.status') AS status, payload
  FROM match_records
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id
      ORDER BY last_updated DESC NULLS LAST, fetched_at DESC, file_name DESC, payload ASC) AS rn
  FROM v WHERE match_id IS NOT NULL
)
SELECT match_id, file_name, fetched_at, last_updated, status, payload FROM ranked WHERE rn = 1"""

LATE_CORRECTIONS_SQL = f"""
WITH cur AS ({LATEST_MATCH_VERSIONS_SQL}),
t AS (
  SELECT match_id, file_name, last_updated,
         TRY_CAST(json_extract_string(payload, '$.utcDate') AS TIMESTAMPTZ) AS kickoff FROM cur
)
SELECT match_id,
       split_part(regexp_replace(file_name, '\\.json$', ''), '_', 1) AS file_league,
       split_part(regexp_replace(file_name, '\\.json$', ''), '_', 2) AS file_season,
       CAST(floor((epoch_us(last_updated) - epoch_us(kickoff)) / 86400000000.0) AS BIGINT) AS lag_days
FROM t WHERE epoch_us(last_updated) - epoch_us(kickoff) > 2592000000000"""

RESCHEDULED_MATCHES_SQL = f"""
WITH v AS (
  SELECT {int_sql("json_extract_string(payload, '$.id')")} AS match_id, file_name, fetched_at,
         TRY_CAST(json_extract_string(payload, '$.utcDate') AS TIMESTAMPTZ) AS kickoff
  FROM match_records
),
ok AS (SELECT * FROM v WHERE match_id IS NOT NULL AND kickoff IS NOT NULL),
per_landing AS (SELECT match_id, file_name, fetched_at, min(kickoff) AS kickoff FROM ok GROUP BY ALL),
ends AS (
  SELECT match_id, arg_min(kickoff, (fetched_at, file_name)) AS first_kickoff,
         arg_max(kickoff, (fetched_at, file_name)) AS last_kickoff
  FROM per_landing GROUP BY match_id
)
SELECT k.match_id, k.n_kickoffs, e.first_kickoff, e.last_kickoff
FROM (SELECT match_id, count(DISTINCT kickoff) AS n_kickoffs FROM ok GROUP BY match_id HAVING count(DISTINCT kickoff) >= 2) k
JOIN ends e USING (match_id)"""


def _int(path: str, data_type: str = "BIGINT") -> str:
    return int_sql(f"json_extract_string(payload, '{path}')", data_type)


APPLY_MATCH_CORRECTIONS_SQL = BRONZE_CTE.rstrip() + f""",
stored AS (SELECT match_id, file_name, fetched_at FROM firsts WHERE rn = 1),
candidates AS (
  SELECT r.match_id, r.file_name, r.fetched_at, r.payload, r.file_name = s.file_name AND r.fetched_at = s.fetched_at AS first,
         TRY_CAST(json_extract_string(payload, '$.lastUpdated') AS TIMESTAMPTZ) AS last_updated,
         TRY_CAST(json_extract_string(payload, '$.utcDate') AS TIMESTAMPTZ) AS kickoff,
         json_extract_string(payload, '$.status') AS status
  FROM recs r JOIN stored s USING (match_id)
),
ranked AS (
  SELECT *, first OR coalesce(epoch_us(last_updated) - epoch_us(kickoff) <= 2592000000000, false) AS in_time,
         row_number() OVER (PARTITION BY match_id
           ORDER BY last_updated DESC NULLS LAST, fetched_at DESC, file_name DESC, payload ASC) AS rank
  FROM candidates
),
best AS (SELECT match_id, min(rank) AS best, arg_min(status, rank) AS status FROM ranked WHERE in_time GROUP BY match_id),
final AS (
  SELECT r.* FROM ranked r JOIN best b USING (match_id)
  WHERE r.rank = CASE WHEN b.status IN ('FINISHED', 'AWARDED') THEN b.best ELSE 1 END
)
SELECT match_id, CAST(kickoff AT TIME ZONE 'UTC' AS TIMESTAMP) AS kickoff,
       {_int('$.matchday', 'INTEGER')} AS matchday,
       {_int('$.competition.id')} AS competition_id, {_int('$.season.id')} AS season_id,
       {_int('$.homeTeam.id')} AS home_team_id, {_int('$.awayTeam.id')} AS away_team_id, status,
       json_extract_string(payload, '$.score.winner') AS winner,
       json_extract_string(payload, '$.score.duration') AS duration,
       {_int('$.score.fullTime.home', 'INTEGER')} AS home_goals, {_int('$.score.fullTime.away', 'INTEGER')} AS away_goals,
       {_int('$.score.halfTime.home', 'INTEGER')} AS ht_home_goals, {_int('$.score.halfTime.away', 'INTEGER')} AS ht_away_goals
FROM final"""


# Both sides of every counted match in its current version, with running totals.
CURRENT_STANDINGS_SQL = f"""
WITH cur AS ({LATEST_MATCH_VERSIONS_SQL}),
m AS (
  SELECT match_id, {_int('$.competition.id')} AS competition_id, {_int('$.season.id')} AS season_id,
         {_int('$.matchday', 'INTEGER')} AS matchday, json_extract_string(payload, '$.score.winner') AS winner,
         {_int('$.homeTeam.id')} AS home_id, {_int('$.awayTeam.id')} AS away_id,
         {_int('$.score.fullTime.home', 'INTEGER')} AS home, {_int('$.score.fullTime.away', 'INTEGER')} AS away
  FROM cur WHERE status IN ('FINISHED', 'AWARDED')
),
sides AS (
  SELECT match_id, 'HOME' AS side, competition_id, season_id, matchday, home_id AS team_id, home AS goals_for, away AS goals_against,
         CASE winner WHEN 'HOME_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS points FROM m
  UNION ALL
  SELECT match_id, 'AWAY', competition_id, season_id, matchday, away_id, away, home,
         CASE winner WHEN 'AWAY_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END FROM m
)
SELECT *, CAST(sum(points) OVER w AS BIGINT) AS total_points, CAST(sum(goals_for) OVER w AS BIGINT) AS total_goals_for,
       CAST(sum(goals_against) OVER w AS BIGINT) AS total_goals_against
FROM sides
WINDOW w AS (PARTITION BY team_id, season_id, competition_id
  ORDER BY matchday NULLS FIRST, match_id, side DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


# Walks the landings of each match in order: late ones before any result, then the first result.
OVERDUE_RESULTS_SQL = f"""
WITH r AS (
  SELECT {_int('$.id')} AS match_id, file_name, fetched_at,
         TRY_CAST(json_extract_string(payload, '$.utcDate') AS TIMESTAMPTZ) AS kickoff,
         json_extract_string(payload, '$.status') AS status
  FROM match_records
),
landed AS (
  SELECT match_id, file_name, fetched_at, min(kickoff) AS kickoff, coalesce(bool_or(status IN ('FINISHED', 'AWARDED')), false) AS has_result
  FROM r WHERE match_id IS NOT NULL GROUP BY ALL
),
walked AS (
  SELECT *, max(has_result) OVER (PARTITION BY match_id ORDER BY fetched_at, file_name) AS resolved,
         row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, file_name) AS place
  FROM landed
),
overdue AS (
  SELECT match_id, min(place) AS place FROM walked
  WHERE NOT resolved AND epoch_us(fetched_at) - epoch_us(kickoff) > 259200000000 GROUP BY match_id
)
SELECT w.match_id, w.file_name, w.kickoff, w.fetched_at AS overdue_since,
       (SELECT min(l.fetched_at) FROM walked l WHERE l.match_id = w.match_id AND l.place > w.place AND l.has_result) AS resolved_at
FROM overdue o JOIN walked w USING (match_id, place)"""
