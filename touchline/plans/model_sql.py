"""Reference SQL (DuckDB dialect) for staging, marts, checks and reports over bronze.

Each constant is a complete query over the landed tables, registered as views
under their names; tests compare the Spark jobs with them. They restate the
rules in plain SQL, independently of the Spark code.
"""

from touchline.plans.bronze_sql import BRONZE_CTE, int_sql


def _text(path: str) -> str:
    return f"json_extract_string(payload, '{path}')"


MODEL_CTE = BRONZE_CTE.rstrip() + f""",
stage_matches AS (
  SELECT match_id,
         CAST(CAST(utc_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS kickoff,
         matchday, home_team_id, away_team_id, status,
         {int_sql(_text('$.competition.id'))} AS competition_id,
         {int_sql(_text('$.season.id'))} AS season_id,
         {_text('$.score.winner')} AS winner,
         {_text('$.score.duration')} AS duration,
         {int_sql(_text('$.score.fullTime.home'), 'INTEGER')} AS home_goals,
         {int_sql(_text('$.score.fullTime.away'), 'INTEGER')} AS away_goals,
         {int_sql(_text('$.score.halfTime.home'), 'INTEGER')} AS ht_home_goals,
         {int_sql(_text('$.score.halfTime.away'), 'INTEGER')} AS ht_away_goals,
         {_text('$.group')} AS group_name
  FROM bronze
),
stage_competitions AS (
  SELECT DISTINCT {int_sql(_text('$.competition.id'))} AS competition_id,
         {_text('$.competition.name')} AS official_name,
         {_text('$.competition.code')} AS league_code,
         {_text('$.area.name')} AS country
  FROM bronze
),
stage_seasons AS (
  SELECT DISTINCT {int_sql(_text('$.season.id'))} AS season_id,
         file_season AS season_label,
         {_text('$.competition.code')} AS league_code,
         CAST({_text('$.season.startDate')} AS DATE) AS start_date,
         CAST({_text('$.season.endDate')} AS DATE) AS end_date
  FROM bronze
),
stage_teams AS (
  SELECT DISTINCT {int_sql(_text('$.homeTeam.id'))} AS team_id, {_text('$.homeTeam.name')} AS team_name,
         {_text('$.homeTeam.shortName')} AS short_name, {_text('$.homeTeam.tla')} AS tla FROM bronze
  UNION
  SELECT DISTINCT {int_sql(_text('$.awayTeam.id'))}, {_text('$.awayTeam.name')},
         {_text('$.awayTeam.shortName')}, {_text('$.awayTeam.tla')} FROM bronze
),
referee_lists AS (
  SELECT match_id, json_extract(payload, '$.referees[*]') AS arr FROM bronze
),
stage_match_referees AS (
  SELECT match_id,
         {int_sql("json_extract_string(r, '$.id')")} AS referee_id,
         json_extract_string(r, '$.name') AS referee_name,
         json_extract_string(r, '$.nationality') AS nationality
  FROM referee_lists,
       unnest(CASE WHEN coalesce(len(arr), 0) > 0 THEN arr ELSE [NULL::JSON] END) AS t(r)
),
date_bounds AS (SELECT min(start_date) AS lo, max(end_date) AS hi FROM stage_seasons),
date_spine AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date
  FROM date_bounds WHERE lo <= hi
),
seed AS (SELECT league_code, display_name FROM league_names),
dim_league AS (
  SELECT c.competition_id, c.league_code, c.official_name, s.display_name, c.country
  FROM stage_competitions c LEFT JOIN seed s ON s.league_code = c.league_code
),
dim_season AS (SELECT season_id, season_label, league_code, start_date, end_date FROM stage_seasons),
dim_team AS (SELECT team_id, team_name, short_name, tla FROM stage_teams),
dim_referee AS (
  SELECT DISTINCT referee_id, referee_name, nationality FROM stage_match_referees WHERE referee_id IS NOT NULL
),
dim_date AS (
  SELECT calendar_date, CAST(year(calendar_date) AS INTEGER) AS year, CAST(month(calendar_date) AS INTEGER) AS month,
         CAST(day(calendar_date) AS INTEGER) AS day, 'Q' || quarter(calendar_date) AS quarter_label,
         CAST(week(calendar_date) AS INTEGER) AS iso_week
  FROM date_spine
),
bridge_match_referee AS (SELECT match_id, referee_id, referee_name, nationality FROM stage_match_referees),
fact_match AS (
  SELECT match_id, kickoff, matchday, competition_id, season_id, home_team_id, away_team_id, status,
         winner, duration, home_goals, away_goals, ht_home_goals, ht_away_goals
  FROM stage_matches
),
counted_matches AS (
  SELECT m.*, s.group_name FROM fact_match m JOIN stage_matches s USING (match_id)
  WHERE m.status IN ('FINISHED', 'AWARDED')
),
team_sides AS (
  SELECT match_id, 'HOME' AS side, competition_id, season_id, matchday, home_team_id AS team_id,
         home_goals AS goals_for, away_goals AS goals_against,
         CASE WHEN winner = 'HOME_TEAM' THEN 3 WHEN winner = 'DRAW' THEN 1 ELSE 0 END AS points,
         winner, group_name
  FROM counted_matches
  UNION ALL
  SELECT match_id, 'AWAY', competition_id, season_id, matchday, away_team_id,
         away_goals, home_goals,
         CASE WHEN winner = 'AWAY_TEAM' THEN 3 WHEN winner = 'DRAW' THEN 1 ELSE 0 END,
         winner, group_name
  FROM counted_matches
),
fact_standings AS (
  SELECT competition_id, season_id, matchday, team_id, goals_for, goals_against, points,
         CAST(sum(points) OVER w AS BIGINT) AS total_points,
         CAST(sum(goals_for) OVER w AS BIGINT) AS total_goals_for,
         CAST(sum(goals_against) OVER w AS BIGINT) AS total_goals_against
  FROM team_sides
  WINDOW w AS (PARTITION BY team_id, season_id, competition_id
               ORDER BY matchday ASC NULLS FIRST, match_id ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""


def _q(body: str) -> str:
    return MODEL_CTE + body


STAGE_MATCHES_SQL = _q(
    "SELECT * EXCLUDE (group_name) FROM stage_matches"
)
STAGE_COMPETITIONS_SQL = _q("SELECT * FROM stage_competitions")
STAGE_SEASONS_SQL = _q("SELECT * FROM stage_seasons")
STAGE_TEAMS_SQL = _q("SELECT * FROM stage_teams")
STAGE_MATCH_REFEREES_SQL = _q("SELECT * FROM stage_match_referees")
DATE_BOUNDS_SQL = _q("SELECT * FROM date_bounds")
DATE_SPINE_SQL = _q("SELECT * FROM date_spine")
DIM_LEAGUE_SQL = _q("SELECT * FROM dim_league")
DIM_SEASON_SQL = _q("SELECT * FROM dim_season")
DIM_TEAM_SQL = _q("SELECT * FROM dim_team")
DIM_REFEREE_SQL = _q("SELECT * FROM dim_referee")
DIM_DATE_SQL = _q("SELECT * FROM dim_date")
BRIDGE_MATCH_REFEREE_SQL = _q("SELECT * FROM bridge_match_referee")
FACT_MATCH_SQL = _q("SELECT * FROM fact_match")
TEAM_SIDES_SQL = _q(
    "SELECT match_id, side, competition_id, season_id, matchday, team_id, goals_for, goals_against, points FROM team_sides"
)
FACT_STANDINGS_SQL = _q("SELECT * FROM fact_standings")

SEASON_FINAL_TABLE_SQL = _q(
    """SELECT competition_id, season_id, team_id, count(*) AS matches, max(matchday) AS last_matchday,
       CAST(sum(points) AS BIGINT) AS total_points, CAST(sum(goals_for) AS BIGINT) AS total_goals_for,
       CAST(sum(goals_against) AS BIGINT) AS total_goals_against
FROM team_sides GROUP BY ALL"""
)

LEAGUE_TABLE_POSITIONS_SQL = _q(
    """, t AS (
  SELECT competition_id, season_id, group_name, team_id, count(*) AS played,
         CAST(sum(points) AS BIGINT) AS points,
         CAST(sum(coalesce(goals_for, 0)) AS BIGINT) AS goals_for,
         CAST(sum(coalesce(goals_against, 0)) AS BIGINT) AS goals_against
  FROM team_sides GROUP BY ALL
)
SELECT *, goals_for - goals_against AS goal_difference,
       CAST(rank() OVER (PARTITION BY competition_id, season_id, group_name
                         ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER) AS position
FROM t"""
).replace("\n)\n, t AS", "\n),\nt AS")

STANDINGS_POSITIONS_BY_MATCHDAY_SQL = _q(
    """SELECT *, CAST(rank() OVER (PARTITION BY competition_id, season_id, group_name, matchday
                         ORDER BY points DESC, goal_difference DESC, goals_for DESC) AS INTEGER) AS position
FROM (
  SELECT d.competition_id, d.season_id, d.group_name, d.matchday, t.team_id, count(s.match_id) AS played,
         CAST(coalesce(sum(s.points), 0) AS BIGINT) AS points,
         CAST(coalesce(sum(s.goals_for), 0) AS BIGINT) AS goals_for,
         CAST(coalesce(sum(s.goals_against), 0) AS BIGINT) AS goals_against,
         CAST(coalesce(sum(s.goals_for), 0) - coalesce(sum(s.goals_against), 0) AS BIGINT) AS goal_difference
  FROM (SELECT DISTINCT competition_id, season_id, group_name, matchday FROM team_sides) d
  JOIN (SELECT DISTINCT competition_id, season_id, group_name, team_id FROM team_sides) t
    ON t.competition_id IS NOT DISTINCT FROM d.competition_id AND t.season_id IS NOT DISTINCT FROM d.season_id
   AND t.group_name IS NOT DISTINCT FROM d.group_name
  LEFT JOIN team_sides s
    ON s.competition_id IS NOT DISTINCT FROM d.competition_id AND s.season_id IS NOT DISTINCT FROM d.season_id
   AND s.group_name IS NOT DISTINCT FROM d.group_name AND s.team_id IS NOT DISTINCT FROM t.team_id
   AND coalesce(s.matchday, -2147483648) <= coalesce(d.matchday, -2147483648)
  GROUP BY ALL
)"""
)

MATCH_REPORT_SQL = _q(
    f"""SELECT f.match_id, f.kickoff, b.file_season AS season_label, {_text('$.competition.name')} AS official_name,
       l.display_name, {_text('$.area.name')} AS country, f.matchday,
       {_text('$.homeTeam.name')} AS home_team, {_text('$.awayTeam.name')} AS away_team,
       f.status, f.winner, f.home_goals, f.away_goals,
       coalesce((SELECT list(DISTINCT r.referee_name ORDER BY r.referee_name) FROM bridge_match_referee r
                 WHERE r.match_id = f.match_id AND r.referee_name IS NOT NULL), []) AS referees
FROM fact_match f JOIN bronze b ON b.match_id = f.match_id
LEFT JOIN league_names l ON l.league_code = {_text('$.competition.code')}"""
)

TEAM_SEASON_RECORD_SQL = _q(
    """SELECT competition_id, season_id, team_id, count(*) AS played,
       count(*) FILTER (WHERE points = 3) AS won, count(*) FILTER (WHERE points = 1) AS drawn,
       count(*) FILTER (WHERE (side = 'HOME' AND winner = 'AWAY_TEAM') OR (side = 'AWAY' AND winner = 'HOME_TEAM')) AS lost,
       CAST(sum(points) AS BIGINT) AS points
FROM team_sides GROUP BY ALL"""
)

HOME_AWAY_SPLIT_SQL = _q(
    """SELECT competition_id, season_id, count(*) AS matches,
       count(*) FILTER (WHERE winner = 'HOME_TEAM') AS home_wins,
       count(*) FILTER (WHERE winner = 'DRAW') AS draws,
       count(*) FILTER (WHERE winner = 'AWAY_TEAM') AS away_wins,
       count(*) FILTER (WHERE winner IS NULL OR winner NOT IN ('HOME_TEAM', 'DRAW', 'AWAY_TEAM')) AS other_winner,
       CAST(coalesce(sum(home_goals), 0) AS BIGINT) AS home_goals,
       CAST(coalesce(sum(away_goals), 0) AS BIGINT) AS away_goals
FROM fact_match WHERE status IN ('FINISHED', 'AWARDED') GROUP BY ALL"""
)

REFEREE_WORKLOAD_SQL = _q(
    """SELECT b.referee_id, f.season_id, count(DISTINCT b.match_id) AS matches,
       count(DISTINCT b.match_id) FILTER (WHERE f.status IN ('FINISHED', 'AWARDED')) AS counted_matches,
       count(DISTINCT f.competition_id) AS competitions
FROM bridge_match_referee b JOIN fact_match f USING (match_id)
WHERE b.referee_id IS NOT NULL GROUP BY ALL"""
)

MATCHES_PER_ISO_WEEK_SQL = _q(
    """SELECT f.competition_id, d.year, d.iso_week, count(*) AS matches
FROM fact_match f JOIN dim_date d ON d.calendar_date = CAST(f.kickoff AS DATE)
GROUP BY ALL"""
)

STANDINGS_INVARIANTS_SQL = _q(
    """, f AS (
  SELECT competition_id, season_id, count(*) FILTER (WHERE status IN ('FINISHED', 'AWARDED')) AS counted_matches
  FROM fact_match GROUP BY ALL
),
s AS (
  SELECT competition_id, season_id, count(*) AS standings_rows, sum(goals_for) AS gf, sum(goals_against) AS ga
  FROM fact_standings GROUP BY ALL
)
SELECT f.competition_id, f.season_id, f.counted_matches,
       CAST(coalesce(s.standings_rows, 0) AS BIGINT) AS standings_rows,
       CAST(coalesce(s.gf, 0) AS BIGINT) AS goals_for, CAST(coalesce(s.ga, 0) AS BIGINT) AS goals_against,
       coalesce(s.standings_rows, 0) = 2 * f.counted_matches AND coalesce(s.gf, 0) = coalesce(s.ga, 0) AS ok
FROM f LEFT JOIN s ON f.competition_id IS NOT DISTINCT FROM s.competition_id
                  AND f.season_id IS NOT DISTINCT FROM s.season_id"""
).replace("\n)\n, f AS", "\n),\nf AS")

RENAMED_TEAMS_SQL = _q(
    """SELECT team_id, count(*) AS n_variants,
       list_sort(list_distinct(list(team_name) FILTER (WHERE team_name IS NOT NULL))) AS team_names
FROM dim_team WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1"""
)

WINNER_SCORE_MISMATCH_SQL = _q(
    """, v AS (
  SELECT match_id, status, winner, home_goals, away_goals,
         CASE WHEN home_goals > away_goals THEN 'HOME_TEAM' WHEN home_goals < away_goals THEN 'AWAY_TEAM' ELSE 'DRAW' END AS verdict
  FROM fact_match
  WHERE status IN ('FINISHED', 'AWARDED') AND home_goals IS NOT NULL AND away_goals IS NOT NULL
)
SELECT * FROM v WHERE winner IS DISTINCT FROM verdict"""
).replace("\n)\n, v AS", "\n),\nv AS")

_KEYS = [
    ("dim_league", "competition_id"),
    ("dim_team", "team_id"),
    ("dim_season", "season_id"),
    ("dim_date", "calendar_date"),
    ("fact_match", "match_id"),
]
_RELATIONS = [
    ("competition_id", "dim_league", "competition_id"),
    ("season_id", "dim_season", "season_id"),
    ("home_team_id", "dim_team", "team_id"),
    ("away_team_id", "dim_team", "team_id"),
]

CHECK_UNIQUE_KEYS_SQL = _q(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, count(*) AS n "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for t, c in _KEYS
    )
)

CHECK_NOT_NULL_KEYS_SQL = _q(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_null FROM {t} WHERE {c} IS NULL HAVING count(*) > 0"
        for t, c in _KEYS
    )
)

CHECK_RELATIONSHIPS_SQL = _q(
    "\nUNION ALL\n".join(
        f"SELECT '{fk}' AS column_name, {fk} AS key_value, count(*) AS n FROM fact_match "
        f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {fk}"
        for fk, p, pk in _RELATIONS
    )
)

CHECK_ACCEPTED_VALUES_SQL = _q(
    """SELECT 'winner' AS column_name, winner AS value, count(*) AS n FROM stage_matches
WHERE winner IS NOT NULL AND winner NOT IN ('AWAY_TEAM', 'DRAW', 'HOME_TEAM') GROUP BY winner
UNION ALL
SELECT 'status', status, count(*) FROM stage_matches
WHERE status IS NOT NULL AND status NOT IN ('AWARDED', 'FINISHED') GROUP BY status"""
)

CHECK_NON_NEGATIVE_SCORES_SQL = _q(
    """SELECT match_id, home_goals, away_goals, ht_home_goals, ht_away_goals FROM fact_match
WHERE home_goals < 0 OR away_goals < 0 OR ht_home_goals < 0 OR ht_away_goals < 0"""
)

QUALITY_REPORT_SQL = _q(
    ", r AS (\n"
    + "\nUNION ALL\n".join(
        [
            f"SELECT 'unique' AS check_name, '{t}' AS table_name, '{c}' AS column_name, "
            f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures"
            for t, c in _KEYS
        ]
        + [
            f"SELECT 'not_null', '{t}', '{c}', (SELECT count(*) FROM {t} WHERE {c} IS NULL)"
            for t, c in _KEYS
        ]
        + [
            f"SELECT 'relationship', 'fact_match', '{fk}', (SELECT count(*) FROM fact_match WHERE {fk} IS NOT NULL "
            f"AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))"
            for fk, p, pk in _RELATIONS
        ]
        + [
            "SELECT 'accepted_values', 'stage_matches', 'winner', (SELECT count(DISTINCT winner) FROM stage_matches "
            "WHERE winner NOT IN ('AWAY_TEAM', 'DRAW', 'HOME_TEAM'))",
            "SELECT 'accepted_values', 'stage_matches', 'status', (SELECT count(DISTINCT status) FROM stage_matches "
            "WHERE status NOT IN ('AWARDED', 'FINISHED'))",
            "SELECT 'non_negative', 'fact_match', 'goals', (SELECT count(*) FROM fact_match "
            "WHERE home_goals < 0 OR away_goals < 0 OR ht_home_goals < 0 OR ht_away_goals < 0)",
        ]
    )
    + "\n)\nSELECT check_name, table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r"
).replace("\n)\n, r AS", "\n),\nr AS")

ROW_COUNT_RECONCILIATION_SQL = _q(
    """, latest AS (SELECT file_name, max(fetched_at) AS f FROM match_records GROUP BY file_name)
SELECT (SELECT count(*) FROM match_records) AS landed_rows,
       (SELECT count(*) FROM match_records m JOIN latest l ON m.file_name = l.file_name AND m.fetched_at = l.f) AS current_rows,
       (SELECT count(DISTINCT match_id) FROM recs) AS distinct_ids,
       (SELECT count(*) FROM bronze) AS bronze_rows"""
).replace("\n)\n, latest AS", "\n),\nlatest AS")

PARTITION_SLICE_SQL = _q(
    "SELECT match_id, utc_date, status, matchday FROM bronze WHERE file_league = 'RGA' AND file_season = '2024'"
)

EXPORT_MATCH_FILES_SQL = _q(
    """SELECT file_league, file_season, count(*) AS n_matches, count(DISTINCT match_id) AS n_distinct_ids
FROM bronze GROUP BY ALL"""
)

HEAD_TO_HEAD_SQL = _q(
    """SELECT competition_id, season_id, least(home_team_id, away_team_id) AS team_a,
       greatest(home_team_id, away_team_id) AS team_b, count(*) AS matches,
       count(*) FILTER (WHERE (winner = 'HOME_TEAM' AND home_team_id <= away_team_id)
                           OR (winner = 'AWAY_TEAM' AND home_team_id > away_team_id)) AS team_a_wins,
       count(*) FILTER (WHERE winner = 'DRAW') AS draws,
       count(*) FILTER (WHERE (winner = 'AWAY_TEAM' AND home_team_id <= away_team_id)
                           OR (winner = 'HOME_TEAM' AND home_team_id > away_team_id)) AS team_b_wins,
       CAST(coalesce(sum(CASE WHEN home_team_id <= away_team_id THEN home_goals ELSE away_goals END), 0) AS BIGINT) AS team_a_goals,
       CAST(coalesce(sum(CASE WHEN home_team_id <= away_team_id THEN away_goals ELSE home_goals END), 0) AS BIGINT) AS team_b_goals
FROM fact_match
WHERE status IN ('FINISHED', 'AWARDED') AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
GROUP BY ALL"""
)

TEAM_FORM_SQL = _q(
    """SELECT competition_id, season_id, team_id, matchday, match_id, side, points,
       count(*) OVER w AS form_matches, CAST(sum(points) OVER w AS BIGINT) AS form_points
FROM team_sides
WINDOW w AS (PARTITION BY team_id, season_id, competition_id
             ORDER BY matchday ASC NULLS FIRST, match_id ASC NULLS FIRST
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""
)

GOALS_BY_MATCHDAY_SQL = _q(
    """SELECT competition_id, season_id, matchday, count(*) AS matches,
       CAST(coalesce(sum(home_goals), 0) AS BIGINT) AS home_goals,
       CAST(coalesce(sum(away_goals), 0) AS BIGINT) AS away_goals,
       count(*) FILTER (WHERE winner = 'HOME_TEAM') AS home_wins,
       count(*) FILTER (WHERE winner = 'DRAW') AS draws,
       count(*) FILTER (WHERE winner = 'AWAY_TEAM') AS away_wins
FROM fact_match WHERE status IN ('FINISHED', 'AWARDED') GROUP BY ALL"""
)

BUILD_CHECKED_WAREHOUSE_SQL = f"""
WITH q AS (SELECT table_name AS checked, check_name, failures > 0 AS failed FROM ({QUALITY_REPORT_SQL})),
stops AS (
  SELECT coalesce(bool_or(failed) FILTER (WHERE checked = 'stage_matches'), false) AS stage,
         coalesce(bool_or(failed) FILTER (WHERE checked = 'fact_match' AND check_name <> 'relationship'), false) AS fact
  FROM q
),
tables AS (
  SELECT unnest(['stage_matches', 'dim_league', 'dim_season', 'dim_team', 'dim_referee', 'dim_date',
                 'bridge_match_referee', 'fact_match', 'fact_standings']) AS table_name
),
outcomes AS (
  SELECT table_name, (table_name IN ('fact_match', 'fact_standings') AND stage) OR (table_name = 'fact_standings' AND fact) AS skipped
  FROM tables, stops
)
SELECT table_name, CASE WHEN skipped THEN 'skipped' ELSE 'built' END AS outcome,
       CASE WHEN NOT skipped THEN (SELECT count(*) FROM q WHERE checked = table_name AND failed) END AS failed_checks
FROM outcomes"""

DIM_TEAM_HISTORY_SQL = MODEL_CTE.rstrip() + f""",
sides AS (
  SELECT s.kickoff, s.match_id, 1 AS home, s.home_team_id AS team_id, {_text('$.homeTeam.name')} AS team_name,
         {_text('$.homeTeam.shortName')} AS short_name, {_text('$.homeTeam.tla')} AS tla
  FROM stage_matches s JOIN bronze b USING (match_id)
  UNION ALL
  SELECT s.kickoff, s.match_id, 0, s.away_team_id, {_text('$.awayTeam.name')},
         {_text('$.awayTeam.shortName')}, {_text('$.awayTeam.tla')}
  FROM stage_matches s JOIN bronze b USING (match_id)
),
appearances AS (
  SELECT * FROM sides WHERE team_id IS NOT NULL AND kickoff IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY team_id, kickoff ORDER BY match_id DESC, home DESC) = 1
),
-- Each appearance that begins a name, and the one that begins the next.
starts AS (
  SELECT team_id, kickoff FROM appearances
  WINDOW w AS (PARTITION BY team_id ORDER BY kickoff)
  QUALIFY row_number() OVER w = 1 OR team_name IS DISTINCT FROM lag(team_name) OVER w
),
periods AS (
  SELECT team_id, kickoff AS valid_from, lead(kickoff) OVER (PARTITION BY team_id ORDER BY kickoff) AS valid_to FROM starts
)
SELECT p.team_id, arg_max_null(a.team_name, a.kickoff) AS team_name, arg_max_null(a.short_name, a.kickoff) AS short_name,
       arg_max_null(a.tla, a.kickoff) AS tla, p.valid_from, p.valid_to, count(*) AS appearances
FROM periods p JOIN appearances a
  ON a.team_id = p.team_id AND a.kickoff >= p.valid_from AND (p.valid_to IS NULL OR a.kickoff < p.valid_to)
GROUP BY p.team_id, p.valid_from, p.valid_to"""

# Compares all names of all ids, so it suits small tables only.
REFEREE_DUPLICATES_SQL = MODEL_CTE.rstrip() + """,
listed AS (
  SELECT *, trim(regexp_replace(lower(referee_name), '\\s+', ' ', 'g')) AS name FROM bridge_match_referee
  WHERE referee_id IS NOT NULL AND trim(regexp_replace(referee_name, '\\s+', ' ', 'g')) != ''
),
people AS (
  SELECT referee_id, min(referee_name) AS referee_name, count(DISTINCT match_id) AS matches,
         list(DISTINCT name) AS names, list(DISTINCT nationality) FILTER (nationality IS NOT NULL) AS nationalities,
         list(DISTINCT match_id) AS match_ids
  FROM listed GROUP BY referee_id
),
pairs AS (
  SELECT a.referee_id, b.referee_id AS other_id, a.referee_name, b.referee_name AS other_name,
         (SELECT min(levenshtein(x.n, y.n)) FROM unnest(a.names) x(n), unnest(b.names) y(n)) AS distance,
         a.matches, b.matches AS other_matches
  FROM people a JOIN people b ON a.referee_id < b.referee_id
    AND list_has_any(a.nationalities, b.nationalities) AND NOT list_has_any(a.match_ids, b.match_ids)
)
SELECT referee_id, other_id, referee_name, other_name, CAST(distance AS INTEGER) AS distance, matches, other_matches
FROM pairs WHERE distance <= 2"""
