"""The staging views published as Spark SQL, so they read bronze when queried.

A temporary view defined by SQL text is analysed again on every query, which
lists bronze's files afresh: a load after publishing shows up without
re-publishing. The view text states the same rules as `touchline.plans.staging`
(tests check that both agree).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from touchline.functions.time import OFFSET_TEXT
from touchline.plans.store import BRONZE_COLUMNS, Warehouse

BRONZE_VIEW = "bronze_current"


def _int(text: str, data_type: str = "BIGINT") -> str:
    """An integer written as text (optional minus and digits), else null."""
    return f"(CASE WHEN {text} RLIKE '^-?[0-9]+$(?![^0-9])' THEN try_cast({text} AS {data_type}) END)"


def _strict(text: str, data_type: str, what: str) -> str:
    """A cast that fails the query on present text it cannot convert."""
    return (
        f"(CASE WHEN {text} IS NOT NULL AND try_cast({text} AS {data_type}) IS NULL "
        f"THEN raise_error(concat('{what} is not a valid {data_type.lower()}: ', {text})) "
        f"ELSE try_cast({text} AS {data_type}) END)"
    )


# Text with an offset is converted to UTC first, so that the strict cast reads its UTC wall clock.
UTC_KICKOFF = (
    f"(CASE WHEN utc_date RLIKE '{OFFSET_TEXT}' AND try_cast(utc_date AS TIMESTAMP) IS NOT NULL "
    "THEN CAST(convert_timezone(current_timezone(), 'UTC', CAST(try_cast(utc_date AS TIMESTAMP) AS TIMESTAMP_NTZ)) AS STRING) "
    "ELSE utc_date END)"
)

STAGING_VIEW_SQL = {
    "stage_matches": f"""
SELECT match_id, {_strict(UTC_KICKOFF, 'TIMESTAMP_NTZ', 'utcDate')} AS kickoff, matchday, home_team_id,
       away_team_id, status,
       {_int('fields.competition.id')} AS competition_id, {_int('fields.season.id')} AS season_id,
       fields.score.winner AS winner, fields.score.duration AS duration,
       {_int('fields.score.fullTime.home', 'INT')} AS home_goals, {_int('fields.score.fullTime.away', 'INT')} AS away_goals,
       {_int('fields.score.halfTime.home', 'INT')} AS ht_home_goals, {_int('fields.score.halfTime.away', 'INT')} AS ht_away_goals
FROM {BRONZE_VIEW}""",
    "stage_competitions": f"""
SELECT DISTINCT {_int('fields.competition.id')} AS competition_id, fields.competition.name AS official_name,
       fields.competition.code AS league_code, fields.area.name AS country
FROM {BRONZE_VIEW}""",
    "stage_seasons": f"""
SELECT DISTINCT {_int('fields.season.id')} AS season_id, file_season AS season_label,
       fields.competition.code AS league_code,
       {_strict('fields.season.startDate', 'DATE', 'season.startDate')} AS start_date,
       {_strict('fields.season.endDate', 'DATE', 'season.endDate')} AS end_date
FROM {BRONZE_VIEW}""",
    "stage_teams": f"""
SELECT DISTINCT {_int('t.id')} AS team_id, t.name AS team_name, t.shortName AS short_name, t.tla AS tla
FROM {BRONZE_VIEW} LATERAL VIEW explode(array(fields.homeTeam, fields.awayTeam)) sides AS t""",
    "stage_match_referees": f"""
SELECT match_id,
       (CASE WHEN r.id IS NOT NULL AND {_int('r.id')} IS NULL
             THEN raise_error(concat('referee id is not an integer: ', r.id)) ELSE {_int('r.id')} END) AS referee_id,
       r.name AS referee_name, r.nationality AS nationality
FROM {BRONZE_VIEW} LATERAL VIEW OUTER explode(fields.referees) refs AS r""",
    "date_spine": """
SELECT explode(sequence(lo, hi, INTERVAL 1 DAY)) AS calendar_date
FROM (SELECT min(start_date) AS lo, max(end_date) AS hi FROM stage_seasons)
WHERE lo <= hi""",
}


def publish_staging_sql_views(warehouse: Warehouse) -> list[str]:
    """Register bronze (committed batches only) and the six staging views as SQL views."""
    spark: SparkSession = warehouse.spark
    if warehouse.exists("bronze"):
        columns = ", ".join(f"`{c}`" for c in BRONZE_COLUMNS)
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {BRONZE_VIEW} AS "
            f"SELECT {columns}, fields FROM parquet.`{warehouse.path('bronze')}` "
            f"WHERE load_batch IN (SELECT load_batch FROM parquet.`{warehouse.path('load_log')}`)"
        )
    else:
        # Nothing stored yet: an empty bronze (publish again after the first load).
        warehouse.bronze(with_fields=True).createOrReplaceTempView(BRONZE_VIEW)
    for name, body in STAGING_VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {body}")
    return [BRONZE_VIEW, *STAGING_VIEW_SQL]
