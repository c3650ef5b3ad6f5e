"""Typed staging views over bronze.

Each view parses only the payload fields it needs, with text leaves converted by
the rules in `touchline.functions`. Views stay lazy: they read bronze when
queried, so a later load shows up without rebuilding anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from touchline.functions import (
    int_from_text,
    strict_date,
    strict_int_from_text,
    strict_wall_clock,
)
from touchline.sources.schemas import (
    PAYLOAD_COMPETITION_SCHEMA,
    PAYLOAD_MATCH_SCHEMA,
    PAYLOAD_REFEREES_SCHEMA,
    PAYLOAD_SEASON_SCHEMA,
    PAYLOAD_TEAMS_SCHEMA,
)

def payload_fields(bronze: DataFrame, schema: StructType) -> Column:
    """The payload's text fields: the stored parse when bronze carries it, else a parse now.

    Both give the same values, since the stored struct is the same text-leaf parse
    of the same payload; reading it lets Spark prune to the nested columns used.
    """
    if "fields" in bronze.columns:
        return F.col("fields")
    return F.from_json("payload", schema)


STAGE_MATCHES_COLUMNS = [
    "match_id",
    "kickoff",
    "matchday",
    "home_team_id",
    "away_team_id",
    "status",
    "competition_id",
    "season_id",
    "winner",
    "duration",
    "home_goals",
    "away_goals",
    "ht_home_goals",
    "ht_away_goals",
]


def stage_matches(
    bronze: DataFrame, extra_text_fields: tuple[str, ...] = (), carry: tuple[str, ...] = ()
) -> DataFrame:
    """One typed row per bronze row, nothing filtered.

    The kickoff is the UTC wall clock without zone; text that is not a timestamp
    fails the job. Ids and scores read as integers (null when not integers; negative
    values kept); winner and duration stay text. `extra_text_fields` adds top-level
    payload fields as text columns from the same parse; `carry` keeps columns of bronze.
    """
    schema = StructType(
        PAYLOAD_MATCH_SCHEMA.fields + [StructField(name, StringType()) for name in extra_text_fields]
    )
    p = payload_fields(bronze, schema)
    return bronze.select(
        "match_id",
        strict_wall_clock(F.col("utc_date"), "utcDate").alias("kickoff"),
        "matchday",
        "home_team_id",
        "away_team_id",
        "status",
        p.alias("p"),
        *carry,
    ).select(
        "match_id",
        "kickoff",
        "matchday",
        "home_team_id",
        "away_team_id",
        "status",
        int_from_text(F.col("p.competition.id")).alias("competition_id"),
        int_from_text(F.col("p.season.id")).alias("season_id"),
        F.col("p.score.winner").alias("winner"),
        F.col("p.score.duration").alias("duration"),
        int_from_text(F.col("p.score.fullTime.home"), "int").alias("home_goals"),
        int_from_text(F.col("p.score.fullTime.away"), "int").alias("away_goals"),
        int_from_text(F.col("p.score.halfTime.home"), "int").alias("ht_home_goals"),
        int_from_text(F.col("p.score.halfTime.away"), "int").alias("ht_away_goals"),
        *[F.col("p").getField(name).alias(name) for name in extra_text_fields],
        *carry,
    )


def stage_competitions(bronze: DataFrame) -> DataFrame:
    """Distinct competitions with their country; every spelling of an id is its own row."""
    p = payload_fields(bronze, PAYLOAD_COMPETITION_SCHEMA)
    return (
        bronze.select(p.alias("p"))
        .select(
            int_from_text(F.col("p.competition.id")).alias("competition_id"),
            F.col("p.competition.name").alias("official_name"),
            F.col("p.competition.code").alias("league_code"),
            F.col("p.area.name").alias("country"),
        )
        .distinct()
    )


def stage_seasons(bronze: DataFrame) -> DataFrame:
    """Distinct league seasons: the label from the file name, the league from the payload."""
    p = payload_fields(bronze, PAYLOAD_SEASON_SCHEMA)
    return (
        bronze.select("file_season", p.alias("p"))
        .select(
            int_from_text(F.col("p.season.id")).alias("season_id"),
            F.col("file_season").alias("season_label"),
            F.col("p.competition.code").alias("league_code"),
            strict_date(F.col("p.season.startDate"), "season.startDate").alias("start_date"),
            strict_date(F.col("p.season.endDate"), "season.endDate").alias("end_date"),
        )
        .distinct()
    )


def stage_teams(bronze: DataFrame) -> DataFrame:
    """Distinct teams seen on either side; a renamed team gives one row per variant."""
    p = payload_fields(bronze, PAYLOAD_TEAMS_SCHEMA)
    return (
        bronze.select(F.inline(F.array(p.getField("homeTeam"), p.getField("awayTeam"))))
        .select(
            int_from_text(F.col("id")).alias("team_id"),
            F.col("name").alias("team_name"),
            F.col("shortName").alias("short_name"),
            F.col("tla"),
        )
        .distinct()
    )


def stage_match_referees(bronze: DataFrame) -> DataFrame:
    """One row per match and listed referee; a match with none keeps one row of nulls.

    A referee id that is present but not an integer fails the job.
    """
    p = payload_fields(bronze, PAYLOAD_REFEREES_SCHEMA)
    listed = bronze.select("match_id", F.explode_outer(p.getField("referees")).alias("r"))
    return listed.select(
        "match_id",
        strict_int_from_text(F.col("r.id"), "referee id").alias("referee_id"),
        F.col("r.name").alias("referee_name"),
        F.col("r.nationality").alias("nationality"),
    )


def date_bounds(seasons: DataFrame) -> DataFrame:
    """Earliest season start and latest season end; both null when no season has one."""
    return seasons.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """Every day from `lo` to `hi`, both included, with no cap; empty if reversed or null."""
    return bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("calendar_date")
    )
