"""Reports over the match fact and the standings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import (
    COUNTED_STATUSES,
    int_from_text,
    score_verdict,
    side_points,
    strict_int_from_text,
)
from touchline.operators.sizing import broadcast_if_small
from touchline.plans import staging
from touchline.plans.marts import team_sides
from touchline.plans.store import shared_root



def counted():
    """True for a match whose result counts towards the standings."""
    return F.col("status").isin(*COUNTED_STATUSES)

TEAM_SEASON = ["competition_id", "season_id", "team_id"]
COMP_SEASON = ["competition_id", "season_id"]


def season_final_table(sides: DataFrame) -> DataFrame:
    """Each team's totals per competition season; equal to its last standings row."""
    return sides.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("matches"),
        F.max("matchday").alias("last_matchday"),
        F.sum("points").cast("bigint").alias("total_points"),
        F.sum("goals_for").cast("bigint").alias("total_goals_for"),
        F.sum("goals_against").cast("bigint").alias("total_goals_against"),
    )


def team_season_record(matches: DataFrame) -> DataFrame:
    """Won, drawn and lost per team and competition season, from the official winner.

    A loss is a row whose winner names the other side; a null or unknown winner
    counts only as played. Both sides come from one scan of the matches.
    """
    played = matches.where(counted())
    home = F.struct(
        F.col("home_team_id").alias("team_id"),
        side_points(F.col("winner"), "HOME").alias("points"),
        (F.col("winner") == "AWAY_TEAM").alias("lost"),
    )
    away = F.struct(
        F.col("away_team_id").alias("team_id"),
        side_points(F.col("winner"), "AWAY").alias("points"),
        (F.col("winner") == "HOME_TEAM").alias("lost"),
    )
    sides = played.select(*COMP_SEASON, F.inline(F.array(home, away)))
    return sides.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("points") == 3).alias("won"),
        F.count_if(F.col("points") == 1).alias("drawn"),
        F.count_if(F.col("lost")).alias("lost"),
        F.sum("points").cast("bigint").alias("points"),
    )


def home_away_split(matches: DataFrame) -> DataFrame:
    """Home wins, draws, away wins and goals per competition season over counted matches."""
    known = F.col("winner").isin("HOME_TEAM", "DRAW", "AWAY_TEAM")
    return (
        matches.where(counted())
        .groupBy(*COMP_SEASON)
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("winner") == "HOME_TEAM").alias("home_wins"),
            F.count_if(F.col("winner") == "DRAW").alias("draws"),
            F.count_if(F.col("winner") == "AWAY_TEAM").alias("away_wins"),
            F.count_if(~F.coalesce(known, F.lit(False))).alias("other_winner"),
            F.coalesce(F.sum("home_goals"), F.lit(0)).cast("bigint").alias("home_goals"),
            F.coalesce(F.sum("away_goals"), F.lit(0)).cast("bigint").alias("away_goals"),
        )
    )


LEAGUE = ["competition_id", "season_id", "group_name"]


def best_first():
    """League table order: points, then goal difference, then goals scored."""
    return [F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc()]


def _league_figures(bronze: DataFrame, *keys: str) -> DataFrame:
    """Matches played, points and goals per league (competition, season and group) and `keys`.

    The group text is read in the same payload parse as the match fields.
    """
    matches = staging.stage_matches(bronze, extra_text_fields=("group",)).withColumnRenamed(
        "group", "group_name"
    )
    return team_sides(matches, carry=("group_name",)).groupBy(*LEAGUE, *keys).agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("points").cast("bigint").alias("points"),
        F.sum(F.coalesce("goals_for", F.lit(0))).cast("bigint").alias("goals_for"),
        F.sum(F.coalesce("goals_against", F.lit(0))).cast("bigint").alias("goals_against"),
    )


def league_table_positions(bronze: DataFrame) -> DataFrame:
    """League table per competition, season and group, ranked by points, goal difference, goals.

    Teams equal on all three share a position (1 + the number of teams ahead).
    """
    table = _league_figures(bronze, "team_id").withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    return table.withColumn("position", F.rank().over(Window.partitionBy(*LEAGUE).orderBy(*best_first())))


def standings_positions_by_matchday(bronze: DataFrame) -> DataFrame:
    """The league table after every matchday, for charts of how positions changed.

    Every team of a league has a row for each of its matchdays, played or not, with its
    figures so far; a null matchday comes before all others. The last matchday equals
    `league_table_positions`. Matches are summed per team and matchday before anything is
    joined, so the windows see one row per team and matchday.
    """
    figures = ["played", "points", "goals_for", "goals_against"]
    shared_root(bronze.sparkSession)
    played = _league_figures(bronze, "team_id", "matchday").checkpoint()
    teams = played.select(*LEAGUE, "team_id").distinct().alias("t")
    days = played.select(*LEAGUE, "matchday").distinct().alias("d")
    same_league = reduce(lambda a, b: a & b, [F.col(f"t.{c}").eqNullSafe(F.col(f"d.{c}")) for c in LEAGUE])
    absent = teams.join(days, same_league).select(
        *[f"t.{c}" for c in LEAGUE], "team_id", "matchday", *[F.lit(0).cast("bigint").alias(c) for c in figures]
    )
    so_far = (
        Window.partitionBy(*LEAGUE, "team_id")
        .orderBy(F.col("matchday").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    table = (
        played.unionByName(absent)
        .groupBy(*LEAGUE, "team_id", "matchday")
        .agg(*[F.sum(c).alias(c) for c in figures])
        .select(*LEAGUE, "matchday", "team_id", *[F.sum(c).over(so_far).alias(c) for c in figures])
        .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    )
    return table.withColumn("position", F.rank().over(Window.partitionBy(*LEAGUE, "matchday").orderBy(*best_first())))


def match_report(bronze: DataFrame, seed: DataFrame) -> DataFrame:
    """Every stored match with the names it was played under, for readers instead of joins.

    `bronze` carries its parsed payload fields, so one scan gives everything but the seed.

    Names come from the match's own payload, so a renamed team has the name it had then and
    a match whose competition id is unusable still has its league. `display_name` is the
    seed's name for the league code, or null. `referees` lists distinct names in code point
    order and is empty when there are none.
    """
    names = F.array_sort(F.array_distinct(F.array_compact(F.transform("fields.referees", lambda r: r["name"]))))
    matches = staging.stage_matches(bronze, carry=("file_season", "fields"))
    labels = broadcast_if_small(seed.groupBy("league_code").agg(F.min("display_name").alias("display_name")))
    return matches.join(labels, F.col("fields.competition.code") == F.col("league_code"), "left").select(
        "match_id",
        "kickoff",
        F.col("file_season").alias("season_label"),
        F.col("fields.competition.name").alias("official_name"),
        "display_name",
        F.col("fields.area.name").alias("country"),
        "matchday",
        F.col("fields.homeTeam.name").alias("home_team"),
        F.col("fields.awayTeam.name").alias("away_team"),
        "status",
        "winner",
        "home_goals",
        "away_goals",
        F.coalesce(names, F.array().cast("array<string>")).alias("referees"),
    )


def referee_workload(bronze: DataFrame) -> DataFrame:
    """Matches per referee and season, in total and counted, from one pass over the payloads.

    The referee list and the match's season, competition and status come from the
    same row, so no join between the bridge and the match fact is needed.
    """
    schema = (
        "competition struct<id string>, season struct<id string>, "
        "referees array<struct<id string, name string, nationality string>>"
    )
    p = staging.payload_fields(bronze, schema)
    listed = bronze.select(
        "match_id",
        "status",
        int_from_text(p.getField("competition").getField("id")).alias("competition_id"),
        int_from_text(p.getField("season").getField("id")).alias("season_id"),
        F.explode(p.getField("referees")).alias("r"),
    ).select(
        "match_id",
        "status",
        "competition_id",
        "season_id",
        strict_int_from_text(F.col("r.id"), "referee id").alias("referee_id"),
    )
    return (
        listed.where(F.col("referee_id").isNotNull())
        .groupBy("referee_id", "season_id")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.count_distinct(F.when(counted(), F.col("match_id"))).alias("counted_matches"),
            F.count_distinct("competition_id").alias("competitions"),
        )
    )


def matches_per_iso_week(matches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Matches per competition and ISO week, joined to the calendar on the kickoff date.

    The calendar has one row per day of the season span, so it is broadcast after a
    size check and the match fact is never shuffled for the join.
    """
    days = broadcast_if_small(calendar.select("calendar_date", "year", "iso_week"))
    return (
        matches.where(F.col("kickoff").isNotNull())
        .select("competition_id", F.to_date("kickoff").alias("calendar_date"))
        .join(days, "calendar_date")
        .groupBy("competition_id", "year", "iso_week")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def standings_invariants(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Per competition season: two standings rows per counted match, goals for equal against."""
    fact = matches.groupBy(*COMP_SEASON).agg(F.count_if(counted()).alias("counted_matches"))
    table = standings.groupBy(*COMP_SEASON).agg(
        F.count(F.lit(1)).alias("standings_rows"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )
    joined = fact.alias("f").join(
        table.alias("s"),
        F.col("f.competition_id").eqNullSafe(F.col("s.competition_id"))
        & F.col("f.season_id").eqNullSafe(F.col("s.season_id")),
        "left",
    )
    out = joined.select(
        F.col("f.competition_id").alias("competition_id"),
        F.col("f.season_id").alias("season_id"),
        F.col("f.counted_matches").alias("counted_matches"),
        F.coalesce(F.col("s.standings_rows"), F.lit(0)).cast("bigint").alias("standings_rows"),
        F.coalesce(F.col("s.goals_for"), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.col("s.goals_against"), F.lit(0)).cast("bigint").alias("goals_against"),
    )
    return out.withColumn(
        "ok",
        (F.col("standings_rows") == 2 * F.col("counted_matches"))
        & (F.col("goals_for") == F.col("goals_against")),
    )


def renamed_teams(teams: DataFrame) -> DataFrame:
    """Team ids with two or more name variants, the names sorted by code point."""
    return (
        teams.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.array_sort(F.collect_set("team_name")).alias("team_names"),
        )
        .where(F.col("n_variants") > 1)
    )


def winner_score_mismatch(matches: DataFrame) -> DataFrame:
    """Counted matches whose official winner differs from what the full-time score says."""
    scored = matches.where(counted() & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    verdict = score_verdict(F.col("home_goals"), F.col("away_goals"))
    return (
        scored.select("match_id", "status", "winner", "home_goals", "away_goals", verdict.alias("verdict"))
        .where(~F.col("winner").eqNullSafe(F.col("verdict")))
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Results between each pair of teams that met in a competition season, all legs together.

    The pair is ordered (team_a is the smaller id); wins follow the official winner,
    goals are summed with nulls skipped. Matches missing a team id are left out.
    """
    played = matches.where(counted() & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    home_is_a = F.col("home_team_id") <= F.col("away_team_id")
    a_won = ((F.col("winner") == "HOME_TEAM") & home_is_a) | ((F.col("winner") == "AWAY_TEAM") & ~home_is_a)
    b_won = ((F.col("winner") == "AWAY_TEAM") & home_is_a) | ((F.col("winner") == "HOME_TEAM") & ~home_is_a)
    return (
        played.select(
            *COMP_SEASON,
            F.least("home_team_id", "away_team_id").alias("team_a"),
            F.greatest("home_team_id", "away_team_id").alias("team_b"),
            a_won.alias("a_won"),
            b_won.alias("b_won"),
            (F.col("winner") == "DRAW").alias("draw"),
            F.when(home_is_a, F.col("home_goals")).otherwise(F.col("away_goals")).alias("a_goals"),
            F.when(home_is_a, F.col("away_goals")).otherwise(F.col("home_goals")).alias("b_goals"),
        )
        .groupBy(*COMP_SEASON, "team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if("a_won").alias("team_a_wins"),
            F.count_if("draw").alias("draws"),
            F.count_if("b_won").alias("team_b_wins"),
            F.coalesce(F.sum("a_goals"), F.lit(0)).cast("bigint").alias("team_a_goals"),
            F.coalesce(F.sum("b_goals"), F.lit(0)).cast("bigint").alias("team_b_goals"),
        )
    )


# Matches in a form window: this one and the four before it.
FORM_MATCHES = 5


def team_form(sides: DataFrame) -> DataFrame:
    """Each team's points over its last five counted matches, after every match it played.

    Same order as the standings (matchday, then match id, within the team's
    competition season); a window group is one team's season.
    """
    w = (
        Window.partitionBy("team_id", "season_id", "competition_id")
        .orderBy(F.col("matchday").asc_nulls_first(), F.col("match_id").asc_nulls_first())
        .rowsBetween(-(FORM_MATCHES - 1), Window.currentRow)
    )
    return sides.select(
        "competition_id",
        "season_id",
        "team_id",
        "matchday",
        "match_id",
        "side",
        "points",
        F.count(F.lit(1)).over(w).alias("form_matches"),
        F.sum("points").over(w).cast("bigint").alias("form_points"),
    )


def goals_by_matchday(matches: DataFrame) -> DataFrame:
    """Goals and results per competition season and matchday over counted matches.

    Goals are summed with nulls skipped (0 when none); results follow the official
    winner. One aggregation with map-side combining.
    """
    return (
        matches.where(counted())
        .groupBy(*COMP_SEASON, "matchday")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.coalesce(F.sum("home_goals"), F.lit(0)).cast("bigint").alias("home_goals"),
            F.coalesce(F.sum("away_goals"), F.lit(0)).cast("bigint").alias("away_goals"),
            F.count_if(F.col("winner") == "HOME_TEAM").alias("home_wins"),
            F.count_if(F.col("winner") == "DRAW").alias("draws"),
            F.count_if(F.col("winner") == "AWAY_TEAM").alias("away_wins"),
        )
    )
