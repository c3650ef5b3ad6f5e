"""The eight marts: five dimensions, the match-referee bridge and two facts.

Dimensions keep every variant the staging views produce (a renamed team keeps
one row per name); the uniqueness checks report such conflicts instead of a
silent pick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from touchline.functions import COUNTED_STATUSES, iso_week, quarter_label, side_points, strict_wall_clock
from touchline.operators.sizing import broadcast_if_small
from touchline.plans import staging
from touchline.plans.store import Warehouse, literal_rows
from touchline.sources.schemas import PAYLOAD_TEAMS_SCHEMA

MART_NAMES = [
    "dim_league",
    "dim_season",
    "dim_team",
    "dim_referee",
    "dim_date",
    "bridge_match_referee",
    "fact_match",
    "fact_standings",
]

FACT_MATCH_COLUMNS = [
    "match_id",
    "kickoff",
    "matchday",
    "competition_id",
    "season_id",
    "home_team_id",
    "away_team_id",
    "status",
    "winner",
    "duration",
    "home_goals",
    "away_goals",
    "ht_home_goals",
    "ht_away_goals",
]


def dim_league(competitions: DataFrame, seed: DataFrame) -> DataFrame:
    """Staged competitions with the seed's display name; null when the seed lacks the code."""
    names = broadcast_if_small(seed.select("league_code", "display_name"))
    return competitions.join(names, "league_code", "left").select(
        "competition_id", "league_code", "official_name", "display_name", "country"
    )


def dim_season(seasons: DataFrame) -> DataFrame:
    return seasons.select("season_id", "season_label", "league_code", "start_date", "end_date")


def dim_team(teams: DataFrame) -> DataFrame:
    return teams.select("team_id", "team_name", "short_name", "tla")


def dim_team_history(bronze: DataFrame) -> DataFrame:
    """Every name a team has played under, with the period from its first match to that of the next name.

    Matches of any status count from their kickoff. Of several at one kickoff the one with the
    greatest id speaks for the team, and there the home side. Appearances are reduced to one per
    team and kickoff where they are read; one sort per team then finds the runs of equal names.
    """
    p = staging.payload_fields(bronze, PAYLOAD_TEAMS_SCHEMA)

    def side(team_id: str, team: str, rank: int):
        named = [p.getField(team).getField(name).alias(alias) for name, alias in (("name", "team_name"), ("shortName", "short_name"), ("tla", "tla"))]
        return F.struct(F.col(team_id).alias("team_id"), F.struct(*named).alias("names"), F.struct("match_id", F.lit(rank).alias("side")).alias("order"))

    kickoff = strict_wall_clock(F.col("utc_date"), "utcDate").alias("kickoff")
    sides = bronze.select(kickoff, F.inline(F.array(side("home_team_id", "homeTeam", 1), side("away_team_id", "awayTeam", 0))))
    known = sides.where(F.col("team_id").isNotNull() & F.col("kickoff").isNotNull())
    appearances = known.groupBy("team_id", "kickoff").agg(F.max_by("names", "order").alias("names"))
    team = Window.partitionBy("team_id").orderBy("kickoff")
    before = F.lag("names").over(team)
    renamed = before.isNull() | ~before["team_name"].eqNullSafe(F.col("names.team_name"))
    runs = appearances.withColumn("renamed", renamed.cast("int")).withColumn("run", F.sum("renamed").over(team))
    periods = runs.groupBy("team_id", "run").agg(
        F.min("kickoff").alias("valid_from"), F.max_by("names", "kickoff").alias("names"), F.count("*").alias("appearances")
    )
    until = F.lead("valid_from").over(Window.partitionBy("team_id").orderBy("run")).alias("valid_to")
    return periods.select("team_id", "names.team_name", "names.short_name", "names.tla", "valid_from", until, "appearances")


def dim_referee(match_referees: DataFrame) -> DataFrame:
    """Distinct referees with an id; two spellings of one id give two rows."""
    return (
        match_referees.where(F.col("referee_id").isNotNull())
        .select("referee_id", "referee_name", "nationality")
        .distinct()
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar parts; the ISO week sits beside the calendar year (2024-12-30 is 2024, week 1)."""
    d = F.col("calendar_date")
    return spine.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        quarter_label(d).alias("quarter_label"),
        iso_week(d).alias("iso_week"),
    )


def bridge_match_referee(match_referees: DataFrame) -> DataFrame:
    return match_referees.select("match_id", "referee_id", "referee_name", "nationality")


def fact_match(matches: DataFrame) -> DataFrame:
    """Every staged match, all statuses, in warehouse column order."""
    return matches.select(*FACT_MATCH_COLUMNS)


def team_sides(matches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each counted match from both teams' sides, from one scan of the matches.

    Points come from the official winner: 3 for a win, 1 for a draw, 0 otherwise,
    so a null or unknown winner gives both sides 0. Null goals stay null. `carry`
    names further match columns kept on both rows.
    """
    counted = matches.where(F.col("status").isin(*COUNTED_STATUSES))
    home = F.struct(
        F.lit("HOME").alias("side"),
        F.col("home_team_id").alias("team_id"),
        F.col("home_goals").alias("goals_for"),
        F.col("away_goals").alias("goals_against"),
        side_points(F.col("winner"), "HOME").alias("points"),
    )
    away = F.struct(
        F.lit("AWAY").alias("side"),
        F.col("away_team_id").alias("team_id"),
        F.col("away_goals").alias("goals_for"),
        F.col("home_goals").alias("goals_against"),
        side_points(F.col("winner"), "AWAY").alias("points"),
    )
    return counted.select(
        "match_id", "competition_id", "season_id", "matchday", *carry, F.inline(F.array(home, away))
    ).select(
        "match_id",
        "side",
        "competition_id",
        "season_id",
        "matchday",
        "team_id",
        "goals_for",
        "goals_against",
        "points",
        *carry,
    )


def standings_window():
    """Running frame within one team's competition season.

    Matchday order with the match id breaking ties, over a ROWS frame so that
    matches on one matchday do not share a total.
    """
    return (
        Window.partitionBy("team_id", "season_id", "competition_id")
        .orderBy(F.col("matchday").asc_nulls_first(), F.col("match_id").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def fact_standings(matches: DataFrame) -> DataFrame:
    """Cumulative points and goals of each team after each counted match.

    One shuffle on the team's season and one sort; a window group is one team's
    season, so it stays small however much data there is.
    """
    sides = team_sides(matches)
    w = standings_window()
    return sides.select(
        "competition_id",
        "season_id",
        "matchday",
        "team_id",
        "goals_for",
        "goals_against",
        "points",
        F.sum("points").over(w).alias("total_points"),
        F.sum("goals_for").over(w).cast("bigint").alias("total_goals_for"),
        F.sum("goals_against").over(w).cast("bigint").alias("total_goals_against"),
    )


def build_marts(warehouse: Warehouse, bronze: DataFrame, seed: DataFrame, prefix: str = "") -> DataFrame:
    """Write all eight marts, replacing earlier ones; return (table_name, rows) per mart.

    The calendar, the referees and the standings are computed from the written seasons, bridge
    and match fact, which are much smaller than bronze.
    """
    builds = {
        "dim_league": dim_league(staging.stage_competitions(bronze), seed),
        "dim_season": dim_season(staging.stage_seasons(bronze)),
        "dim_team": dim_team(staging.stage_teams(bronze)),
        "bridge_match_referee": bridge_match_referee(staging.stage_match_referees(bronze)),
        "fact_match": fact_match(staging.stage_matches(bronze)),
    }
    for name, df in builds.items():
        warehouse.overwrite(prefix + name, df)
    bounds = staging.date_bounds(warehouse.read(prefix + "dim_season"))
    warehouse.overwrite(prefix + "dim_date", dim_date(staging.date_spine(bounds)))
    warehouse.overwrite(prefix + "dim_referee", dim_referee(warehouse.read(prefix + "bridge_match_referee")))
    warehouse.overwrite(prefix + "fact_standings", fact_standings(warehouse.read(prefix + "fact_match")))
    spark = warehouse.spark
    counts = [(name, warehouse.read(prefix + name).count()) for name in MART_NAMES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


MARTS_STATE = "marts_state"


def _source_state(warehouse: Warehouse, seed: DataFrame) -> str:
    """What the marts depend on: the latest committed load batch and a digest of the seed."""
    batch = warehouse.load_log().agg(F.max("load_batch")).first()[0]
    digest = seed.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.bit_xor(F.xxhash64("league_code", "display_name")), F.lit(0)).alias("h"),
    ).first()
    return f"{batch}|{digest.n}|{digest.h}"


class BuiltMarts:
    """The newest build of the marts, read as tables; team sides are derived from the written match fact."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def __getattr__(self, name: str) -> DataFrame:
        if name in MART_NAMES:
            return self.warehouse.read(name)
        raise AttributeError(name)

    @property
    def team_sides(self) -> DataFrame:
        return team_sides(self.warehouse.read("fact_match"))


def ensure_marts(warehouse: Warehouse, seed: DataFrame) -> BuiltMarts:
    """The eight marts as written tables, rebuilt only when bronze or the seed changed since.

    Checks and reports then scan columnar tables instead of parsing JSON payloads
    again for every query. Building publishes nothing: see `publish_marts`.
    """
    state = _source_state(warehouse, seed)
    built = warehouse.read_or_empty(MARTS_STATE, StructType([StructField("state", StringType())])).first()
    complete = all(warehouse.exists(name) for name in MART_NAMES)
    if built is None or built.state != state or not complete:
        build_marts(warehouse, warehouse.bronze(with_fields=True), seed)
        warehouse.overwrite(MARTS_STATE, literal_rows(warehouse.spark, [{"state": state}], "state string"))
    return BuiltMarts(warehouse)


PUBLISHED = "published_marts"


def publish_marts(warehouse: Warehouse, tables: dict[str, str] | None = None) -> None:
    """Make the newest build of all eight marts the published one, in one step.

    Reports and checks build and read newer marts without touching what is published. `tables`
    names the written table behind each mart to publish, if not all of the build; the others stay.
    """
    if tables is None:
        tables = {name: name for name in MART_NAMES}
    folders = published_folders(warehouse) | {name: warehouse.location(table) for name, table in tables.items()}
    rows = list(folders.items())
    warehouse.overwrite(PUBLISHED, warehouse.spark.createDataFrame(rows, "table_name string, folder string").coalesce(1))


def published_folders(warehouse: Warehouse) -> dict[str, str]:
    """Folder of each published mart by name; empty before the first publication."""
    if not warehouse.exists(PUBLISHED):
        return {}
    return {row.table_name: row.folder for row in warehouse.read(PUBLISHED).collect()}
