"""Forecasts of the matches still to play, from the results of their league so far.

Each side's goals are taken as Poisson numbers. Their means are the league's mean goals at home
and away, times how well the side attacks and how badly the other defends; both are drawn
towards the league's mean, which matters for teams with few matches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from touchline.functions import COUNTED_STATUSES
from touchline.operators.sizing import broadcast_if_small
from touchline.plans.staging import stage_matches

OPEN_STATUSES = ("TIMED", "SCHEDULED", "POSTPONED")
CHANCES_SCHEMA = StructType([StructField(name, DoubleType()) for name in ("home_win", "draw", "away_win")])
LEAGUE = ["competition_id", "season_id", "group_name"]


def poisson(mean: float) -> tuple[int, np.ndarray]:
    """The first of the likely numbers and the probabilities from there on; the rest is below 1e-12."""
    if mean == 0:
        return 0, np.ones(1)
    spread = 12 * math.sqrt(mean) + 30
    first = max(0, int(mean - spread))
    steps = np.log(mean) - np.log(np.arange(first + 1, int(mean + spread) + 1))
    logs = first * math.log(mean) - mean - math.lgamma(first + 1) + np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.exp(logs)
    return first, chances / chances.sum()


def result_chances(home_mean: float, away_mean: float) -> tuple[float, float, float]:
    """Chances of home win, draw and away win."""
    (home_first, home), (away_first, away) = poisson(home_mean), poisson(away_mean)
    below = np.concatenate([[0.0], np.cumsum(away)])  # chance that the away side has fewer goals
    place = home_first + np.arange(len(home)) - away_first
    fewer, as_many_or_fewer = (below[np.clip(place + n, 0, len(away))] for n in (0, 1))
    win, not_lost = float(home @ fewer), float(home @ as_many_or_fewer)
    return win, not_lost - win, 1 - not_lost


@F.pandas_udf(CHANCES_SCHEMA)
def _chances(home_mean: pd.Series, away_mean: pd.Series) -> pd.DataFrame:
    rows = [(None,) * 3 if pd.isna(h) or pd.isna(a) else result_chances(h, a) for h, a in zip(home_mean, away_mean)]
    return pd.DataFrame(rows, columns=CHANCES_SCHEMA.fieldNames(), dtype="float64")


def fixture_forecasts(bronze: DataFrame) -> DataFrame:
    """Expected goals and chances of every open match; null where its league has no results yet.

    The league is one struct, so that leagues with the same missing parts are equal in joins. Team
    figures are small beside the matches: one row per team and league.
    """
    matches = stage_matches(bronze, ("group",)).withColumnRenamed("group", "group_name").where("home_team_id != away_team_id")
    matches = matches.withColumn("league", F.struct(*LEAGUE))
    results = matches.where(F.col("status").isin(*COUNTED_STATUSES) & (F.col("home_goals") >= 0) & (F.col("away_goals") >= 0))
    means = results.groupBy("league").agg(F.avg("home_goals").alias("h"), F.avg("away_goals").alias("a"))
    sides = results.select("league", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team"), F.col("home_goals").alias("scored"), F.col("away_goals").alias("conceded")),
        F.struct(F.col("away_team_id").alias("team"), F.col("away_goals").alias("scored"), F.col("home_goals").alias("conceded")),
    )))
    teams = sides.groupBy("league", "team").agg(F.count("*").alias("n"), F.sum("scored").alias("s"), F.sum("conceded").alias("c"))
    forecast = matches.where(F.col("status").isin(*OPEN_STATUSES)).join(broadcast_if_small(means), "league", "left")
    for side in ("home", "away"):
        figures = teams.select("league", F.col("team").alias(f"{side}_team_id"), *(F.col(x).alias(f"{side}_{x}") for x in "nsc"))
        forecast = forecast.join(broadcast_if_small(figures), ["league", f"{side}_team_id"], "left")

    def strength(side: str, goals: str):
        mean = (F.col("h") + F.col("a")) / 2
        total, n = (F.coalesce(f"{side}_{x}", F.lit(0)) for x in (goals, "n"))
        return F.when(mean == 0, F.lit(1.0)).otherwise((total + mean) / F.nullif((n + 1) * mean, F.lit(0.0)))

    forecast = forecast.withColumns(
        {
            "home_mean": F.col("h") * strength("home", "s") * strength("away", "c"),
            "away_mean": F.col("a") * strength("away", "s") * strength("home", "c"),
        }
    ).withColumn("chances", _chances("home_mean", "away_mean"))
    return forecast.select("match_id", "kickoff", *LEAGUE, "home_team_id", "away_team_id", "home_mean", "away_mean", "chances.*")
