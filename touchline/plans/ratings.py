"""Elo ratings of teams from all their results.

A rating depends on every earlier result of both teams, so matches must be taken in order.
Teams that no chain of matches connects don't affect each other: each connected group of teams is
rated by itself. A task goes through a group's matches in order and holds nothing but the
ratings of its teams, however many matches there are. Only ids, kickoffs and results move.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import COUNTED_STATUSES
from touchline.plans.store import written_step

FIRST_RATING = 1500.0
GAIN = 20.0  # most points that one match can move
SCALE = 400.0  # lead in points that makes a team ten times as likely to win
HOME_RESULTS = {"HOME_TEAM": 1.0, "DRAW": 0.5, "AWAY_TEAM": 0.0}


def rated_matches(matches: DataFrame) -> DataFrame:
    """The counted matches with a known result between two different teams."""
    known = F.col("status").isin(*COUNTED_STATUSES) & F.col("winner").isin(*HOME_RESULTS) & (F.col("home_team_id") != F.col("away_team_id"))
    return matches.where(known).select("match_id", "kickoff", F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"), "winner")


def team_groups(pairs: DataFrame) -> DataFrame:
    """Each `team` with the smallest team id that a chain of `pairs` (home, away) connects it to, as `group`.

    Every round takes the smallest group among a team's opponents and then that group's own one,
    which shortens long chains, until nothing changes.
    """
    there, back = pairs.select("home", "away").toDF("team", "other"), pairs.select("away", "home").toDF("team", "other")
    links = written_step(there.union(back).distinct(), "team_links")
    groups = written_step(links.groupBy("team").agg(F.least(F.min("other"), F.col("team")).alias("group")), "team_groups")
    while True:
        others = groups.select(F.col("team").alias("other"), F.col("group").alias("other_group"))
        nearest = links.join(others, "other").groupBy("team").agg(F.min("other_group").alias("nearest"))
        reached = groups.join(nearest, "team").select("team", "group", F.least("group", "nearest").alias("reached"))
        further = groups.select(F.col("team").alias("reached"), F.col("group").alias("further"))
        group = F.least("reached", "further")
        moved = (group < F.col("group")).alias("moved")
        step = written_step(reached.join(further, "reached").select("team", group.alias("group"), moved), "team_groups")
        groups = step.select("team", "group")
        if step.where("moved").isEmpty():
            return groups


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratings of each group's teams, from its matches in order."""
    group, ratings = None, {}

    def rated() -> pa.RecordBatch:
        rows = [(team, matches, rating) for team, (matches, rating) in ratings.items()]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        kinds = {"team_id": pa.int64(), "matches": pa.int64(), "rating": pa.float64()}
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds.values(), strict=True)], list(kinds))

    for batch in batches:
        for own, home, away, winner in zip(*(batch.column(name).to_pylist() for name in ("group", "home", "away", "winner")), strict=True):
            if own != group:
                yield rated()
                group, ratings = own, {}
            home_matches, home_rating = ratings.get(home, (0, FIRST_RATING))
            away_matches, away_rating = ratings.get(away, (0, FIRST_RATING))
            expected = 1 / (1 + 10 ** ((away_rating - home_rating) / SCALE))
            change = GAIN * (HOME_RESULTS[winner] - expected)
            ratings[home] = home_matches + 1, home_rating + change
            ratings[away] = away_matches + 1, away_rating - change
    yield rated()


def team_ratings(matches: DataFrame) -> DataFrame:
    """Each team's number of rated matches and its rating after the last one, from a match fact.

    Matches count in order of kickoff (unknown ones first), then id, over all competitions and seasons.
    """
    rated = rated_matches(matches)
    groups = team_groups(rated.select("home", "away"))
    placed = rated.join(groups.withColumnRenamed("team", "home"), "home")
    ordered = placed.repartition("group").sortWithinPartitions("group", F.col("kickoff").asc_nulls_first(), "match_id")
    return ordered.select("group", "home", "away", "winner").mapInArrow(_rate, "team_id bigint, matches bigint, rating double")
