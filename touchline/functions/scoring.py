"""Points and verdicts. Points follow the official winner, never the goals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses whose result counts towards the standings.
COUNTED_STATUSES = ("FINISHED", "AWARDED")


def side_points(winner: Column, side: str) -> Column:
    """3 if `winner` names this side ('HOME' or 'AWAY'), 1 for a draw, 0 otherwise (null included)."""
    return (
        F.when(winner == F.lit(f"{side}_TEAM"), F.lit(3))
        .when(winner == F.lit("DRAW"), F.lit(1))
        .otherwise(F.lit(0))
    )


def score_verdict(home_goals: Column, away_goals: Column) -> Column:
    """What the full-time score says: 'HOME_TEAM', 'AWAY_TEAM' or 'DRAW'; null when a score is missing."""
    return (
        F.when(home_goals > away_goals, F.lit("HOME_TEAM"))
        .when(home_goals < away_goals, F.lit("AWAY_TEAM"))
        .when(home_goals == away_goals, F.lit("DRAW"))
    )
