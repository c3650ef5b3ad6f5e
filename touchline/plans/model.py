"""The warehouse model as lazy DataFrames over bronze and the seed.

Checks and reports read these definitions instead of re-reading written tables,
so Catalyst prunes each one down to the columns and payload fields it needs.
Jobs that publish tables write the same definitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from touchline.plans import marts, staging


@dataclass
class Model:
    bronze: DataFrame
    seed: DataFrame

    @cached_property
    def stage_matches(self) -> DataFrame:
        return staging.stage_matches(self.bronze)

    @cached_property
    def stage_competitions(self) -> DataFrame:
        return staging.stage_competitions(self.bronze)

    @cached_property
    def stage_seasons(self) -> DataFrame:
        return staging.stage_seasons(self.bronze)

    @cached_property
    def stage_teams(self) -> DataFrame:
        return staging.stage_teams(self.bronze)

    @cached_property
    def stage_match_referees(self) -> DataFrame:
        return staging.stage_match_referees(self.bronze)

    @cached_property
    def date_bounds(self) -> DataFrame:
        return staging.date_bounds(self.stage_seasons)

    @cached_property
    def date_spine(self) -> DataFrame:
        return staging.date_spine(self.date_bounds)

    @cached_property
    def dim_league(self) -> DataFrame:
        return marts.dim_league(self.stage_competitions, self.seed)

    @cached_property
    def dim_season(self) -> DataFrame:
        return marts.dim_season(self.stage_seasons)

    @cached_property
    def dim_team(self) -> DataFrame:
        return marts.dim_team(self.stage_teams)

    @cached_property
    def dim_referee(self) -> DataFrame:
        return marts.dim_referee(self.stage_match_referees)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.date_spine)

    @cached_property
    def bridge_match_referee(self) -> DataFrame:
        return marts.bridge_match_referee(self.stage_match_referees)

    @cached_property
    def fact_match(self) -> DataFrame:
        return marts.fact_match(self.stage_matches)

    @cached_property
    def team_sides(self) -> DataFrame:
        return marts.team_sides(self.fact_match)

    @cached_property
    def fact_standings(self) -> DataFrame:
        return marts.fact_standings(self.fact_match)
