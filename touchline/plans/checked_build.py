"""The warehouse built with its checks in between.

Each table is checked as soon as it is written, and nothing is built from one that failed. What
was built is published in one step at the end; a table that was left out stays published as it was.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans import checks, marts, staging
from touchline.plans.store import Warehouse

FOLDER = "checked"  # tables of checked builds lie apart from those that reports rebuild


@dataclass
class Step:
    """One table: how to build it from those before it, how to check it, and what it is built from.

    `stops` names the checks whose failure leaves out the tables built from this one.
    """

    name: str
    build: Callable[[SimpleNamespace], DataFrame]
    check: Callable[[SimpleNamespace], DataFrame] | None = None
    sources: tuple[str, ...] = ()
    stops: tuple[str, ...] = ()
    stored: bool = True


def _key_check(name: str, column: str) -> Callable[[SimpleNamespace], DataFrame]:
    return lambda tables: checks.key_report(getattr(tables, name), name, column)


def _check_fact(tables: SimpleNamespace) -> DataFrame:
    scores = checks.value_report(tables.fact_match).where("table_name = 'fact_match'")
    return _key_check("fact_match", "match_id")(tables).union(checks.relationship_report(tables)).union(scores)


def warehouse_steps(bronze: DataFrame, seed: DataFrame) -> list[Step]:
    """The staged matches and the eight marts, each after what it is built from or checked against."""
    seasons, referees = staging.stage_seasons(bronze), staging.stage_match_referees(bronze)
    return [
        Step("dim_league", lambda t: marts.dim_league(staging.stage_competitions(bronze), seed), _key_check("dim_league", "competition_id")),
        Step("dim_season", lambda t: marts.dim_season(seasons), _key_check("dim_season", "season_id")),
        Step("dim_team", lambda t: marts.dim_team(staging.stage_teams(bronze)), _key_check("dim_team", "team_id")),
        Step("dim_referee", lambda t: marts.dim_referee(referees)),
        Step("dim_date", lambda t: marts.dim_date(staging.date_spine(staging.date_bounds(seasons))), _key_check("dim_date", "calendar_date")),
        Step("bridge_match_referee", lambda t: marts.bridge_match_referee(referees)),
        Step(
            "stage_matches",
            lambda t: staging.stage_matches(bronze),
            lambda t: checks.value_report(t.stage_matches).where("table_name = 'stage_matches'"),
            stops=("accepted_values",),
            stored=False,  # a view over bronze
        ),
        Step("fact_match", lambda t: marts.fact_match(t.stage_matches), _check_fact, ("stage_matches",), ("unique", "not_null", "non_negative")),
        Step("fact_standings", lambda t: marts.fact_standings(t.fact_match), sources=("fact_match",)),
    ]


def run_steps(warehouse: Warehouse, steps: list[Step]) -> list[tuple[str, str, int | None]]:
    """Build and check each table in turn, leaving out those built from a failed or left-out one.

    Returns each table's name, outcome and number of failed checks, and publishes what was built.
    """
    tables, stopped, report = SimpleNamespace(), set(), []
    for step in steps:
        if stopped.intersection(step.sources):
            stopped.add(step.name)
            report.append((step.name, "skipped", None))
            continue
        rows = step.build(tables)
        if step.stored:
            warehouse.overwrite(f"{FOLDER}/{step.name}", rows)
            rows = warehouse.read(f"{FOLDER}/{step.name}")
        setattr(tables, step.name, rows)
        failed = [row.check_name for row in step.check(tables).where(F.col("failures") > 0).collect()] if step.check else []
        if set(failed) & set(step.stops):
            stopped.add(step.name)
        report.append((step.name, "built", len(failed)))
    built = [step.name for step, (_, outcome, _) in zip(steps, report, strict=True) if step.stored and outcome == "built"]
    marts.publish_marts(warehouse, {name: f"{FOLDER}/{name}" for name in built})
    return report


def build_checked_warehouse(warehouse: Warehouse, bronze: DataFrame, seed: DataFrame) -> DataFrame:
    """Build the eight marts with their checks in between; one row for each table, the staged matches included."""
    report = run_steps(warehouse, warehouse_steps(bronze, seed))
    return warehouse.spark.createDataFrame(report, "table_name string, outcome string, failed_checks bigint")
