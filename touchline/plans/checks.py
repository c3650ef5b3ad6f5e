"""The seventeen warehouse checks over the marts, and their report.

Each function takes an object exposing the marts as attributes: the written
tables (`touchline.plans.marts.BuiltMarts`) or their lazy definitions
(`touchline.plans.model.Model`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import COUNTED_STATUSES
from touchline.operators.quality import (
    check_accepted_values,
    check_non_negative,
    check_not_null,
    check_relationship,
    check_unique,
)

# Accepted results and statuses of a staged match.
ACCEPTED_WINNERS = ("AWAY_TEAM", "DRAW", "HOME_TEAM")
ACCEPTED_STATUSES = COUNTED_STATUSES

SCORE_COLUMNS = ("home_goals", "away_goals", "ht_home_goals", "ht_away_goals")


def key_columns(model) -> list[tuple[str, str, DataFrame]]:
    """The five mart keys that must be unique and not null."""
    return [
        ("dim_league", "competition_id", model.dim_league),
        ("dim_team", "team_id", model.dim_team),
        ("dim_season", "season_id", model.dim_season),
        ("dim_date", "calendar_date", model.dim_date),
        ("fact_match", "match_id", model.fact_match),
    ]


def relationships(model) -> list[tuple[str, DataFrame, str]]:
    """Match-fact foreign keys and the dimension key each must exist in."""
    return [
        ("competition_id", model.dim_league, "competition_id"),
        ("season_id", model.dim_season, "season_id"),
        ("home_team_id", model.dim_team, "team_id"),
        ("away_team_id", model.dim_team, "team_id"),
    ]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_keys(model) -> DataFrame:
    return _union([check_unique(df, t, c) for t, c, df in key_columns(model)])


def not_null_keys(model) -> DataFrame:
    return _union([check_not_null(df, t, c) for t, c, df in key_columns(model)])


def orphan_keys(model) -> DataFrame:
    return _union(
        [check_relationship(model.fact_match, fk, parent, pk) for fk, parent, pk in relationships(model)]
    )


def accepted_values(model) -> DataFrame:
    """Result and status values outside their lists; the match fact carries the staged values."""
    return check_accepted_values(model.fact_match, "winner", ACCEPTED_WINNERS).unionByName(
        check_accepted_values(model.fact_match, "status", ACCEPTED_STATUSES)
    )


def negative_scores(model) -> DataFrame:
    return check_non_negative(model.fact_match, "match_id", SCORE_COLUMNS)


def _report_rows(aggregated: DataFrame, rows: list[tuple[str, str, str]]) -> DataFrame:
    """One report row for each column of a one-row aggregate: `rows` names its check, table and column, in that order."""
    named = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.col(found), F.lit(0)).cast("bigint").alias("failures"),
        )
        for found, (check, table, column) in zip(aggregated.columns, rows, strict=True)
    ]
    return aggregated.select(F.inline(F.array(*named)))


def key_report(rows: DataFrame, table: str, column: str) -> DataFrame:
    """Number of repeated key values, and of rows without a key, from one pass."""
    found = rows.groupBy(column).agg(F.count("*").alias("n")).agg(
        F.count_if(F.col(column).isNotNull() & (F.col("n") > 1)).alias("repeated"), F.sum(F.when(F.col(column).isNull(), F.col("n"))).alias("missing")
    )
    return _report_rows(found, [("unique", table, column), ("not_null", table, column)])


def value_report(matches: DataFrame) -> DataFrame:
    """Different results and statuses outside their lists, and matches with a negative score, from one pass."""
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in SCORE_COLUMNS])
    groups = matches.groupBy("winner", "status").agg(F.count_if(negative).alias("negative"))
    found = groups.agg(
        F.size(F.collect_set(F.when(~F.col("winner").isin(*ACCEPTED_WINNERS), F.col("winner")))).alias("winner"),
        F.size(F.collect_set(F.when(~F.col("status").isin(*ACCEPTED_STATUSES), F.col("status")))).alias("status"),
        F.sum("negative").alias("negative"),
    )
    accepted = [("accepted_values", "stage_matches", column) for column in ("winner", "status")]
    return _report_rows(found, [*accepted, ("non_negative", "fact_match", "goals")])


def relationship_report(model) -> DataFrame:
    """Match-fact rows whose foreign keys have no parent, from one pass over the fact and one over each dimension."""
    links = relationships(model)
    keys = [F.struct(F.lit(fk).alias("fk"), F.col(fk).alias("key")) for fk, _, _ in links]
    used = model.fact_match.select(F.inline(F.array(*keys))).where("key is not null").groupBy("fk", "key").agg(F.count("*").alias("n"))
    parents = {}
    for fk, parent, pk in links:
        parents.setdefault(pk, (parent, []))[1].append(F.lit(fk))
    known = _union([parent.select(F.explode(F.array(*fks)).alias("fk"), F.col(pk).alias("key")) for pk, (parent, fks) in parents.items()])
    orphans = used.join(known, ["fk", "key"], "left_anti")
    found = orphans.agg(*[F.sum(F.when(F.col("fk") == fk, F.col("n"))).alias(fk) for fk, _, _ in links])
    return _report_rows(found, [("relationship", "fact_match", fk) for fk, _, _ in links])


def quality_report(model) -> DataFrame:
    """Seventeen rows: check_name, table_name, column_name, failures, passed.

    Ten scans in all: each key is grouped once, and the match fact's other checks share two passes.
    """
    parts = [key_report(df, table, column) for table, column, df in key_columns(model)]
    parts += [relationship_report(model), value_report(model.fact_match)]
    return _union(parts).withColumn("passed", F.col("failures") == 0)
