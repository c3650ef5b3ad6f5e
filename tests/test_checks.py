"""Each kind of check is seen to fail on its own bad case (made-up matches)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.builders import GOLDEN_MATCHES, golden_records, utc, write_tables
from touchline.operators.quality import (
    check_accepted_values,
    check_non_negative,
    check_not_null,
    check_relationship,
    check_unique,
)
from touchline.plans import jobs


def tables_with(spark, scratch, change):
    """The golden tables without the postponed match, with `change(match)` applied to each match."""
    at = utc("2025-06-01T00:00:00Z")
    records = []
    for name, m in GOLDEN_MATCHES:
        if m["id"] == 4:
            continue
        m = json.loads(json.dumps(m))
        change(m)
        records.append((name, at, json.dumps(m, ensure_ascii=False)))
    return write_tables(spark, f"{scratch}/tables", records)


def failing(spark, tables):
    return {(r.check_name, r.table_name, r.column_name): r.failures for r in jobs.quality_report(spark, tables).collect() if not r.passed}


def test_renamed_team_fails_uniqueness(spark, scratch):
    def rename(m):
        if m["id"] == 5:
            m["homeTeam"]["name"] = "Team 1 Renamed"

    tables = tables_with(spark, scratch, rename)
    assert failing(spark, tables) == {("unique", "dim_team", "team_id"): 1}
    renamed = jobs.renamed_teams(spark, tables).collect()
    assert [(r.team_id, r.n_variants, r.team_names) for r in renamed] == [(1, 2, ["Team 1 FC", "Team 1 Renamed"])]


def test_unusable_competition_id_fails_not_null_only(spark, scratch):
    def spoil(m):
        if m["id"] == 6:
            m["competition"]["id"] = "x"

    assert failing(spark, tables_with(spark, scratch, spoil)) == {
        ("not_null", "dim_league", "competition_id"): 1
    }


def test_text_competition_id_reads_as_integer(spark, scratch):
    def as_text(m):
        m["competition"]["id"] = str(m["competition"]["id"])

    assert failing(spark, tables_with(spark, scratch, as_text)) == {}


def test_unknown_winner_fails_accepted_values_and_scores_nothing(spark, scratch):
    def spoil(m):
        if m["id"] == 1:
            m["score"]["winner"] = "HOME"

    tables = tables_with(spark, scratch, spoil)
    assert failing(spark, tables) == {("accepted_values", "stage_matches", "winner"): 1}
    sides = {(r.match_id, r.side): r.points for r in jobs.team_sides(spark, tables).collect()}
    assert sides[(1, "HOME")] == 0 and sides[(1, "AWAY")] == 0


def test_negative_score_is_flagged_despite_null_half_time(spark, scratch):
    def spoil(m):
        if m["id"] == 3:
            m["score"]["fullTime"]["home"] = -1

    tables = tables_with(spark, scratch, spoil)
    assert failing(spark, tables) == {("non_negative", "fact_match", "goals"): 1}
    rows = jobs.check_non_negative_scores(spark, tables).collect()
    assert [tuple(r) for r in rows] == [(3, -1, 2, None, None)]


def test_orphan_away_team(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables", golden_records())
    model = jobs.model(spark, tables)
    teams = model.dim_team.where(F.col("team_id") != 6)
    orphans = check_relationship(model.fact_match, "away_team_id", teams, "team_id").collect()
    assert [tuple(r) for r in orphans] == [("away_team_id", 6, 1)]


def test_operators_on_built_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "k bigint, v string")
    assert [tuple(r) for r in check_unique(df, "t", "k").collect()] == [("t", "k", "1", 2)]
    assert [tuple(r) for r in check_not_null(df, "t", "k").collect()] == [("t", "k", 1)]
    assert sorted(tuple(r) for r in check_accepted_values(df, "v", ["a"]).collect()) == [("v", "b", 1), ("v", "c", 1)]
    scores = spark.createDataFrame([(1, 0, None), (2, -1, None), (3, None, -2)], "id int, a int, b int")
    assert [r.id for r in check_non_negative(scores, "id", ["a", "b"]).collect()] == [2, 3]
