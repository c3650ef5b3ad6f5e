"""Builds that stop behind a failed check, on matches made up for the tests."""

from __future__ import annotations

import json

from tests.builders import GOLDEN_MATCHES, utc
from touchline.plans.checked_build import build_checked_warehouse
from touchline.plans.ingest import load_landings
from touchline.plans.marts import build_marts, ensure_marts, published_folders
from touchline.plans.store import Warehouse
from touchline.sources.schemas import LEAGUE_NAMES_SCHEMA, MATCH_RECORDS_SCHEMA


def build(spark, warehouse, ids: set[int], fetched_at: str, change=None) -> dict[str, tuple]:
    """Land the golden matches with these ids, changed first, and build; the outcome by table."""
    rows = []
    for name, match in GOLDEN_MATCHES:
        if match["id"] in ids:
            match = json.loads(json.dumps(match))
            if change:
                change(match)
            rows.append((name, utc(fetched_at), json.dumps(match)))
    load_landings(warehouse, spark.createDataFrame(rows, MATCH_RECORDS_SCHEMA))
    seed = spark.createDataFrame([("PL", "Premier Test League")], LEAGUE_NAMES_SCHEMA)
    found = build_checked_warehouse(warehouse, warehouse.bronze(with_fields=True), seed).collect()
    return {r.table_name: (r.outcome, r.failed_checks) for r in found}


def published(spark, warehouse) -> dict[str, list]:
    return {name: sorted(map(str, spark.read.parquet(folder).collect())) for name, folder in published_folders(warehouse).items()}


def test_failed_checks_leave_out_what_is_built_from_the_table(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/w")
    found = build(spark, warehouse, {1, 2}, "2025-06-01T00:00:00Z")
    assert set(found.values()) == {("built", 0)} and len(found) == 9
    first = published(spark, warehouse)
    assert len(first["fact_standings"]) == 4

    # A negative score fails a check of the match fact: only the standings stay as they were.
    def lose_a_goal(match):
        match["score"]["fullTime"]["home"] = -1

    found = build(spark, warehouse, {3}, "2025-06-02T00:00:00Z", lose_a_goal)
    assert {name for name, (outcome, _) in found.items() if outcome == "skipped"} == {"fact_standings"}
    assert found["fact_match"] == ("built", 1) and found["fact_standings"] == ("skipped", None)
    second = published(spark, warehouse)
    assert len(second["fact_match"]) == 3 and second["fact_standings"] == first["fact_standings"]

    # A postponed match has a status outside the list: the match fact is left out too, the dimensions grow.
    found = build(spark, warehouse, {4, 6}, "2025-06-03T00:00:00Z")
    assert {name for name, (outcome, _) in found.items() if outcome == "skipped"} == {"fact_match", "fact_standings"}
    assert found["stage_matches"] == ("built", 1)
    third = published(spark, warehouse)
    assert third["fact_match"] == second["fact_match"] and len(third["dim_league"]) == 2


def test_tables_never_built_stay_absent(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/w")
    build(spark, warehouse, {4}, "2025-06-01T00:00:00Z")
    assert {"fact_match", "fact_standings"} & published(spark, warehouse).keys() == set()


def test_small_marts_are_read_from_written_ones(spark, scratch, monkeypatch):
    """Bronze is scanned once for a mart at most, and not at all for those that a written mart gives."""
    read, overwrite = {}, Warehouse.overwrite

    def noted(warehouse, table, df, partition_by=None):
        read[table] = {table for table in ("bronze", "dim_season", "bridge_match_referee") for file in df.inputFiles() if f"/{table}/" in file}
        overwrite(warehouse, table, df, partition_by)

    monkeypatch.setattr(Warehouse, "overwrite", noted)
    warehouse = Warehouse(spark, f"{scratch}/w")
    load_landings(warehouse, spark.createDataFrame([(n, utc("2025-06-01T00:00:00Z"), json.dumps(m)) for n, m in GOLDEN_MATCHES], MATCH_RECORDS_SCHEMA))
    build_marts(warehouse, warehouse.bronze(with_fields=True), spark.createDataFrame([("PL", "Premier Test League")], LEAGUE_NAMES_SCHEMA))
    assert read["dim_team"] == {"bronze"}
    assert (read["dim_date"], read["dim_referee"]) == ({"dim_season"}, {"bridge_match_referee"})


def test_noting_what_was_built_starts_no_python_worker(spark, scratch, monkeypatch):
    states, overwrite = [], Warehouse.overwrite

    def noted(warehouse, table, df, partition_by=None):
        if table == "marts_state":
            states.append(df._jdf.queryExecution().optimizedPlan().toString())
        overwrite(warehouse, table, df, partition_by)

    monkeypatch.setattr(Warehouse, "overwrite", noted)
    warehouse = Warehouse(spark, f"{scratch}/w")
    seed = spark.createDataFrame([("PL", "Premier Test League")], LEAGUE_NAMES_SCHEMA)
    load_landings(warehouse, spark.createDataFrame([(n, utc("2025-06-01T00:00:00Z"), json.dumps(m)) for n, m in GOLDEN_MATCHES], MATCH_RECORDS_SCHEMA))
    ensure_marts(warehouse, seed)
    ensure_marts(warehouse, seed)
    assert len(states) == 1 and "LogicalRDD" not in states[0]
