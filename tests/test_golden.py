"""Six hand-checkable matches (made up for the test) through the whole warehouse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import GOLDEN_STANDINGS, golden_records, write_tables
from touchline.plans import jobs
from touchline.plans.marts import published_folders
from touchline.plans.store import Warehouse


@pytest.fixture()
def golden(spark, scratch):
    return write_tables(spark, f"{scratch}/tables", golden_records())


def test_standings(spark, golden):
    rows = jobs.fact_standings(spark, golden).collect()
    assert sorted(tuple(r) for r in rows) == sorted(GOLDEN_STANDINGS)


def test_dimensions_and_bridge(spark, golden):
    counts = {r.table_name: r.rows for r in jobs.build_warehouse(spark, golden).collect()}
    assert counts["fact_match"] == 6
    assert counts["dim_league"] == 2
    assert counts["dim_season"] == 2
    assert counts["dim_team"] == 6
    assert counts["dim_referee"] == 3
    assert counts["bridge_match_referee"] == 7
    assert counts["dim_date"] == 9
    leagues = {r.league_code: r.display_name for r in jobs.dim_league(spark, golden).collect()}
    assert leagues == {"PL": "Premier Test League", "XX": None}
    bridge = jobs.bridge_match_referee(spark, golden)
    assert bridge.where(F.col("referee_id").isNull()).count() == 2


def test_calendar_keeps_iso_week_beside_calendar_year(spark, golden):
    day = jobs.dim_date(spark, golden).where(F.col("calendar_date") == dt.date(2024, 12, 30)).first()
    assert (day.year, day.quarter_label, day.iso_week) == (2024, "Q4", 1)


def test_update_lag(spark, golden):
    row = jobs.update_lag_percentile(spark, golden).first()
    assert row.n_rows == 6
    assert row.p90_days == pytest.approx(215.0)


def test_sixteen_of_seventeen_checks_pass(spark, golden):
    report = jobs.quality_report(spark, golden).collect()
    assert len(report) == 17
    failed = [(r.check_name, r.column_name) for r in report if not r.passed]
    assert failed == [("accepted_values", "status")]


def test_postponed_match_is_the_only_failure(spark, scratch):
    records = [r for r in golden_records() if '"id": 4,' not in r[2]]
    tables = write_tables(spark, f"{scratch}/tables", records)
    assert all(r.passed for r in jobs.quality_report(spark, tables).collect())


def test_gate_blocks_publication_on_failure(spark, golden):
    steps = jobs.refresh_end_to_end(spark, golden).collect()
    published = [r for r in steps if r.stage == "publish"]
    assert len(published) == 8 and not any(r.ok for r in published)
    loaded = {r.name: r.value for r in steps if r.stage == "load"}
    assert loaded == {"landings": 2, "rows_inserted": 6, "landings_rejected": 0}


def test_blocked_refresh_keeps_the_published_marts(spark, scratch):
    """A failing check, and reports read afterwards, leave what was published before."""
    clean = [r for r in golden_records() if not r[2].startswith('{"id": 4,')]
    tables = write_tables(spark, f"{scratch}/tables", clean)
    jobs.refresh_end_to_end(spark, tables).collect()
    warehouse = Warehouse.for_source(spark, tables)
    before = published_folders(warehouse)
    assert len(before) == 8

    late = [(f"L{name}", at, text) for name, at, text in golden_records("2025-07-01T00:00:00Z") if text.startswith('{"id": 4,')]
    write_tables(spark, tables, clean + late)
    assert not any(r.ok for r in jobs.refresh_end_to_end(spark, tables).collect() if r.stage == "publish")
    assert jobs.home_away_split(spark, tables).count() > 0
    assert jobs.fact_match(spark, tables).count() == 6
    assert published_folders(warehouse) == before
    assert spark.read.parquet(before["fact_match"]).count() == 5
    with pytest.raises(RuntimeError, match="accepted_values stage_matches.status"):
        jobs.quality_report(spark, tables, fail=True)


def test_mart_stays_readable_through_rebuilds_and_stopped_writes(spark, golden):
    fact = jobs.fact_match(spark, golden)
    jobs.fact_standings(spark, golden)
    assert fact.count() == 6
    warehouse = Warehouse.for_source(spark, golden)
    # A stopped write leaves rows behind that no version names.
    fact.limit(1).write.parquet(warehouse.path("fact_match") + "/99990101-stopped")
    assert warehouse.read("fact_match").count() == 6


def test_refresh_without_gate_publishes(spark, golden):
    steps = jobs.refresh_end_to_end(spark, golden, gate=False).collect()
    published = {r.name: r.value for r in steps if r.stage == "publish" and r.ok}
    assert published["fact_match"] == 6 and published["fact_standings"] == 10
    assert len(published) == 8
    again = {r.name: r.value for r in jobs.refresh_end_to_end(spark, golden, gate=False).collect() if r.stage == "load"}
    assert again["rows_inserted"] == 0


def test_flattened_scan_and_profile(spark, golden):
    flat = jobs.scan_flattened(spark, golden)
    assert flat.count() == 6
    assert {"score.fullTime.home", "homeTeam.name", "referees", "file_league", "file_season"} <= set(flat.columns)
    assert sorted(r["score.fullTime.home"] for r in flat.select("`score.fullTime.home`").collect() if r[0] is not None) == [0, 0, 1, 1, 2]
    report = jobs.profile_match_files(spark, golden).collect()
    sections = {r.section for r in report}
    assert sections == {"matches_by_partition", "status", "null_pct", "update_lag_p90_days", "referee_count_pct", "rows_written"}
    assert [r.value for r in report if r.section == "rows_written"] == [6.0]
    assert [r.value for r in report if r.section == "update_lag_p90_days"] == [215.0]
