"""The bronze load against a brute-force loader that walks landings one at a time.

All landings here are made up for the tests: small random scenarios with
repeated, null and non-integer ids, and landings that share fetch times.
"""

from __future__ import annotations

import json
import random
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import write_tables
from touchline.plans import ingest, jobs
from touchline.plans.ingest import load_landings, plan_load
from touchline.plans.store import Warehouse
from touchline.sources import read_match_records

BASE = datetime(2025, 6, 1, tzinfo=timezone.utc)


def read_id(payload: str):
    value = json.loads(payload).get("id")
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value):
        return int(value)
    return None


def brute_force(records):
    """Walk landings in order; return stored {id: (file_name, payload)}, log and offenders."""
    landings: dict[tuple, list[str]] = {}
    for file_name, fetched_at, payload in records:
        landings.setdefault((fetched_at, file_name), []).append(payload)
    stored: dict[int, tuple[str, str]] = {}
    log, offenders = {}, set()
    for (fetched_at, file_name), payloads in sorted(landings.items()):
        new = [(read_id(p), p) for p in payloads if read_id(p) is None or read_id(p) not in stored]
        ids = [i for i, _ in new]
        counts = {i: ids.count(i) for i in set(ids)}
        bad = {(i, n) for i, n in counts.items() if i is None or n > 1}
        offenders |= {(file_name, fetched_at, i, n) for i, n in bad}
        if bad:
            log[(file_name, fetched_at)] = (0, True)
            continue
        for i, p in new:
            stored[i] = (file_name, p)
        log[(file_name, fetched_at)] = (len(new), False)
    return stored, log, offenders


def random_records(seed: int, scenarios: int = 12):
    rng = random.Random(seed)
    records = []
    for s in range(scenarios):
        pool = [s * 1000 + k for k in range(5)]
        minutes = rng.sample(range(30), rng.randint(2, 7))
        for n, minute in enumerate(minutes):
            file_name = f"S{s}L{n % 2}_{2023 + n % 3}.json"
            fetched_at = BASE + timedelta(minutes=minute)
            for _ in range(rng.randint(1, 4)):
                roll = rng.random()
                if roll < 0.04:
                    match_id = None
                elif roll < 0.07:
                    match_id = "x"
                elif roll < 0.10:
                    match_id = str(rng.choice(pool))
                else:
                    match_id = rng.choice(pool)
                payload = {"id": match_id, "utcDate": "2025-01-01T15:00:00Z", "status": "FINISHED",
                           "matchday": 1, "homeTeam": {"id": 1}, "awayTeam": {"id": 2}, "v": rng.randint(0, 3)}
                records.append((file_name, fetched_at, json.dumps(payload)))
    # Same landing twice in one file: keeps exact repeats in the data.
    records.append(records[0])
    return records


def test_load_matches_brute_force(spark, scratch):
    for seed in (1, 2, 3):
        records = random_records(seed)
        tables = write_tables(spark, f"{scratch}/t{seed}", records)
        warehouse = Warehouse(spark, f"{scratch}/w{seed}")
        load_landings(warehouse, read_match_records(spark, tables))
        stored, log, _ = brute_force(records)
        bronze = {r.match_id: (f"{r.file_league}_{r.file_season}.json", r.payload) for r in warehouse.bronze().collect()}
        assert bronze == stored
        got_log = {
            (r.file_name, r.fetched_at.replace(tzinfo=timezone.utc) if r.fetched_at.tzinfo is None else r.fetched_at): (r.n_inserted, r.rejected)
            for r in warehouse.load_log().collect()
        }
        assert got_log == log


def test_offending_ids_match_brute_force(spark, scratch):
    records = random_records(7)
    tables = write_tables(spark, f"{scratch}/t", records)
    got = {
        (r.file_name, r.fetched_at.replace(tzinfo=timezone.utc), r.match_id, r.n)
        for r in jobs.check_load_keys(spark, tables).collect()
    }
    _, _, expected = brute_force(records)
    assert got == expected


def test_rerun_and_later_landings_add_nothing_twice(spark, scratch):
    records = random_records(11)
    tables = write_tables(spark, f"{scratch}/t", records)
    warehouse = Warehouse(spark, f"{scratch}/w")
    first = load_landings(warehouse, read_match_records(spark, tables)).count()
    assert first > 0
    before = warehouse.bronze().count()
    assert load_landings(warehouse, read_match_records(spark, tables)).count() == 0
    assert warehouse.bronze().count() == before


def test_loading_in_two_steps_equals_one(spark, scratch):
    records = random_records(5)
    tables = write_tables(spark, f"{scratch}/t", records)
    cut = BASE + timedelta(minutes=15)
    warehouse = Warehouse(spark, f"{scratch}/w")
    all_records = read_match_records(spark, tables)
    load_landings(warehouse, all_records.where(F.col("fetched_at") < F.lit(cut)))
    load_landings(warehouse, all_records.where(F.col("fetched_at") >= F.lit(cut)))
    stored, _, _ = brute_force(records)
    assert {r.match_id: r.payload for r in warehouse.bronze().collect()} == {k: v[1] for k, v in stored.items()}


def test_uncommitted_batch_is_invisible(spark, scratch):
    """A load that stops after writing rows but before its log entry leaves no visible rows."""
    records = random_records(9)
    tables = write_tables(spark, f"{scratch}/t", records)
    warehouse = Warehouse(spark, f"{scratch}/w")
    now = datetime.now(timezone.utc)
    plan = plan_load(read_match_records(spark, tables), spark.createDataFrame([], "match_id bigint"), now, "stopped")
    warehouse.append("bronze", plan.inserts, partition_by=["load_batch"])
    assert warehouse.bronze().count() == 0
    load_landings(warehouse, read_match_records(spark, tables))
    stored, _, _ = brute_force(records)
    assert warehouse.bronze().count() == len(stored)


def test_first_accepted_version_wins(spark, scratch):
    first = json.dumps({"id": 1, "status": "TIMED", "utcDate": "2025-01-01T15:00:00Z"})
    second = json.dumps({"id": 1, "status": "FINISHED", "utcDate": "2025-01-01T15:00:00Z"})
    records = [("PL_2025.json", BASE, first), ("PL_2025.json", BASE + timedelta(days=30), second)]
    tables = write_tables(spark, f"{scratch}/t", records)
    bronze = jobs.ingest_match_files(spark, tables).collect()
    assert [(r.match_id, r.status) for r in bronze] == [(1, "TIMED")]


def test_rescheduled_matches(spark, scratch):
    def payload(match_id, kickoff):
        return json.dumps({"id": match_id, "utcDate": kickoff, "status": "SCHEDULED"})

    records = [
        ("PL_2025.json", BASE, payload(1, "2025-09-01T15:00:00Z")),
        ("PL_2025.json", BASE, payload(2, "2025-09-02T15:00:00Z")),
        ("PL_2025.json", BASE + timedelta(days=10), payload(1, "2025-10-05T18:00:00Z")),
        ("PL_2025.json", BASE + timedelta(days=10), payload(2, "2025-09-02T15:00:00Z")),
        ("PL_2025.json", BASE + timedelta(days=20), payload(1, "2025-09-01T15:00:00Z")),
        ("PL_2025.json", BASE + timedelta(days=20), payload("x", "2025-09-03T15:00:00Z")),
    ]
    tables = write_tables(spark, f"{scratch}/t", records)
    rows = jobs.rescheduled_matches(spark, tables).collect()
    assert [(r.match_id, r.n_kickoffs) for r in rows] == [(1, 2)]
    assert rows[0].first_kickoff == rows[0].last_kickoff


def test_reload_reads_no_payload(spark, scratch):
    tables = write_tables(spark, f"{scratch}/t", random_records(3))
    warehouse = Warehouse(spark, f"{scratch}/w")
    records = read_match_records(spark, tables)
    load_landings(warehouse, records)
    unreadable = records.withColumn("payload", F.raise_error(F.lit("payload read")).cast("string"))
    assert load_landings(warehouse, unreadable).count() == 0


def test_landings_repeating_one_element_settle_in_one_round(spark, scratch, monkeypatch):
    from touchline.plans import ingest

    element = json.dumps({"id": 1, "status": "TIMED"})
    records = [("PL_2025.json", BASE + timedelta(days=n), element) for n in range(12) for _ in range(2)]
    records.append(("PL_2025.json", BASE + timedelta(days=20), element))
    rounds = []
    settle = ingest._settle
    monkeypatch.setattr(ingest, "_settle", lambda *args: rounds.append(1) or settle(*args))
    warehouse = Warehouse(spark, f"{scratch}/w")
    log = load_landings(warehouse, read_match_records(spark, write_tables(spark, f"{scratch}/t", records))).collect()
    assert len(rounds) == 1
    assert sorted((r.rejected, r.n_inserted) for r in log) == [(False, 1)] + [(True, 0)] * 12


def test_landing_in_two_parts_fails_instead_of_losing_rows(spark, scratch):
    records = [("PL_2025.json", BASE, json.dumps({"id": n, "status": "TIMED"})) for n in range(6)]
    read = read_match_records(spark, write_tables(spark, f"{scratch}/t", records))
    half = F.get_json_object("payload", "$.id").cast("int") < 3
    warehouse = Warehouse(spark, f"{scratch}/w")
    load_landings(warehouse, read.where(half))
    with pytest.raises(RuntimeError, match="loaded with other records"):
        load_landings(warehouse, read)
    with pytest.raises(RuntimeError, match="loaded with other records"):
        load_landings(warehouse, read.where(~half), compare_texts=True)
    assert load_landings(warehouse, read.where(half), compare_texts=True).count() == 0


def test_load_without_success_markers(spark, scratch):
    """Clusters may turn the marker files of finished writes off."""
    tables = write_tables(spark, f"{scratch}/t", random_records(4))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        warehouse = Warehouse(spark, f"{scratch}/w")
        inserted = load_landings(warehouse, read_match_records(spark, tables)).agg(F.sum("n_inserted")).first()[0]
        assert warehouse.bronze().count() == inserted > 0
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_large_loads_shuffle_only_landings_with_stored_ids(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "BROADCAST_ROW_LIMIT", 0)
    plans, rows = [], ingest.bronze_rows
    monkeypatch.setattr(ingest, "bronze_rows", lambda records, *args: plans.append(records) or rows(records, *args))
    records = random_records(31)
    warehouse = Warehouse(spark, f"{scratch}/w")
    load_landings(warehouse, read_match_records(spark, write_tables(spark, f"{scratch}/t", records)))
    stored, _, _ = brute_force(records)
    assert {r.match_id: r.payload for r in warehouse.bronze().collect()} == {k: v[1] for k, v in stored.items()}
    whole, picked = plans[0]._jdf.queryExecution().optimizedPlan().children().apply(0), plans[0]._jdf.queryExecution().optimizedPlan().children().apply(1)
    assert "Join Inner" not in whole.toString() and "Join Inner" in picked.toString()
