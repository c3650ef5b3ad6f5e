"""Match corrections landing by landing, on match versions made up for the tests."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone

from tests.builders import match
from touchline.plans import corrections
from touchline.plans.ingest import load_landings
from touchline.plans.store import Warehouse
from touchline.sources.schemas import MATCH_RECORDS_SCHEMA

KICKOFF = datetime(2025, 3, 1, 15, tzinfo=timezone.utc)
LATER = [-1, 1, 5, 29, 30, 31, 60, 90]  # days after kickoff


def text(at: datetime) -> str:
    return at.strftime("%Y-%m-%dT%H:%M:%SZ")


def landing(pick: random.Random, number: int, ids: range) -> list[tuple]:
    rows = []
    for match_id in ids:
        status = pick.choice(["FINISHED", "FINISHED", "AWARDED", "TIMED", "POSTPONED"])
        updated = text(KICKOFF + timedelta(days=pick.choice(LATER)))
        value = match(match_id, 1, "PL", 11, text(KICKOFF), updated, number, status, 1, 2, "DRAW", (number, 0), None, [])
        if pick.random() < 0.1:
            del value["lastUpdated"]
        rows.append(("PL_2024.json", KICKOFF + timedelta(days=100 + number), json.dumps(value)))
    return rows


def expected(records: list[tuple]) -> tuple[dict[int, int], set[tuple]]:
    """Home goals of each match's final version, and the later corrections (id, update)."""
    versions: dict[int, list] = {}
    for _, fetched_at, payload in records:
        value = json.loads(payload)
        updated = value.get("lastUpdated") or ""
        in_time = bool(updated) and updated <= text(KICKOFF + timedelta(days=30))
        own = versions.setdefault(value["id"], [])
        own.append((updated, fetched_at, in_time or not own, value))
    final, late = {}, set()
    for match_id, own in versions.items():
        order = sorted(own, key=lambda v: v[:2], reverse=True)
        best = next(v for v in order if v[2])
        if best[3]["status"] not in ("FINISHED", "AWARDED"):
            best = order[0]
        final[match_id] = best[3]["score"]["fullTime"]["home"]
        late |= {(match_id, v[0]) for v in order if v[0] > best[0]}
    return final, late


def files(folder: str) -> set[str]:
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_corrections_in_steps_and_at_once_agree(spark, scratch):
    pick = random.Random(12)
    steps = [landing(pick, 1, range(1, 60)), landing(pick, 2, range(1, 70)), landing(pick, 3, range(1, 70)) + landing(pick, 4, range(30, 70))]
    warehouse, records = Warehouse(spark, f"{scratch}/steps"), []
    for step in steps:
        records += step
        landed = spark.createDataFrame(records, MATCH_RECORDS_SCHEMA)
        load_landings(warehouse, landed)
        found = {r.match_id: r.home_goals for r in corrections.apply_corrections(warehouse, landed).collect()}
        final, late = expected(records)
        assert found == final
        review = warehouse.read(corrections.REVIEW_TABLE).collect()
        assert {(r.match_id, text(r.last_updated.astimezone(timezone.utc))) for r in review} == late
    before = files(f"{scratch}/steps")
    corrections.apply_corrections(warehouse, landed).count()
    assert files(f"{scratch}/steps") == before
