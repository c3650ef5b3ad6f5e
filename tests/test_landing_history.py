"""Stored landing profiles, missing results and the field catalogue; landings here are made up for the tests."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta

from pyspark.sql import functions as F

from tests.builders import write_tables
from tests.test_ingest import BASE
from touchline.plans import history
from touchline.plans.reference import normalized_rows
from touchline.plans.source_fields import payload_fields, source_field_catalogue
from touchline.plans.store import Warehouse
from touchline.sources import read_match_records


def landings():
    pick, records = random.Random(3), []
    for landing in range(8):
        for _ in range(pick.choice([1, 900])):
            kickoff = BASE + timedelta(days=pick.randint(-6, 3))
            updated = kickoff + timedelta(hours=int(pick.expovariate(0.002)))
            payload = {"id": pick.choice([None, *range(400)]), "utcDate": f"{kickoff:%Y-%m-%dT%H:%M:%SZ}",
                       "lastUpdated": pick.choice([None, f"{updated:%Y-%m-%dT%H:%M:%SZ}"]),
                       "status": pick.choice(["TIMED", "TIMED", "POSTPONED", "FINISHED", None])}
            records.append((f"{pick.choice('AB')}_{2024 + landing % 2}.json", BASE + timedelta(days=landing // 3), json.dumps(payload)))
    return records


def lag_days(payload: str):
    fields = json.loads(payload)
    if fields["lastUpdated"] is None:
        return None
    from datetime import datetime

    return (datetime.fromisoformat(fields["lastUpdated"]) - datetime.fromisoformat(fields["utcDate"])).days


def test_history_report_from_stored_profiles(spark, scratch):
    records = landings()
    df = read_match_records(spark, write_tables(spark, f"{scratch}/t", records))
    warehouse = Warehouse(spark, f"{scratch}/w")
    history.profile_landings(warehouse, df.where(F.col("fetched_at") == F.lit(BASE)))
    history.profile_landings(warehouse, df)
    rows = history.history_report(history.profile_landings(warehouse, df)).collect()
    assert len({(r.file_league, r.file_season) for r in rows}) == len(rows) == 7
    for row in rows:
        level = [r for r in records if row.file_league in (None, r[0][0]) and row.file_season in (None, r[0][2:6])]
        lags = sorted(lag for lag in (lag_days(r[2]) for r in level) if lag is not None)
        ids = {json.loads(r[2])["id"] for r in level} - {None}
        assert (row.landings, row.n_rows, row.n_lags) == (len({r[:2] for r in level}), len(level), len(lags))
        assert abs(row.matches - len(ids)) <= 0.05 * len(ids)
        for p, found in ((0.5, row.p50_days), (0.9, row.p90_days)):
            if not lags:
                assert found is None
                continue
            place, slack = math.ceil(p * len(lags)) - 1, max(1, 0.01 * len(lags))
            assert found in lags[max(0, math.ceil(place - slack)) : math.floor(place + slack) + 1]


def test_fields_of_odd_payloads():
    payload = '{"a": {"b": [1, 2.0, {"c": null}, []]}, "A": 1e3, "a": true, "d": {}, "e.f": "x"}'
    assert payload_fields(payload) == {
        ("a", "object"), ("a.b", "array"), ("a.b[]", "integer"), ("a.b[]", "number"), ("a.b[]", "object"), ("a.b[]", "array"),
        ("a.b[].c", "null"), ("A", "number"), ("a", "boolean"), ("d", "object"), ("e.f", "string"),
    }
    assert all(payload_fields(text) == set() for text in (None, "", "[1]", "7", '{"a": NaN}', "{", "{}"))


def test_catalogue_counts_rows_once_per_field(spark):
    day = timedelta(days=1)
    rows = [("A_2024.json", BASE + day, '{"a": [1, 2]}'), ("A_2024.json", BASE, '{"a": [3]}'), ("A_2024.json", BASE, "no JSON")]
    found = source_field_catalogue(spark.createDataFrame(rows, "file_name string, fetched_at timestamp, payload string"))
    expected = [("a", "array", 2, BASE, BASE + day), ("a[]", "integer", 2, BASE, BASE + day)]
    assert normalized_rows(found.collect()) == normalized_rows(expected)
    assert source_field_catalogue(spark.createDataFrame([], "file_name string, fetched_at timestamp, payload string")).count() == 0
