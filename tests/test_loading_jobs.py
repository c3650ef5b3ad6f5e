"""Values of the incremental loading jobs, on landings made up for the tests."""

from __future__ import annotations

import json

import pytest

from tests.builders import match, utc, write_tables
from touchline.plans import jobs

EARLY, LATE, LATEST = "2025-06-01T00:00:00Z", "2026-02-01T00:00:00Z", "2026-03-01T00:00:00Z"


def record(file_name: str, fetched_at: str, match_id) -> tuple:
    value = match(match_id, 1, "PL", 11, "2025-01-04T15:00:00Z", "2025-01-05T15:00:00Z", 1, "FINISHED", 1, 2, "DRAW", (0, 0), None, [])
    return file_name, utc(fetched_at), json.dumps(value)


@pytest.fixture()
def tables(spark, scratch) -> str:
    records = [record("PL_2024.json", EARLY, i) for i in (1, 2)]
    records += [record("PL_2024.json", LATE, i) for i in (1, 2, 3)]  # one new match
    records += [record("SA_2024.json", LATE, i) for i in (4, 4, 5)]  # a new id twice: rejected
    records += [record("SA_2024.json", LATEST, i) for i in (4, 5, 3)]  # two new ones
    records += [record("XX_2024.json", LATEST, i) for i in (7, "x")]  # no integer: rejected
    return write_tables(spark, f"{scratch}/tables", records)


def test_new_rows_are_those_no_earlier_landing_stored(spark, tables):
    found = sorted(((r.file_name, r.match_id) for r in jobs.new_rows(spark, tables).collect()), key=str)
    expected = [("PL_2024.json", 3), ("SA_2024.json", 3), *[("SA_2024.json", i) for i in (4, 4, 4, 5, 5)], ("XX_2024.json", 7), ("XX_2024.json", None)]
    assert found == sorted(expected, key=str)


def test_later_landings_append_their_new_matches_once(spark, tables):
    expected = {("PL_2024.json", 1, False), ("SA_2024.json", 0, True), ("SA_2024.json", 2, False), ("XX_2024.json", 0, True)}
    for _ in range(2):
        found = jobs.append_new_rows(spark, tables).collect()
        assert len(found) == 4 and {(r.file_name, r.n_inserted, r.rejected) for r in found} == expected


def test_the_copy_holds_bronze_once(spark, tables):
    bronze = sorted(map(str, jobs.ingest_match_files(spark, tables).collect()))
    for _ in range(2):
        copy = jobs.overwrite_table(spark, tables)
        assert sorted(map(str, copy.collect())) == bronze and len(bronze) == 5
    assert dict(copy.dtypes)["match_id"] == "bigint" and dict(copy.dtypes)["utc_date"] == "string"
