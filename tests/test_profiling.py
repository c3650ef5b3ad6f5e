"""Profiling queries without reference SQL, against brute-force Python on the odd tables."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest

from touchline.plans import jobs

FOLDERS = ["odd", "sf0.001"]


def current_payloads(data_dir: str, folder: str) -> pd.DataFrame:
    records = pd.read_parquet(f"{data_dir}/{folder}/match_records.parquet")
    latest = records.groupby("file_name")["fetched_at"].transform("max")
    return records[records["fetched_at"] == latest]


def leaves(value, prefix=()):
    if isinstance(value, dict):
        for k, v in value.items():
            yield from leaves(v, prefix + (k,))
    elif prefix:
        yield prefix


def object_paths(value, prefix=()):
    """Paths to every object in a value (an object's leaves hang below these)."""
    if isinstance(value, dict):
        yield prefix
        for k, v in value.items():
            yield from object_paths(v, prefix + (k,))


def lookup(value, path):
    for key in path:
        if not isinstance(value, dict) or key not in value:
            return None
        value = value[key]
    return value


@pytest.mark.parametrize("folder", FOLDERS)
def test_null_profile_matches_brute_force(spark, data_dir, folder):
    cur = current_payloads(data_dir, folder)
    docs = [json.loads(p) for p in cur["payload"]]
    containers = {p for d in docs for p in object_paths(d)}
    paths = {p for d in docs for p in leaves(d)}
    # A key that holds an object in some payloads is a parent, not a leaf.
    paths = {p for p in paths if p not in containers}
    expected = {".".join(p): 100.0 * sum(lookup(d, p) is None for d in docs) / len(docs) for p in paths}
    expected["file_league"] = 0.0
    expected["file_season"] = 0.0
    got = {r.column_name: r.null_pct for r in jobs.null_profile(spark, f"{data_dir}/{folder}").collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert math.isclose(got[key], value, abs_tol=1e-9), key


@pytest.mark.parametrize("folder", FOLDERS)
def test_corrected_matches_match_brute_force(spark, data_dir, folder):
    records = pd.read_parquet(f"{data_dir}/{folder}/match_records.parquet")
    versions: dict[int, list] = {}
    for row in records.itertuples():
        doc = json.loads(row.payload)
        match_id = doc.get("id")
        if not isinstance(match_id, int) or isinstance(match_id, bool):
            continue
        versions.setdefault(match_id, []).append((row.fetched_at, row.file_name, row.payload, doc))
    expected = {}
    for match_id, rows in versions.items():
        distinct = []
        for *_, doc in rows:
            if doc not in distinct:
                distinct.append(doc)
        if len(distinct) < 2:
            continue
        first = min(rows, key=lambda r: (r[0], r[1], r[2]))
        last_landing = max((r[0], r[1]) for r in rows)
        last = min((r for r in rows if (r[0], r[1]) == last_landing), key=lambda r: r[2])
        expected[match_id] = (len(distinct), first[3].get("status"), last[3].get("status"))
    got = {r.match_id: (r.n_versions, r.first_status, r.last_status) for r in jobs.corrected_matches(spark, f"{data_dir}/{folder}").collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_lag_percentiles_are_close_ranks(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    exact = {(r.file_league, r.file_season): r for r in jobs.update_lag_by_league(spark, tables).collect()}
    cur = current_payloads(data_dir, folder)
    lags: dict[tuple, list[int]] = {}
    for row in cur.itertuples():
        doc = json.loads(row.payload)
        a, b = doc.get("utcDate"), doc.get("lastUpdated")
        if a is None or b is None:
            continue
        seconds = (pd.Timestamp(b) - pd.Timestamp(a)).total_seconds()
        stem = row.file_name[: -len(".json")]
        lags.setdefault(tuple(stem.split("_")), []).append(math.floor(seconds / 86400))
    for r in jobs.approx_update_lag_by_league(spark, tables).collect():
        key = (r.file_league, r.file_season)
        assert r.n_rows == exact[key].n_rows
        values = sorted(lags.get(key, []))
        for p, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            if not values:
                assert got is None
                continue
            assert got in values
            rank = values.index(got) + 1
            last = len(values) - values[::-1].index(got)
            target = math.ceil(p * len(values))
            assert rank - 0.01 * len(values) <= target <= last + 0.01 * len(values)
