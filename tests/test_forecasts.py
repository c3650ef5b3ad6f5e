"""Forecasts against a plain loop and summed Poisson tables, on landings made up for the tests."""

from __future__ import annotations

import json
import math
import random

import pytest

from tests.builders import match, write_tables
from tests.test_ingest import BASE
from touchline.plans import jobs
from touchline.plans.forecasts import result_chances


def summed(home: float, away: float) -> list[float]:
    def chance(k, mean):
        return mean**k * math.exp(-mean) / math.factorial(k)

    table = [(i, j, chance(i, home) * chance(j, away)) for i in range(60) for j in range(60)]
    return [sum(p for i, j, p in table if (i > j) - (i < j) == sign) for sign in (1, 0, -1)]


@pytest.mark.parametrize("means", [(0.0, 0.0), (0.0, 1.5), (1.4, 1.1), (7.5, 0.2)])
def test_chances_equal_summed_tables(means):
    assert result_chances(*means) == pytest.approx(summed(*means), abs=1e-9)


def test_chances_of_very_high_scores():
    assert sum(result_chances(2e9, 3.0)) == pytest.approx(1)
    assert result_chances(2e9, 3.0)[0] == pytest.approx(1)


def test_forecasts_equal_a_plain_loop(spark, scratch):
    pick, matches = random.Random(2), []
    for match_id in range(120):
        status, season = pick.choice(["FINISHED", "AWARDED", "TIMED", "POSTPONED", "CANCELLED"]), pick.choice([11, None, 13])
        status = "TIMED" if season == 13 else status
        goals = pick.choice([(2, 1), (0, 0), (1, 3), (-1, 2), None])
        home, away = pick.choice([(1, 2), (2, 3), (3, 1), (4, 4), (None, 2), (1, 5)])
        matches.append(match(match_id, 1, "PL", season, "2025-01-01T15:00:00Z", "2025-01-02T00:00:00Z", 1, status, home, away, None, goals, None, []))
    tables = write_tables(spark, f"{scratch}/t", [("PL_2024.json", BASE, json.dumps(m)) for m in matches])
    found = {r.match_id: r for r in jobs.fixture_forecasts(spark, tables).collect()}

    def side(m, name):
        return m[f"{name}Team"]["id"], m["score"]["fullTime"][name]

    known = [m for m in matches if None not in (side(m, "home")[0], side(m, "away")[0]) and side(m, "home")[0] != side(m, "away")[0]]
    still_open = [m for m in known if m["status"] in ("TIMED", "POSTPONED")]
    assert found.keys() == {m["id"] for m in still_open}
    for m in still_open:
        base = [b for b in known if b["season"]["id"] == m["season"]["id"] and b["status"] in ("FINISHED", "AWARDED")]
        base = [b for b in base if all(side(b, s)[1] is not None and side(b, s)[1] >= 0 for s in ("home", "away"))]
        row = found[m["id"]]
        if not base:
            assert row.home_mean is row.draw is None
            continue
        h, a = (sum(side(b, s)[1] for b in base) / len(base) for s in ("home", "away"))
        g = (h + a) / 2

        def strength(team, own):
            goals = [side(b, s if own else o)[1] for b in base for s, o in (("home", "away"), ("away", "home")) if side(b, s)[0] == team]
            return (sum(goals) + g) / ((len(goals) + 1) * g)

        home, away = side(m, "home")[0], side(m, "away")[0]
        means = h * strength(home, True) * strength(away, False), a * strength(away, True) * strength(home, False)
        assert (row.home_mean, row.away_mean) == pytest.approx(means)
        assert (row.home_win, row.draw, row.away_win) == pytest.approx(summed(*means), abs=1e-9)
