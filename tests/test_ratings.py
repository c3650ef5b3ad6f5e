"""Team ratings against a plain loop over the matches, on results made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from touchline.plans import jobs, ratings

SCHEMA = "match_id long, kickoff timestamp_ntz, home_team_id long, away_team_id long, status string, winner string"


def loop(matches) -> dict[int, tuple[int, float]]:
    found = {}
    for match in sorted(matches, key=lambda m: (m[1] is not None, m[1] or 0, m[0])):
        _, _, home, away, status, winner = match
        if status not in ("FINISHED", "AWARDED") or winner not in ("HOME_TEAM", "DRAW", "AWAY_TEAM") or home is None or away is None or home == away:
            continue
        (n, h), (k, a) = found.get(home, (0, 1500.0)), found.get(away, (0, 1500.0))
        change = 20 * ({"HOME_TEAM": 1, "DRAW": 0.5, "AWAY_TEAM": 0}[winner] - 1 / (1 + 10 ** ((a - h) / 400)))
        found[home], found[away] = (n + 1, h + change), (k + 1, a - change)
    return found


def test_ratings_equal_a_plain_loop(spark):
    pick, start = random.Random(4), datetime(2024, 8, 1)
    matches = []
    for match_id in range(600):
        league = pick.randrange(5) * 100
        teams = [league + pick.randrange(8) for _ in range(2)]
        kickoff = pick.choice([None, *[start + timedelta(days=pick.randrange(90)) for _ in range(20)]])
        status = pick.choice(["FINISHED", "FINISHED", "AWARDED", "TIMED"])
        matches.append((match_id, kickoff, *teams, status, pick.choice(["HOME_TEAM", "DRAW", "AWAY_TEAM", None, "HOME"])))
    matches += [(700, start, None, 1, "FINISHED", "DRAW"), (701, start, 900, 901, "FINISHED", None)]
    found = {r.team_id: (r.matches, r.rating) for r in ratings.team_ratings(spark.createDataFrame(matches, SCHEMA)).collect()}
    expected = loop(matches)
    assert found.keys() == expected.keys()
    assert all(found[t][0] == n and found[t][1] == pytest.approx(r) for t, (n, r) in expected.items())
    assert sum(r for _, r in found.values()) / len(found) == pytest.approx(1500)
    assert ratings.team_ratings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chains_of_teams_make_one_group(spark):
    chain = [(i, i + 1) for i in range(100, 140)] + [(9, 140), (50, 51), (52, 51)]
    found = dict(map(tuple, ratings.team_groups(spark.createDataFrame(chain, "home long, away long")).collect()))
    assert found == {9: 9, **{i: 9 for i in range(100, 141)}, 50: 50, 51: 50, 52: 50}


def test_landed_matches_are_rated(spark, data_dir):
    tables = f"{data_dir}/odd"
    found = {r.team_id: (r.matches, round(r.rating, 6)) for r in jobs.team_ratings(spark, tables).collect()}
    names = ["match_id", "kickoff", "home_team_id", "away_team_id", "status", "winner"]
    expected = loop([tuple(r) for r in jobs.fact_match(spark, tables).select(*names).collect()])
    assert found == {team: (n, round(rating, 6)) for team, (n, rating) in expected.items()}
