"""Referees under two ids against a comparison of all pairs; names here are made up for the tests."""

from __future__ import annotations

import random

from touchline.plans.referees import comparable_name, referee_duplicates
from pyspark.sql import functions as F

SCHEMA = "match_id long, referee_id long, referee_name string, nationality string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def altered(name: str, pick: random.Random) -> str:
    for _ in range(pick.randint(0, 3)):
        at, letter = pick.randrange(len(name) + 1), pick.choice("aé𝔸 ")
        name = name[:at] + pick.choice(["", letter]) + name[at + pick.randint(0, 1) :]
    return name


def test_pairs_equal_a_comparison_of_all(spark):
    pick, rows = random.Random(5), []
    bases = ["Al", "Björn Ek", "José da Silva", "x" * 19 + "Long Name of Forty Let", "Very " * 12 + "Long"]
    for referee in range(90):
        name = altered(pick.choice(bases), pick)
        for _ in range(2):
            rows.append((pick.choice([None, *range(60)]), referee, pick.choice([name, name.upper() + " "]), pick.choice(["A", "B", None])))
    rows += [(1, None, "Al", "A"), (2, 200, None, "A"), (3, 201, " \t", "A")]
    df = spark.createDataFrame(rows, SCHEMA)
    clean = {r.referee_name: r.name for r in df.select("referee_name", comparable_name(F.col("referee_name")).alias("name")).collect()}
    people: dict[int, list] = {}
    for row in rows:
        if row[1] is not None and clean[row[2]]:
            people.setdefault(row[1], []).append(row)
    expected = {}
    for a in people:
        for b in people:
            shared = [{r[k] for r in people[a]} & {r[k] for r in people[b]} - {None} for k in (0, 3)]
            distance = min(edits(clean[x[2]], clean[y[2]]) for x in people[a] for y in people[b])
            if a < b and not shared[0] and shared[1] and distance <= 2:
                names = [min(r[2] for r in people[i]) for i in (a, b)]
                expected[a, b] = (*names, distance, *(len({r[0] for r in people[i]} - {None}) for i in (a, b)))
    found = {(r[0], r[1]): tuple(r[2:]) for r in referee_duplicates(df).collect()}
    assert found == expected and len(found) > 50
    assert referee_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
