"""Small landed tables built inside the tests.

All match content here is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from touchline.sources.schemas import (
    COMPETITIONS_SCHEMA,
    LANDING_FILES_SCHEMA,
    LEAGUE_NAMES_SCHEMA,
    MATCH_RECORDS_SCHEMA,
    SEASON_PROBES_SCHEMA,
)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def team(team_id: int) -> dict:
    return {"id": team_id, "name": f"Team {team_id} FC", "shortName": f"Team {team_id}", "tla": f"T{team_id}"}


def match(
    match_id,
    competition: int,
    code: str,
    season: int,
    utc_date: str,
    last_updated: str,
    matchday: int,
    status: str,
    home: int,
    away: int,
    winner,
    full_time,
    half_time,
    referees,
) -> dict:
    """A match object shaped like a results API's, with invented values."""
    return {
        "id": match_id,
        "utcDate": utc_date,
        "lastUpdated": last_updated,
        "status": status,
        "matchday": matchday,
        "group": None,
        "area": {"name": f"Country {competition}"},
        "competition": {"id": competition, "name": f"Competition {competition}", "code": code},
        "season": {"id": season, "startDate": "2024-12-28", "endDate": "2025-01-05", "winner": None},
        "homeTeam": team(home),
        "awayTeam": team(away),
        "score": {
            "winner": winner,
            "duration": "REGULAR",
            "fullTime": {"home": full_time[0], "away": full_time[1]} if full_time else {"home": None, "away": None},
            "halfTime": {"home": half_time[0], "away": half_time[1]} if half_time else {"home": None, "away": None},
        },
        "referees": [{"id": r, "name": f"Árbitro {r}", "nationality": "Country 1"} for r in referees],
    }


GOLDEN_MATCHES = [
    ("PL_2024.json", match(1, 1, "PL", 11, "2024-12-28T15:00:00Z", "2024-12-29T01:00:00Z", 1, "FINISHED", 1, 2, "HOME_TEAM", (2, 1), (1, 0), [901])),
    ("PL_2024.json", match(2, 1, "PL", 11, "2025-01-04T15:00:00Z", "2025-01-05T15:00:00Z", 1, "FINISHED", 3, 4, "DRAW", (0, 0), (0, 0), [901, 902])),
    ("PL_2024.json", match(3, 1, "PL", 11, "2024-12-31T15:00:00Z", "2025-01-30T15:00:00Z", 2, "AWARDED", 2, 3, "AWAY_TEAM", (0, 2), None, [])),
    ("PL_2024.json", match(4, 1, "PL", 11, "2024-12-31T18:00:00Z", "2024-12-31T17:00:00Z", 2, "POSTPONED", 4, 1, None, None, None, [])),
    ("PL_2024.json", match(5, 1, "PL", 11, "2025-01-05T15:00:00Z", "2025-01-07T15:00:00Z", 3, "FINISHED", 1, 3, "AWAY_TEAM", (1, 3), (1, 1), [902])),
    ("XX_2024.json", match(6, 2, "XX", 21, "2024-12-29T15:00:00Z", "2026-02-02T15:00:00Z", 1, "FINISHED", 5, 6, "DRAW", (1, 1), (0, 1), [903])),
]

GOLDEN_STANDINGS = [
    (1, 11, 1, 1, 2, 1, 3, 3, 2, 1),
    (1, 11, 3, 1, 1, 3, 0, 3, 3, 4),
    (1, 11, 1, 2, 1, 2, 0, 0, 1, 2),
    (1, 11, 2, 2, 0, 2, 0, 0, 1, 4),
    (1, 11, 1, 3, 0, 0, 1, 1, 0, 0),
    (1, 11, 2, 3, 2, 0, 3, 4, 2, 0),
    (1, 11, 3, 3, 3, 1, 3, 7, 5, 1),
    (1, 11, 1, 4, 0, 0, 1, 1, 0, 0),
    (2, 21, 1, 5, 1, 1, 1, 1, 1, 1),
    (2, 21, 1, 6, 1, 1, 1, 1, 1, 1),
]


def write_tables(
    spark: SparkSession,
    folder: str,
    records: list[tuple[str, datetime, str]],
    seed: list[tuple[str, str]] = (("PL", "Premier Test League"),),
    competitions: list[tuple] = (),
    landing_files: list[tuple] = (),
    probes: list[tuple] = (),
) -> str:
    """Write the five landed tables to `folder` and return it."""
    tables = {
        "match_records": (list(records), MATCH_RECORDS_SCHEMA),
        "league_names": (list(seed), LEAGUE_NAMES_SCHEMA),
        "competitions": (list(competitions), COMPETITIONS_SCHEMA),
        "landing_files": (list(landing_files), LANDING_FILES_SCHEMA),
        "season_probes": (list(probes), SEASON_PROBES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def golden_records(fetched_at: str = "2025-06-01T00:00:00Z") -> list[tuple[str, datetime, str]]:
    at = utc(fetched_at)
    return [(name, at, json.dumps(m, ensure_ascii=False)) for name, m in GOLDEN_MATCHES]
