"""Team names with their periods, on matches made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.builders import match, utc
from touchline.plans.ingest import load_landings
from touchline.plans.marts import dim_team_history, fact_match
from touchline.plans.staging import stage_matches
from touchline.plans.store import Warehouse
from touchline.sources.schemas import MATCH_RECORDS_SCHEMA

# Names of team 1 by match day; it takes up its first name again, and has none once.
NAMES = ["Rovers", "Rovers", "United", None, None, "Rovers", "Rovers"]


def test_names_taken_up_again_make_new_periods(spark, scratch):
    records = []
    for day, name in enumerate(NAMES, 1):
        value = match(day, 1, "PL", 11, f"2025-03-0{day}T15:00:00Z", "2025-04-01T00:00:00Z", day, "TIMED", 1, 2, None, None, None, [])
        value["homeTeam"] |= {"name": name, "tla": f"T{day}"}
        records.append(value)
    # Two more at one kickoff: the greatest match id counts, and there the home side.
    records += [json.loads(json.dumps(records[0])) | {"id": 20}, match(30, 1, "PL", 11, "2025-03-07T15:00:00Z", "2025-04-01T00:00:00Z", 7, "TIMED", 1, 1, None, None, None, [])]
    records[-1]["homeTeam"]["name"], records[-1]["awayTeam"]["name"] = "City", "Town"
    warehouse = Warehouse(spark, f"{scratch}/w")
    rows = [("PL_2024.json", utc("2025-06-01T00:00:00Z"), json.dumps(value)) for value in records]
    load_landings(warehouse, spark.createDataFrame(rows, MATCH_RECORDS_SCHEMA))
    bronze = warehouse.bronze(with_fields=True)
    history = dim_team_history(bronze)
    found = history.where("team_id = 1").orderBy("valid_from").collect()
    assert [(r.team_name, r.tla, r.valid_from.day, r.valid_to and r.valid_to.day, r.appearances) for r in found] == [
        ("Rovers", "T2", 1, 3, 2),
        ("United", "T3", 3, 4, 1),
        (None, "T5", 4, 6, 2),
        ("Rovers", "T6", 6, 7, 1),
        ("City", "T1", 7, None, 1),
    ]
    # Every match finds exactly one name for either side.
    matches = fact_match(stage_matches(bronze))
    for side in ("home_team_id", "away_team_id"):
        in_period = (F.col("kickoff") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("kickoff") < F.col("valid_to")))
        assert matches.join(history, (F.col(side) == F.col("team_id")) & in_period).count() == matches.count() == len(records)
