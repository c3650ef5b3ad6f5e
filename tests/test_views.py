"""Staging views published as SQL agree with the staging functions and follow later loads.

Matches here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import golden_records, write_tables
from touchline.plans import jobs, staging
from touchline.plans.ingest import load_landings
from touchline.plans.reference import normalized_rows
from touchline.plans.store import Warehouse
from touchline.plans.views import publish_staging_sql_views
from touchline.sources import read_match_records

VIEWS = ["stage_matches", "stage_competitions", "stage_seasons", "stage_teams", "stage_match_referees", "date_spine"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sql_views_equal_staging_functions(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    warehouse = jobs.loaded_warehouse(spark, tables)
    publish_staging_sql_views(warehouse)
    bronze = warehouse.bronze(with_fields=True)
    seasons = staging.stage_seasons(bronze)
    frames = {
        "stage_matches": staging.stage_matches(bronze),
        "stage_competitions": staging.stage_competitions(bronze),
        "stage_seasons": seasons,
        "stage_teams": staging.stage_teams(bronze),
        "stage_match_referees": staging.stage_match_referees(bronze),
        "date_spine": staging.date_spine(staging.date_bounds(seasons)),
    }
    for name in VIEWS:
        view = spark.table(name)
        assert view.columns == frames[name].columns, name
        assert view.schema.simpleString() == frames[name].schema.simpleString(), name
        assert normalized_rows(view.collect()) == normalized_rows(frames[name].collect()), name


def test_views_show_a_later_load(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables", golden_records())
    records = read_match_records(spark, tables)
    warehouse = Warehouse(spark, f"{scratch}/w")
    load_landings(warehouse, records.where(F.col("file_name") == "PL_2024.json"))
    publish_staging_sql_views(warehouse)
    assert spark.table("stage_matches").count() == 5
    load_landings(warehouse, records)
    assert spark.table("stage_matches").count() == 6
    assert spark.table("stage_teams").count() == 6
