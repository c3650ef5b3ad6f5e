"""File readers and the JSON export, on files written by the tests (made-up content)."""

from __future__ import annotations

import json
import os

import pytest

from tests.builders import golden_records, write_tables
from touchline.plans import export, ingest
from touchline.plans.ingest import load_landings
from touchline.plans.store import Warehouse
from touchline.sources import read_match_records


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_export_writes_objects_with_nulls(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables", golden_records())
    warehouse = Warehouse(spark, f"{scratch}/w")
    load_landings(warehouse, read_match_records(spark, tables))
    available = spark.createDataFrame([("PL", [2025, 2024])], "league_code string, seasons array<int>")
    out = f"{scratch}/export"
    export.export_match_files(warehouse.bronze(), available, out)
    export.export_match_files(warehouse.bronze(), available, out)
    back = {(r.file_league, r.file_season): (r.n_matches, r.n_distinct_ids) for r in export.read_exported_envelopes(spark, out).collect()}
    assert back == {("PL", "2024"): (5, 5), ("XX", "2024"): (1, 1)}
    texts = []
    for root, _, files in os.walk(f"{out}/matches"):
        texts += [open(os.path.join(root, f), encoding="utf-8").read() for f in files if f.startswith("part-")]
    docs = [json.loads(t) for t in texts]
    assert len(docs) == 2
    elements = [m for d in docs for m in d["matches"]]
    assert len(elements) == 6 and all(isinstance(m, dict) for m in elements)
    assert all("group" in m and m["group"] is None for m in elements)
    manifest = [open(os.path.join(r, f)).read() for r, _, fs in os.walk(f"{out}/available_seasons.json") for f in fs if f.startswith("part-")]
    assert json.loads("".join(manifest)) == {"PL": [2025, 2024]}


def test_registered_tables_answer_sql(spark, scratch):
    from touchline.plans import jobs
    from touchline.plans.catalog import register_tables
    from touchline.plans.store import Warehouse

    tables = write_tables(spark, f"{scratch}/tables", golden_records())
    jobs.build_warehouse(spark, tables)
    warehouse = Warehouse.for_source(spark, tables)
    names = register_tables(warehouse, "golden_wh")
    assert "golden_wh.fact_standings" in names and "bronze" in names
    assert spark.sql("SELECT count(*) FROM golden_wh.fact_standings").first()[0] == 10
    assert spark.sql("SELECT count(*) FROM bronze").first()[0] == 6


def test_export_writes_one_document_for_a_large_season(spark, scratch):
    # Made-up matches, some with line breaks in their text as indented landings have.
    rows = [(i, "PL", "2024", json.dumps({"id": i, "winner": None}, indent=i % 2 or None)) for i in range(5000)]
    bronze = spark.createDataFrame(rows, "match_id long, file_league string, file_season string, payload string").repartition(7)
    available = spark.createDataFrame([], "league_code string, seasons array<int>")
    out = f"{scratch}/export"
    export.export_match_files(bronze, available, out)
    folder = f"{out}/matches/file_league=PL/file_season=2024"
    docs = [json.load(open(os.path.join(folder, f), encoding="utf-8")) for f in os.listdir(folder) if f.startswith("part-")]
    assert [[m["id"] for m in d["matches"]] for d in docs] == [list(range(5000))]
    assert [tuple(r) for r in export.read_exported_envelopes(spark, out).collect()] == [("PL", "2024", 5000, 5000)]


def bytes_read(spark) -> int:
    return sum(s.getBytesRead() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_exported_files_are_read_back_once(spark, scratch):
    """Not several times over, as Spark's JSON reader does for texts within a file."""
    element = json.dumps({"id": 1, "note": "made up for the test " * 50})
    path = f"{scratch}/matches/file_league=PL/file_season=2024/part-0.txt"
    write(path, '{"matches": [' + ",\n".join([element] * 2_000) + "]}")
    before = bytes_read(spark)
    assert [tuple(r) for r in export.read_exported_envelopes(spark, scratch).collect()] == [("PL", "2024", 2_000, 1)]
    assert bytes_read(spark) - before < 1.5 * os.path.getsize(path)


def test_a_landed_folder_is_parsed_once(spark, scratch, monkeypatch):
    write(f"{scratch}/landing/20250601T000000Z/PL_2024.json", '{"matches": [{"id": 1}, {"id": 2}]}')
    loaded, load = [], ingest.load_landings
    monkeypatch.setattr(ingest, "load_landings", lambda warehouse, records: loaded.append(records) or load(warehouse, records))
    warehouse = Warehouse(spark, f"{scratch}/w")
    assert [r.n_inserted for r in ingest.load_landing_folder(warehouse, f"{scratch}/landing").collect()] == [2]
    assert ingest.load_landing_folder(warehouse, f"{scratch}/landing").count() == 0
    assert all(name.endswith(".parquet") for records in loaded for name in records.inputFiles())
