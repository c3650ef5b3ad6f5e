"""Column expressions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.functions import (
    elapsed_days,
    file_league,
    file_season,
    instant_from_text,
    int_from_text,
    iso_week,
    quarter_label,
    side_points,
    strict_date,
    strict_wall_clock,
)


def test_integer_reading(spark):
    payloads = ['{"v": 2}', '{"v": "2"}', '{"v": 1.5}', '{"v": "x"}', '{"v": {"a": 1}}', '{"v": -3}', '{"v": " 2"}', '{"v": null}', "{}", '{"v": "5\\n"}']
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = [r[0] for r in df.select(int_from_text(F.from_json("p", "v string").getField("v"), "int")).collect()]
    assert got == [2, 2, None, None, None, -3, None, None, None, None]


def test_integer_reading_parses_a_payload_once(spark):
    df = spark.createDataFrame([('{"v": 2}',)], "p string")
    read = df.select(int_from_text(F.from_json("p", "v string").getField("v")).alias("v"))
    assert read._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_elapsed_days_floor(spark):
    pairs = [
        ("2024-01-01T10:00:00Z", "2024-01-01T09:00:00Z", -1),
        ("2024-01-01T00:00:00Z", "2024-01-02T23:00:00Z", 1),
        ("2024-01-01T23:00:00Z", "2024-01-02T01:00:00Z", 0),
        ("2024-01-01T00:00:00Z", "2025-02-05T00:00:00Z", 401),
    ]
    df = spark.createDataFrame(pairs, "a string, b string, want long")
    rows = df.select(elapsed_days(instant_from_text(F.col("a")), instant_from_text(F.col("b"))).alias("d"), "want").collect()
    assert [r.d for r in rows] == [r.want for r in rows]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2025, 4, 1),), (dt.date(2021, 1, 3),)], "d date")
    rows = df.select(quarter_label(F.col("d")), iso_week(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [("Q4", 1), ("Q2", 14), ("Q1", 53)]


def test_points_follow_winner(spark):
    df = spark.createDataFrame([("HOME_TEAM",), ("AWAY_TEAM",), ("DRAW",), (None,), ("HOME",)], "w string")
    rows = df.select(side_points(F.col("w"), "HOME"), side_points(F.col("w"), "AWAY")).collect()
    assert [tuple(r) for r in rows] == [(3, 0), (0, 3), (1, 1), (0, 0), (0, 0)]


def test_file_lineage_keeps_text(spark):
    df = spark.createDataFrame([("PL_2024.json",), ("BL1_2023.json",)], "f string")
    rows = df.select(file_league(F.col("f")), file_season(F.col("f"))).collect()
    assert [tuple(r) for r in rows] == [("PL", "2024"), ("BL1", "2023")]


def test_file_lineage_rejects_two_underscores(spark):
    df = spark.createDataFrame([("PL_2024_v2.json",)], "f string")
    with pytest.raises(Exception):
        df.select(file_league(F.col("f"))).collect()


def test_strict_date_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2024-08-11",), (None,)], "d string")
    assert [r[0] for r in df.select(strict_date(F.col("d"), "d")).collect()] == [dt.date(2024, 8, 11), None]
    with pytest.raises(Exception):
        spark.createDataFrame([("x",)], "d string").select(strict_date(F.col("d"), "d")).collect()


def test_kickoff_with_an_offset_is_stored_in_utc(spark):
    texts = ["2024-12-28T15:00:00Z", "2024-12-28T15:00:00+02:00", "2024-12-28T15:00:00", "2024-12-28", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_wall_clock(F.col("t"), "utcDate")).collect()]
    assert got == [dt.datetime(2024, 12, 28, h) if h is not None else None for h in (15, 13, 15, 0, None)]
