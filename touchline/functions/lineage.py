"""League and season taken from a landed file's name, `{league}_{season}.json`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_stem(file_name: Column) -> Column:
    """The name without its `.json` suffix; fails the job unless it has exactly one underscore."""
    stem = F.regexp_replace(file_name, r"\.json$", "")
    return F.when(
        F.size(F.split(stem, "_", -1)) != 2,
        F.raise_error(F.concat(F.lit("file name needs exactly one underscore: "), file_name)),
    ).otherwise(stem)


def file_league(file_name: Column) -> Column:
    """League code: the text before the only underscore, kept as text."""
    return F.split(file_stem(file_name), "_", -1).getItem(0)


def file_season(file_name: Column) -> Column:
    """Season year: the text after the only underscore, kept as text ('2024' stays a string)."""
    return F.split(file_stem(file_name), "_", -1).getItem(1)


def partition_file_name(league: Column, season: Column) -> Column:
    """The landed file name for a league and season."""
    return F.concat(league, F.lit("_"), season.cast("string"), F.lit(".json"))
