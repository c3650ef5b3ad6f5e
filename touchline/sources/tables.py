"""Readers for the landed Parquet tables of one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.schemas import (
    COMPETITIONS_SCHEMA,
    LANDING_FILES_SCHEMA,
    LEAGUE_NAMES_SCHEMA,
    MATCH_RECORDS_SCHEMA,
    SEASON_PROBES_SCHEMA,
)


def table_path(source_dir: str, name: str) -> str:
    """Location of table `name` in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_match_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per landed match element: file_name, fetched_at, payload."""
    return spark.read.schema(MATCH_RECORDS_SCHEMA).parquet(table_path(source_dir, "match_records"))


def read_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing of the landing folder: file_name, landed_at, size_bytes."""
    return spark.read.schema(LANDING_FILES_SCHEMA).parquet(table_path(source_dir, "landing_files"))


def read_competitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source's competition catalogue."""
    return spark.read.schema(COMPETITIONS_SCHEMA).parquet(table_path(source_dir, "competitions"))


def read_season_probes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log of season availability probes, one row per call."""
    return spark.read.schema(SEASON_PROBES_SCHEMA).parquet(table_path(source_dir, "season_probes"))


def read_league_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hand-made display names for league codes (the seed)."""
    return spark.read.schema(LEAGUE_NAMES_SCHEMA).parquet(table_path(source_dir, "league_names"))
