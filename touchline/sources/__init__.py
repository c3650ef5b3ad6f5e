"""Readers for the landed tables and files, always with declared schemas."""
from touchline.sources.schemas import (
    COMPETITIONS_SCHEMA,
    LANDING_FILES_SCHEMA,
    LEAGUE_NAMES_SCHEMA,
    MATCH_RECORDS_SCHEMA,
    SEASON_PROBES_SCHEMA,
)
from touchline.sources.tables import (
    read_competitions,
    read_landing_files,
    read_league_names,
    read_match_records,
    read_season_probes,
    table_path,
)

__all__ = [
    "COMPETITIONS_SCHEMA",
    "LANDING_FILES_SCHEMA",
    "LEAGUE_NAMES_SCHEMA",
    "MATCH_RECORDS_SCHEMA",
    "SEASON_PROBES_SCHEMA",
    "read_competitions",
    "read_landing_files",
    "read_league_names",
    "read_match_records",
    "read_season_probes",
    "table_path",
]
