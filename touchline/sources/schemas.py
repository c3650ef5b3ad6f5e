"""Declared schemas of the landed inputs and of the JSON payload views.

Payload schemas keep every leaf as text: values are converted afterwards with
the rules in `touchline.functions`, so that `"2"` and `2` read the same and a
fraction or an object never turns into a number.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MATCH_RECORDS_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

LANDING_FILES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("size_bytes", LongType()),
    ]
)

COMPETITIONS_SCHEMA = StructType(
    [
        StructField("competition_id", LongType()),
        StructField("code", StringType()),
        StructField("name", StringType()),
        StructField(
            "area",
            StructType(
                [
                    StructField("id", LongType()),
                    StructField("name", StringType()),
                    StructField("code", StringType()),
                ]
            ),
        ),
        StructField("type", StringType()),
        StructField("plan", StringType()),
        StructField("last_updated", TimestampType()),
    ]
)

SEASON_PROBES_SCHEMA = StructType(
    [
        StructField("league_code", StringType()),
        StructField("season_year", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("probed_at", TimestampType()),
        StructField("requests_left", IntegerType()),
    ]
)

LEAGUE_NAMES_SCHEMA = StructType(
    [
        StructField("league_code", StringType()),
        StructField("display_name", StringType()),
    ]
)


def _text_struct(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# Fields lifted into bronze columns when a match is loaded.
PAYLOAD_KEYS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("utcDate", StringType()),
        StructField("lastUpdated", StringType()),
        StructField("status", StringType()),
        StructField("matchday", StringType()),
        StructField("homeTeam", _text_struct("id")),
        StructField("awayTeam", _text_struct("id")),
    ]
)

# Fields read by the typed match view.
PAYLOAD_MATCH_SCHEMA = StructType(
    [
        StructField("competition", _text_struct("id")),
        StructField("season", _text_struct("id")),
        StructField(
            "score",
            StructType(
                [
                    StructField("winner", StringType()),
                    StructField("duration", StringType()),
                    StructField("fullTime", _text_struct("home", "away")),
                    StructField("halfTime", _text_struct("home", "away")),
                ]
            ),
        ),
    ]
)

PAYLOAD_COMPETITION_SCHEMA = StructType(
    [
        StructField("competition", _text_struct("id", "name", "code")),
        StructField("area", _text_struct("name")),
    ]
)

PAYLOAD_SEASON_SCHEMA = StructType(
    [
        StructField("competition", _text_struct("code")),
        StructField("season", _text_struct("id", "startDate", "endDate")),
    ]
)

PAYLOAD_TEAMS_SCHEMA = StructType(
    [
        StructField("homeTeam", _text_struct("id", "name", "shortName", "tla")),
        StructField("awayTeam", _text_struct("id", "name", "shortName", "tla")),
    ]
)

PAYLOAD_REFEREES_SCHEMA = StructType(
    [StructField("referees", ArrayType(_text_struct("id", "name", "nationality")))]
)

# Every payload field the warehouse models, as text leaves. The load parses each
# payload once into this struct and stores it beside the raw text, so staging,
# marts, checks and reports read columns instead of parsing JSON again.
PAYLOAD_FIELDS_SCHEMA = StructType(
    [
        StructField("group", StringType()),
        StructField("area", _text_struct("name")),
        StructField("competition", _text_struct("id", "name", "code")),
        StructField("season", _text_struct("id", "startDate", "endDate")),
        StructField("homeTeam", _text_struct("id", "name", "shortName", "tla")),
        StructField("awayTeam", _text_struct("id", "name", "shortName", "tla")),
        StructField(
            "score",
            StructType(
                [
                    StructField("winner", StringType()),
                    StructField("duration", StringType()),
                    StructField("fullTime", _text_struct("home", "away")),
                    StructField("halfTime", _text_struct("home", "away")),
                ]
            ),
        ),
        StructField("referees", ArrayType(_text_struct("id", "name", "nationality"))),
    ]
)
