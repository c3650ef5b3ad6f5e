"""Column expressions built only from Spark's built-in functions."""

from touchline.functions.json_fields import (
    INTEGER_TEXT,
    int_from_text,
    strict_int_from_text,
    top_level_texts,
)
from touchline.functions.lineage import file_league, file_season, file_stem
from touchline.functions.scoring import COUNTED_STATUSES, score_verdict, side_points
from touchline.functions.time import (
    elapsed_days,
    instant_from_text,
    iso_week,
    quarter_label,
    strict_date,
    strict_wall_clock,
)

__all__ = [
    "COUNTED_STATUSES",
    "INTEGER_TEXT",
    "elapsed_days",
    "file_league",
    "file_season",
    "file_stem",
    "instant_from_text",
    "int_from_text",
    "iso_week",
    "quarter_label",
    "score_verdict",
    "side_points",
    "strict_date",
    "strict_int_from_text",
    "strict_wall_clock",
    "top_level_texts",
]
