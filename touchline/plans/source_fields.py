"""A catalogue of every field and JSON type that the source has sent.

Payloads nest to any depth and under any names, so they are walked in Python, one Arrow batch
at a time. Each task returns counts per path and type instead of the values, and only these
counts are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS_SCHEMA = "path string, json_type string, n_rows bigint, first bigint, last bigint"
MAX_HELD_PATHS = 50_000  # a task passes its counts on beyond this many


def _refuse(constant: str) -> None:
    raise ValueError(f"not JSON: {constant}")


# Objects become tuples of (name, value) pairs, which keeps repeated names; numbers only keep their type.
_DECODER = json.JSONDecoder(
    object_pairs_hook=tuple, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse
)
_TYPES = {tuple: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def payload_fields(payload: str | None) -> set[tuple[str, str]]:
    """The distinct (path, type) pairs inside one JSON object; none for other texts."""
    try:
        root = _DECODER.decode(payload or "")
    except ValueError:
        return set()
    found, open_values = set(), [("", root)] if isinstance(root, tuple) else []
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, tuple):
            inner = [(f"{path}.{name}" if value is not root else name, v) for name, v in value]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for entry in inner:
            found.add((entry[0], _TYPES[type(entry[1])]))
            if isinstance(entry[1], (tuple, list)):
                open_values.append(entry)
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def table(counts: dict) -> pd.DataFrame:
        return pd.DataFrame([(*key, *value) for key, value in counts.items()], columns=["path", "json_type", "n_rows", "first", "last"])

    counts: dict[tuple[str, str], list[int]] = {}
    for batch in batches:
        for payload, at in zip(batch["payload"], batch["at"]):
            for field in payload_fields(payload):
                entry = counts.setdefault(field, [0, at, at])
                entry[0] += 1
                entry[1], entry[2] = min(entry[1], at), max(entry[2], at)
            if len(counts) > MAX_HELD_PATHS:
                yield table(counts)
                counts = {}
    if counts:
        yield table(counts)


def source_field_catalogue(records: DataFrame) -> DataFrame:
    """One row per path and JSON type, with its number of rows and its first and last fetch.

    Paths join field names with dots and mark an array's elements with `[]`.
    """
    counts = records.select("payload", F.unix_micros("fetched_at").alias("at")).mapInPandas(_count_fields, COUNTS_SCHEMA)
    return counts.groupBy("path", "json_type").agg(
        F.sum("n_rows").alias("n_rows"),
        F.timestamp_micros(F.min("first")).alias("first_fetched_at"),
        F.timestamp_micros(F.max("last")).alias("last_fetched_at"),
    )
