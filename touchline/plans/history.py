"""Profiles of all landings, taken once as they arrive.

A profile holds counts and two mergeable sketches, one of the update lags and one of the
match ids. Reports over the whole landing history merge the small profiles and read no
payload again. Each profile is one row, so a stopped run loses no more than whole profiles,
which the next run takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import (
    elapsed_days,
    file_league,
    file_season,
    instant_from_text,
    int_from_text,
    top_level_texts,
)
from touchline.operators.sizing import broadcast_if_small
from touchline.plans.ingest import LANDING
from touchline.plans.store import Warehouse

PROFILES = "landing_profiles"
PROFILES_SCHEMA = "file_name string, fetched_at timestamp, n_rows bigint, n_lags bigint, lags binary, ids binary"
LAG_SKETCH_SIZE = 2048  # ranks are off by about 0.15 % of the rows
ID_SKETCH_BITS = 14  # counts are off by about 0.8 %


def landing_profiles(records: DataFrame) -> DataFrame:
    """One profile per landing, repeated rows counted each time."""
    fields = records.select(*LANDING, top_level_texts("payload", "id", "utcDate", "lastUpdated"))
    lag = elapsed_days(instant_from_text(F.col("utcDate")), instant_from_text(F.col("lastUpdated")))
    rows = fields.select(*LANDING, int_from_text(F.col("id")).alias("match_id"), lag.cast("bigint").alias("lag"))
    return rows.groupBy(*LANDING).agg(
        F.count("*").alias("n_rows"),
        F.count("lag").alias("n_lags"),
        F.kll_sketch_agg_bigint("lag", LAG_SKETCH_SIZE).alias("lags"),
        F.hll_sketch_agg("match_id", ID_SKETCH_BITS).alias("ids"),
    )


def profile_landings(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Profile the landings of `records` that have no stored profile yet; return all profiles."""
    known = warehouse.read_or_empty(PROFILES, PROFILES_SCHEMA).select(*LANDING)
    pending = records.join(broadcast_if_small(known), LANDING, "left_anti")
    if not pending.isEmpty():
        warehouse.append(PROFILES, landing_profiles(pending))
    return warehouse.read_or_empty(PROFILES, PROFILES_SCHEMA)


def history_report(profiles: DataFrame) -> DataFrame:
    """Volume and update lag per league season, per league (null season) and overall (both null).

    Counts are exact; `matches` and the two percentiles come from the merged sketches.
    """
    levels = profiles.withColumns(
        {"file_league": file_league(F.col("file_name")), "file_season": file_season(F.col("file_name"))}
    ).rollup("file_league", "file_season")
    merged = levels.agg(
        F.count("*").alias("landings"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_lags").alias("n_lags"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("matches"),
        F.kll_merge_agg_bigint("lags", LAG_SKETCH_SIZE).alias("lags"),
    )

    def percentile(p: float):
        return F.when(F.col("n_lags") > 0, F.kll_sketch_get_quantile_bigint("lags", F.lit(p)))

    return merged.select(
        "file_league", "file_season", "landings", "n_rows", "n_lags", "matches",
        percentile(0.5).alias("p50_days"), percentile(0.9).alias("p90_days"),
    )
