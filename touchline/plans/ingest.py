"""Insert-only loading of landed match records into bronze.

A landing is the set of records sharing `file_name` and `fetched_at`. Landings
load one at a time in order of `fetched_at`, then `file_name`. A landing's new
rows are those whose match id is not stored yet. The landing is rejected whole
when a new row's id is null or not an integer, or when a new id sits on two of
its rows; otherwise its new rows are appended, so each id keeps the version of
the first accepted landing that carried it.

The order matters only through repeated ids, so the load is planned as set
operations instead of a loop over landings:

* a landing with a null or non-integer id is rejected whatever was stored;
* a landing without repeated new ids is accepted whatever was stored;
* a landing whose new rows repeat an id k is accepted only if an earlier
  accepted landing of the same load carried k (which stored it).

Only landings of the third kind depend on others, and only on earlier ones. They
are settled in rounds over two facts per repeated id: the earliest accepted and the
earliest open landing that carries it exactly once. (A landing that repeats an id
never stores it first.) Each round settles at least the earliest open landing, and
landings that repeat an id nobody carries once all fail in the first round.

The planning steps hold ids and landing keys only. Payloads are read once for their
ids and once for the rows to insert, and a load that finds no new landing does not
read them at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from touchline.functions import file_league, file_season, int_from_text
from touchline.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small
from touchline.plans.store import (
    LOAD_LOG_SCHEMA,
    Warehouse,
    literal_time,
    new_batch_id,
    now_utc,
    shared_root,
    written_step,
)
from touchline.sources.files import read_landed_files
from touchline.sources.schemas import PAYLOAD_FIELDS_SCHEMA, PAYLOAD_KEYS_SCHEMA

LANDING = ["file_name", "fetched_at"]

# The payload fields read when a row is inserted: the lifted keys and the modelled fields.
INSERT_SCHEMA = StructType(
    [f for f in PAYLOAD_KEYS_SCHEMA.fields if f.name not in ("homeTeam", "awayTeam")]
    + PAYLOAD_FIELDS_SCHEMA.fields
)

# Most distinct ids a load may broadcast to find the stored ids it touches.
BATCH_ID_BROADCAST_LIMIT = 5_000_000
ACCEPTED, REJECTED, OPEN = "accepted", "rejected", "open"

OFFENDERS_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("match_id", LongType()),
        StructField("n", LongType()),
    ]
)


def payload_id(payload: Column) -> Column:
    """The match id of a payload read as an integer; null when absent or not an integer."""
    return int_from_text(F.from_json(payload, "id string").getField("id"))


def lifted_columns(parsed: str) -> list[Column]:
    """The columns that a stored row has beside its payload, from a struct parsed with `INSERT_SCHEMA`."""
    return [
        F.col(f"{parsed}.utcDate").alias("utc_date"),
        int_from_text(F.col(f"{parsed}.matchday"), "int").alias("matchday"),
        int_from_text(F.col(f"{parsed}.homeTeam.id")).alias("home_team_id"),
        int_from_text(F.col(f"{parsed}.awayTeam.id")).alias("away_team_id"),
        F.col(f"{parsed}.lastUpdated").alias("last_updated"),
        F.col(f"{parsed}.status").alias("status"),
    ]


def modelled_fields(parsed: str) -> Column:
    """The payload's modelled fields, as stored rows keep them, from the same struct."""
    return F.struct(*[F.col(parsed).getField(f.name).alias(f.name) for f in PAYLOAD_FIELDS_SCHEMA.fields]).alias("fields")


def bronze_rows(records: DataFrame, load_time: datetime, batch_id: str) -> DataFrame:
    """Records that have a match id (file_name, fetched_at, payload) in the stored bronze layout.

    One parse of each payload gives the match id, the lifted columns and the stored fields.
    """
    keys = F.from_json(F.col("payload"), INSERT_SCHEMA)
    # Spark may be set to drop all fields of a payload when one has an unexpected type.
    match_id = F.coalesce(int_from_text(F.col("k.id")), payload_id(F.col("payload")))
    return records.select(*LANDING, "payload", keys.alias("k")).select(
        match_id.alias("match_id"),
        *lifted_columns("k"),
        file_league(F.col("file_name")).alias("file_league"),
        file_season(F.col("file_name")).alias("file_season"),
        literal_time(load_time).alias("loaded_at"),
        "payload",
        modelled_fields("k"),
        F.col("file_name").alias("landing_file"),
        F.col("fetched_at").alias("landing_fetched_at"),
        F.lit(batch_id).alias("load_batch"),
    )


def changed_landing(landing) -> RuntimeError:
    """The error for a logged landing that shows up with other records."""
    return RuntimeError(f"{landing.file_name} fetched at {landing.fetched_at} was loaded with other records before")


def _landing_order() -> Column:
    """Landings load by fetched_at, then file_name."""
    return F.struct("fetched_at", "file_name")


@dataclass
class LoadPlan:
    """What loading a set of landings against the stored ids does.

    `landings`: one row per landing with `state` accepted or rejected, its number of
    records and the digest of their texts.
    `inserted`: the landing that stores each new id (match_id, file_name, fetched_at).
    `inserts`: the rows to append, in the stored bronze layout.
    `offenders`: per landing, the ids that reject it (null id rows counted together).
    """

    landings: DataFrame
    inserted: DataFrame
    inserts: DataFrame
    offenders: DataFrame
    cached: list[DataFrame]
    n_rows: int

    def release(self) -> None:
        """Drop the cached records once the plan's results are written."""
        for df in self.cached:
            df.unpersist()


def texts_digest(text_hash: Column) -> Column:
    """Digest of a set of texts from their 64-bit hashes, whatever their order."""
    return F.sum(text_hash.cast("decimal(20,0)")).cast("string")


def _first_carriers(carriers: DataFrame, states: DataFrame) -> DataFrame:
    """Per repeated id, the earliest accepted and the earliest open landing carrying it once."""
    return (
        carriers.join(states, LANDING)
        .groupBy("match_id")
        .agg(
            F.min(F.when(F.col("state") == ACCEPTED, _landing_order())).alias("accepted_at"),
            F.min(F.when(F.col("state") == OPEN, _landing_order())).alias("open_at"),
        )
    )


def _judge(repeats: DataFrame, carriers: DataFrame, states: DataFrame) -> DataFrame:
    """`repeats` with `stored` (an earlier landing stored the id) and `pending` (one still may)."""
    return repeats.join(_first_carriers(carriers, states), "match_id", "left").select(
        *LANDING,
        "match_id",
        "n",
        F.coalesce(F.col("accepted_at") < _landing_order(), F.lit(False)).alias("stored"),
        F.coalesce(F.col("open_at") < _landing_order(), F.lit(False)).alias("pending"),
    )


def _settle(states: DataFrame, repeats: DataFrame, carriers: DataFrame) -> DataFrame:
    """One round: decide open landings whose repeated ids are stored, or can no longer be."""
    open_repeats = repeats.join(states.where(F.col("state") == OPEN).select(*LANDING), LANDING, "left_semi")
    per_landing = (
        _judge(open_repeats, carriers, states)
        .groupBy(*LANDING)
        .agg(
            F.max(~F.col("stored") & ~F.col("pending")).alias("fails"),
            F.min("stored").alias("all_stored"),
        )
    )
    return states.join(per_landing, LANDING, "left").select(
        *LANDING,
        F.when(F.col("fails"), F.lit(REJECTED))
        .when(F.col("all_stored"), F.lit(ACCEPTED))
        .otherwise(F.col("state"))
        .alias("state"),
    )


def _storing_records(records: DataFrame, inserted: DataFrame, landings: DataFrame, n_ids: int) -> DataFrame:
    """The records that store the `inserted` ids.

    Exactly one record of the storing landing carries the id. Up to a checked number of ids, the
    records are filtered where they are read and payloads are not shuffled. Beyond it, landings
    that store all their records, as first ones of a season do, are taken whole; only the
    payloads of the others are parsed and shuffled to find their new ids.
    """
    records = records.select(*LANDING, "payload")
    if n_ids <= BROADCAST_ROW_LIMIT:
        return _carrying(records, F.broadcast(inserted))
    counts = inserted.groupBy(*LANDING).agg(F.count(F.lit(1)).alias("n_inserted"))
    whole = F.col("n_inserted") == F.col("n_records")
    storing = landings.join(counts, LANDING).select(*LANDING, whole.alias("whole")).checkpoint()
    all_new = broadcast_if_small(storing.where("whole").select(*LANDING))
    some_new = broadcast_if_small(storing.where("not whole").select(*LANDING))
    chosen = inserted.join(some_new, LANDING, "left_semi").hint("shuffle_hash")
    picked = _carrying(records.join(some_new, LANDING, "left_semi"), chosen)
    return records.join(all_new, LANDING, "left_semi").unionByName(picked)


def _carrying(records: DataFrame, inserted: DataFrame) -> DataFrame:
    """The records that carry an `inserted` id of their landing.

    The ids are compared null-safely: otherwise Spark first filters out null ids, which parses
    every payload once more.
    """
    keyed = records.withColumn("carried_id", payload_id(F.col("payload")))
    same_id = F.col("carried_id").eqNullSafe(F.col("match_id"))
    same_landing = (F.col("file_name") == F.col("storing_file")) & (F.col("fetched_at") == F.col("stored_from"))
    renamed = inserted.withColumnsRenamed({"file_name": "storing_file", "fetched_at": "stored_from"})
    return keyed.join(renamed, same_landing & same_id).select(*LANDING, "payload")


def plan_load(
    records: DataFrame,
    stored_ids: DataFrame,
    load_time: datetime,
    batch_id: str,
) -> LoadPlan:
    """Plan loading `records` (file_name, fetched_at, payload) against `stored_ids` (match_id).

    The records' ids and landing keys are cached for the several steps over them. The
    plan's file listings are fixed when it is built, so recomputing a lost partition
    reads the same stored ids even after the stored table is appended to.
    """
    shared_root(records.sparkSession)
    keyed = records.select(
        *LANDING, payload_id(F.col("payload")).alias("match_id"), F.xxhash64("payload").alias("text_hash")
    ).persist()
    # The stored ids this batch touches. A typical batch is far smaller than the
    # stored table: its ids are broadcast (after a size check) and probed during the
    # scan of the stored ids, so the stored table is never shuffled.
    batch_ids = keyed.where(F.col("match_id").isNotNull()).select("match_id").distinct()
    stats = keyed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("match_id").alias("ids"),
        F.min("match_id").alias("lo"),
        F.max("match_id").alias("hi"),
    ).first()
    probe = F.broadcast(batch_ids) if stats.ids <= BATCH_ID_BROADCAST_LIMIT else batch_ids
    # The id range reaches the Parquet scan, whose row-group statistics skip the
    # stored rows outside it.
    in_range = (
        F.col("match_id").between(stats.lo, stats.hi) if stats.ids else F.lit(False)
    )
    touched = stored_ids.select("match_id").where(in_range).join(probe, "match_id", "left_semi").distinct()
    # The new ids of each landing, null standing for all its rows without one. Every step below reads these.
    new = (
        keyed.join(touched, "match_id", "left_anti")
        .groupBy(*LANDING, "match_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .persist()
    )

    landings = keyed.groupBy(*LANDING).agg(
        F.count(F.lit(1)).alias("n_records"), texts_digest(F.col("text_hash")).alias("digest")
    )
    bad = new.where(F.col("match_id").isNull()).select(*LANDING, F.col("n").alias("n_bad"))
    carried = new.where(F.col("match_id").isNotNull())
    repeats = carried.where(F.col("n") > 1)
    carriers = (
        carried.where(F.col("n") == 1)
        .join(repeats.select("match_id").distinct(), "match_id", "left_semi")
        .select(*LANDING, "match_id")
    )
    states = (
        landings.join(bad, LANDING, "left")
        .join(repeats.select(*LANDING).distinct().withColumn("repeats", F.lit(True)), LANDING, "left")
        .select(
            *LANDING,
            F.when(F.col("n_bad").isNotNull(), F.lit(REJECTED))
            .when(F.col("repeats"), F.lit(OPEN))
            .otherwise(F.lit(ACCEPTED))
            .alias("state"),
        )
    )
    n_open = 0
    if stats.rows:
        states = states.checkpoint()
        n_open = states.where(F.col("state") == OPEN).count()
    if n_open:
        # Every round reads these, so they are written once.
        repeats, carriers = repeats.checkpoint(), carriers.checkpoint()
    while n_open:
        states = _settle(states, repeats, carriers).checkpoint()
        still_open = states.where(F.col("state") == OPEN).count()
        if still_open >= n_open:
            raise RuntimeError("landing states did not settle")
        n_open = still_open

    # Offending ids: null or non-integer ids, and repeated ids no earlier accepted landing stored.
    offenders = (
        _judge(repeats, carriers, states)
        .where(~F.col("stored"))
        .select(*LANDING, "match_id", "n")
        .unionByName(bad.select(*LANDING, F.lit(None).cast("bigint").alias("match_id"), F.col("n_bad").alias("n")))
    )

    accepted = states.where(F.col("state") == ACCEPTED).select(*LANDING)
    inserted = (
        carried.join(accepted, LANDING, "left_semi")
        .groupBy("match_id")
        .agg(F.min(_landing_order()).alias("first"))
        .select("match_id", "first.file_name", "first.fetched_at")
        .persist()
    )
    first = _storing_records(records, inserted, landings, stats.ids)
    inserts = bronze_rows(first, load_time, batch_id)
    return LoadPlan(
        landings=states.join(landings, LANDING),
        inserted=inserted,
        inserts=inserts,
        offenders=offenders,
        cached=[inserted, new, keyed],
        n_rows=stats.rows,
    )


def pending_landings(warehouse: Warehouse, records: DataFrame, compare_texts: bool = False) -> DataFrame | None:
    """The records of landings the load log does not hold; None when there are none.

    Only file names and fetch times are read to find them. A logged landing that shows
    up with another number of records fails the load, since it was incomplete when it was
    logged; with `compare_texts` its texts are compared too, which reads the payloads.
    """
    logged = warehouse.load_log().select(
        *LANDING, F.col("n_records").alias("logged_records"), F.col("digest").alias("logged_digest")
    )
    digest = texts_digest(F.xxhash64("payload")) if compare_texts else F.lit(None).cast("string")
    landed = (
        records.groupBy(*LANDING)
        .agg(F.count(F.lit(1)).alias("n_records"), digest.alias("digest"))
        .join(logged, LANDING, "left")
    )
    is_new = F.col("logged_records").isNull()
    differs = (F.col("n_records") != F.col("logged_records")) | (F.col("digest") != F.col("logged_digest"))
    found = landed.agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_if(is_new).alias("new"),
        F.min(F.when(is_new, F.col("fetched_at"))).alias("since"),
        F.min(F.when(differs, F.struct(*LANDING))).alias("changed"),
    ).first()
    if found.changed:
        raise changed_landing(found.changed)
    if not found.new:
        return None
    if found.new == found.landings:
        return records
    new = landed.where(is_new).select(*LANDING)
    return records.where(F.col("fetched_at") >= literal_time(found.since)).join(
        F.broadcast(new) if found.new <= BROADCAST_ROW_LIMIT else new, LANDING, "left_semi"
    )


def load_landings(
    warehouse: Warehouse, records: DataFrame, load_time: datetime | None = None, compare_texts: bool = False
) -> DataFrame:
    """Load every landing of `records` the load log has not seen; return this load's log rows.

    Bronze is appended under a new load batch, then the load log records the landings.
    A rerun finds every landing in the log and writes nothing. A landing must arrive
    whole: see `pending_landings` for what happens otherwise.
    """
    spark = warehouse.spark
    pending = pending_landings(warehouse, records, compare_texts)
    if pending is None:
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)
    load_time = load_time or now_utc()
    batch_id = new_batch_id(load_time)
    plan = plan_load(pending, warehouse.stored_ids(), load_time, batch_id)
    try:
        counts = plan.inserted.groupBy(*LANDING).agg(F.count(F.lit(1)).alias("n_inserted"))
        report = (
            plan.landings.join(counts, LANDING, "left")
            .select(
                *LANDING,
                F.coalesce(F.col("n_inserted"), F.lit(0)).cast("bigint").alias("n_inserted"),
                (F.col("state") == REJECTED).alias("rejected"),
                F.lit(batch_id).alias("load_batch"),
                literal_time(load_time).alias("logged_at"),
                "n_records",
                "digest",
            )
            .checkpoint()
        )
        # Rows clustered by season and league make the files' min/max statistics selective.
        clustered = plan.inserts.sortWithinPartitions("file_season", "file_league", "match_id")
        warehouse.append("bronze", clustered, partition_by=["load_batch"])
        warehouse.append("load_log", report.coalesce(1))
        return report
    finally:
        plan.release()


def load_landing_folder(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Load a folder of landed JSON files, as `load_landings` does; malformed JSON fails before anything is stored.

    The load reads its records several times, so the files are parsed once into a table. Its
    parts can be split, which a JSON file cannot.
    """
    return load_landings(warehouse, written_step(read_landed_files(warehouse.spark, landing_dir), "landed-files"))
