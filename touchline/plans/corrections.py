"""Corrected matches: the stored matches brought up to date with later landings.

Bronze keeps the first accepted version of a match for ever. Here each match moves on to
its newest version that came in time, at most 30 days after its kickoff; later corrections
wait in a review table. A match without a final result takes its newest version whenever it
comes, since a first result corrects nothing.

The table keeps, for each match, the newest version in time and all newer ones: no later
landing can need the others. So a landing is settled from these rows alone, and only buckets
with matches of new landings are rewritten. Versions of matches that no load has accepted yet
are kept too, and show up once one does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from touchline.functions import COUNTED_STATUSES, instant_from_text
from touchline.operators.sizing import broadcast_if_small
from touchline.operators.versions import newest_first
from touchline.plans.current import CURRENT_SCHEMA, GRACE_SECONDS, match_versions
from touchline.plans.ingest import INSERT_SCHEMA, LANDING, lifted_columns, modelled_fields
from touchline.plans.keyed import KeyedTable
from touchline.plans.marts import fact_match
from touchline.plans.staging import stage_matches
from touchline.plans.store import Warehouse

MARKS = ["in_time", "accepted", "is_final", "is_late"]
VERSIONS_SCHEMA = StructType(
    [*CURRENT_SCHEMA.fields, *(StructField(name, BooleanType()) for name in MARKS), StructField("parsed", INSERT_SCHEMA)]
)
REVIEW_TABLE = "late_match_corrections"
REVIEW_STATE = "late_match_corrections_state"


def corrected_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "match_versions", VERSIONS_SCHEMA)


def candidate_versions(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every landed version with an integer id, not settled yet.

    `accepted` names the version that bronze stored, by match id and landing. It counts as in
    time, whenever it was updated.
    """
    versions = match_versions(records)
    kickoff = instant_from_text(F.get_json_object("payload", "$.utcDate"))
    lag = F.unix_micros("last_updated") - F.unix_micros(kickoff)
    stored = broadcast_if_small(accepted.select("match_id", *LANDING, F.lit(True).alias("accepted")))
    marked = versions.join(stored, ["match_id", *LANDING], "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    return marked.select(
        *versions.columns,
        (F.col("accepted") | F.coalesce(lag <= GRACE_SECONDS * 1_000_000, F.lit(False))).alias("in_time"),
        "accepted",
        F.lit(False).alias("is_final"),
        F.lit(False).alias("is_late"),
        F.lit(None).cast(INSERT_SCHEMA).alias("parsed"),
    )


def settle_versions(versions: DataFrame) -> DataFrame:
    """Of each match, the newest version in time and all newer ones, with the final one and late corrections marked.

    Repeats of one update are reduced first, so what is left of a match stays small. The rows come
    dealt out by `bucket`, and all windows keep to it, so payloads are not shuffled again.
    """
    repeats = Window.partitionBy("bucket", "match_id", "accepted", "in_time", "last_updated").orderBy(*newest_first())
    match = Window.partitionBy("bucket", "match_id")
    ranked = (
        versions.withColumn("repeat", F.row_number().over(repeats))
        .where("repeat = 1")
        .withColumn("rank", F.row_number().over(match.orderBy(*newest_first())))
        .withColumn("best", F.min(F.when(F.col("in_time"), F.col("rank"))).over(match))
        .withColumn("accepted", F.max("accepted").over(match))
        .where("best is null or rank <= best")
    )
    has_result = F.max((F.col("rank") == F.col("best")) & F.col("status").isin(*COUNTED_STATUSES)).over(match)
    marked = ranked.withColumn("is_final", F.col("rank") == F.when(has_result, F.col("best")).otherwise(F.lit(1)))
    final_update = F.max(F.when(F.col("is_final"), F.col("last_updated"))).over(match)
    later = F.col("last_updated").isNotNull() & (final_update.isNull() | (F.col("last_updated") > final_update))
    parsed = F.when(F.col("parsed").isNull(), F.from_json("payload", INSERT_SCHEMA)).otherwise(F.col("parsed"))
    return marked.withColumns({"is_late": later, "parsed": parsed}).select(*VERSIONS_SCHEMA.fieldNames(), "bucket")


def apply_corrections(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Bring the corrected matches up to date with the landings of `records`; return them as a match fact.

    Bronze must hold these landings already. A rerun finds nothing to do.
    """
    table = corrected_table(warehouse)
    pending = table.pending(records)
    if pending:
        stored = warehouse.bronze_stored().select(
            "match_id", F.col("landing_file").alias("file_name"), F.col("landing_fetched_at").alias("fetched_at")
        )
        accepted = stored.join(pending.records.select(*LANDING).distinct(), LANDING, "left_semi")
        table.update(pending, candidate_versions(pending.records, accepted), settle_versions, in_buckets=True)
    _write_review(warehouse, table)
    return corrected_matches_fact(table.read())


def corrected_matches_fact(versions: DataFrame) -> DataFrame:
    """The final version of every accepted match, with the match fact's columns."""
    final = versions.where("accepted and is_final").select("match_id", *lifted_columns("parsed"), modelled_fields("parsed"))
    return fact_match(stage_matches(final))


def _write_review(warehouse: Warehouse, table: KeyedTable) -> None:
    """Write the corrections past the grace period, unless the review table already shows this state of the matches."""
    version, schema = table.version(), StructType([StructField("version", StringType())])
    shown = warehouse.read_or_empty(REVIEW_STATE, schema).first()
    if shown is None or shown.version != version:
        late = table.read().where("accepted and is_late")
        warehouse.overwrite(REVIEW_TABLE, late.select("match_id", *LANDING, "last_updated", "status", "payload"))
        warehouse.overwrite(REVIEW_STATE, warehouse.spark.createDataFrame([(version,)], schema).coalesce(1))
