"""Runnable jobs: each takes a session and the folder of landed tables.

The folder holds the landed Parquet tables (`match_records`, `landing_files`,
`competitions`, `season_probes`, `league_names`). Jobs that need bronze first
load any landings the load log has not seen, so every job works on the current
state and repeating a job adds nothing. Tables are written under the warehouse
for that folder (see `touchline.plans.store`).
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.sizing import broadcast_if_small
from touchline.plans import (
    checked_build,
    checks,
    corrections,
    coverage,
    current,
    forecasts,
    history,
    marts,
    profiling,
    ratings,
    referees,
    reports,
    source_fields,
)
from touchline.plans.ingest import LANDING, load_landings, payload_id, plan_load
from touchline.plans.model import Model
from touchline.plans.store import BRONZE_COLUMNS, Warehouse, new_batch_id, now_utc
from touchline.plans.views import publish_staging_sql_views
from touchline.sources import (
    read_competitions,
    read_landing_files,
    read_league_names,
    read_match_records,
    read_season_probes,
)

# Landings fetched from this instant on count as later landings in the incremental jobs.
INCREMENTAL_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)


# Loading.


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of `source_dir`, with every landed record loaded into bronze."""
    warehouse = Warehouse.for_source(spark, source_dir)
    load_landings(warehouse, read_match_records(spark, source_dir))
    return warehouse


def model(spark: SparkSession, source_dir: str) -> Model:
    """The warehouse model over the loaded bronze table and the seed."""
    warehouse = loaded_warehouse(spark, source_dir)
    return Model(warehouse.bronze(with_fields=True), read_league_names(spark, source_dir))


def built(spark: SparkSession, source_dir: str) -> marts.BuiltMarts:
    """The written marts of `source_dir`, rebuilt first if bronze or the seed changed."""
    warehouse = loaded_warehouse(spark, source_dir)
    return marts.ensure_marts(warehouse, read_league_names(spark, source_dir))


def ingest_match_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed match records into bronze, insert-only by match id; return bronze."""
    return loaded_warehouse(spark, source_dir).bronze()


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of the bronze load per landing: rows it inserted, and whether it was rejected.

    Read from the load log, so repeated runs report the same landings.
    """
    warehouse = loaded_warehouse(spark, source_dir)
    return warehouse.load_log().select("file_name", "fetched_at", "n_inserted", "rejected")


def _split_at_cutoff(spark: SparkSession, source_dir: str, cutoff: datetime):
    records = read_match_records(spark, source_dir)
    return (
        records.where(F.col("fetched_at") < F.lit(cutoff)),
        records.where(F.col("fetched_at") >= F.lit(cutoff)),
    )


def new_rows(spark: SparkSession, source_dir: str, cutoff: datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Rows of landings from `cutoff` on whose id is not in the bronze built from earlier landings.

    A null or non-integer id is kept with a null match_id, since null matches nothing.
    """
    before, after = _split_at_cutoff(spark, source_dir, cutoff)
    warehouse = Warehouse.for_source(spark, source_dir, f"before-{cutoff:%Y%m%dT%H%M%S}")
    load_landings(warehouse, before)
    keyed = after.select(*LANDING, payload_id(F.col("payload")).alias("match_id"))
    return keyed.join(warehouse.stored_ids(), "match_id", "left_anti").select(
        "file_name", "fetched_at", "match_id"
    )


def append_new_rows(spark: SparkSession, source_dir: str, cutoff: datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Append later landings to the bronze of earlier ones; one report row per later landing.

    The report comes from the load log, so a second run appends nothing and reports
    the same rows.
    """
    before, after = _split_at_cutoff(spark, source_dir, cutoff)
    warehouse = Warehouse.for_source(spark, source_dir, f"append-{cutoff:%Y%m%dT%H%M%S}")
    load_landings(warehouse, before)
    load_landings(warehouse, after)
    return warehouse.load_log().where(F.col("fetched_at") >= F.lit(cutoff)).select(
        "file_name", "fetched_at", "n_inserted", "rejected"
    )


def check_load_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing, the ids that reject it: null or non-integer ids, and repeated new ids."""
    records = read_match_records(spark, source_dir)
    empty = spark.createDataFrame([], "match_id bigint")
    now = now_utc()
    plan = plan_load(records, empty, now, new_batch_id(now))
    plan.release()
    return plan.offenders


def overwrite_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace `bronze_copy` with the bronze rows, forcing chosen column types; return it.

    Rows are counted before and after the write, and a mismatch fails the job.
    """
    warehouse = loaded_warehouse(spark, source_dir)
    overrides = {
        "match_id": "bigint",
        "utc_date": "string",
        "last_updated": "string",
        "loaded_at": "timestamp",
    }
    bronze = warehouse.bronze()
    typed = bronze.select(
        *[F.col(c).cast(overrides[c]).alias(c) if c in overrides else F.col(c) for c in BRONZE_COLUMNS]
    )
    before = typed.count()
    warehouse.overwrite("bronze_copy", typed)
    copy = warehouse.read("bronze_copy")
    after = copy.count()
    if before != after:
        raise RuntimeError(f"bronze_copy holds {after} rows, expected {before}")
    return copy


def partition_slice(spark: SparkSession, source_dir: str, league: str = "RGA", season: str = "2024") -> DataFrame:
    """Stored matches of one league and season, chosen by the file lineage columns."""
    bronze = loaded_warehouse(spark, source_dir).bronze()
    return bronze.where((F.col("file_league") == league) & (F.col("file_season") == season)).select(
        "match_id", "utc_date", "status", "matchday"
    )


# Staging views.


def stage_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).stage_matches


def stage_competitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).stage_competitions


def stage_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).stage_seasons


def stage_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).stage_teams


def stage_match_referees(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).stage_match_referees


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).date_bounds


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).date_spine


STAGING_VIEWS = [
    "stage_matches",
    "stage_competitions",
    "stage_seasons",
    "stage_teams",
    "stage_match_referees",
    "date_spine",
]


def publish_staging_views(warehouse: Warehouse) -> DataFrame:
    """Register the six staging views as SQL views over bronze; return (view_name, rows).

    The views are SQL text, analysed again on each query, so they read the bronze
    files present when queried.
    """
    spark = warehouse.spark
    publish_staging_sql_views(warehouse)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        for name in STAGING_VIEWS
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def build_staging_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the six staging views over bronze and report their row counts."""
    return publish_staging_views(loaded_warehouse(spark, source_dir))


# Marts.


def _write_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    warehouse = loaded_warehouse(spark, source_dir)
    m = Model(warehouse.bronze(with_fields=True), read_league_names(spark, source_dir))
    warehouse.overwrite(name, getattr(m, name))
    return warehouse.read(name)


def dim_league(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_mart(spark, source_dir, "dim_league")


def dim_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_mart(spark, source_dir, "dim_season")


def dim_team(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_mart(spark, source_dir, "dim_team")


def dim_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every team's names with their periods; return the written table."""
    warehouse = loaded_warehouse(spark, source_dir)
    warehouse.overwrite("dim_team_history", marts.dim_team_history(warehouse.bronze(with_fields=True)))
    return warehouse.read("dim_team_history")


def dim_referee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_mart(spark, source_dir, "dim_referee")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_mart(spark, source_dir, "dim_date")


def bridge_match_referee(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_mart(spark, source_dir, "bridge_match_referee")


def fact_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_mart(spark, source_dir, "fact_match")


def fact_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the match fact, then the standings computed from the written fact; return them."""
    warehouse = loaded_warehouse(spark, source_dir)
    m = Model(warehouse.bronze(with_fields=True), read_league_names(spark, source_dir))
    warehouse.overwrite("fact_match", m.fact_match)
    warehouse.overwrite("fact_standings", marts.fact_standings(warehouse.read("fact_match")))
    return warehouse.read("fact_standings")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all eight marts from bronze and the seed and publish them unchecked; return their row counts."""
    warehouse = loaded_warehouse(spark, source_dir)
    counts = marts.build_marts(warehouse, warehouse.bronze(with_fields=True), read_league_names(spark, source_dir))
    marts.publish_marts(warehouse)
    return counts


def build_checked_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the marts, but none that is built from a table whose checks failed; one row per table."""
    bronze = loaded_warehouse(spark, source_dir).bronze(with_fields=True)
    return checked_build.build_checked_warehouse(Warehouse.for_source(spark, source_dir), bronze, read_league_names(spark, source_dir))


def team_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    return built(spark, source_dir).team_sides


# Checks.


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.unique_keys(built(spark, source_dir))


def check_not_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.not_null_keys(built(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.orphan_keys(built(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.accepted_values(built(spark, source_dir))


def check_non_negative_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.negative_scores(built(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str, fail: bool = False) -> DataFrame:
    """The seventeen checks over the newest build; with `fail`, a failing check raises an error."""
    report = checks.quality_report(built(spark, source_dir))
    if fail:
        failed = [f"{r.check_name} {r.table_name}.{r.column_name}" for r in report.where(~F.col("passed")).collect()]
        if failed:
            raise RuntimeError(f"failed checks: {', '.join(failed)}")
    return report


def refresh_end_to_end(spark: SparkSession, source_dir: str, gate: bool = True) -> DataFrame:
    """Load new landings, publish staging views, build the marts, and publish them if their checks pass.

    Returns one row per step: stage, name, value, ok. With `gate` on, a failing check
    leaves the published marts as they were and reports them unpublished.
    """
    warehouse = Warehouse.for_source(spark, source_dir)
    loaded = load_landings(warehouse, read_match_records(spark, source_dir))
    load_rows = loaded.agg(
        F.count(F.lit(1)).alias("landings"),
        F.coalesce(F.sum("n_inserted"), F.lit(0)).alias("rows_inserted"),
        F.count_if("rejected").alias("landings_rejected"),
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("name"), F.col(k).cast("bigint").alias("value"))
                    for k in ("landings", "rows_inserted", "landings_rejected")
                ]
            )
        )
    ).select(F.lit("load").alias("stage"), "name", "value", F.lit(True).alias("ok"))
    m = marts.ensure_marts(warehouse, read_league_names(spark, source_dir))
    views = publish_staging_views(warehouse).select(
        F.lit("view").alias("stage"), F.col("view_name").alias("name"), "rows", F.lit(True).alias("ok")
    ).withColumnRenamed("rows", "value")
    report = checks.quality_report(m).checkpoint()
    check_rows = report.select(
        F.lit("check").alias("stage"),
        F.concat_ws(".", "check_name", "table_name", "column_name").alias("name"),
        F.col("failures").alias("value"),
        F.col("passed").alias("ok"),
    )
    passed = report.where(~F.col("passed")).isEmpty()
    if passed or not gate:
        marts.publish_marts(warehouse)
        publish = reduce(
            lambda a, b: a.unionByName(b),
            [
                getattr(m, name).agg(F.count(F.lit(1)).alias("value")).select(
                    F.lit("publish").alias("stage"), F.lit(name).alias("name"), "value", F.lit(True).alias("ok")
                )
                for name in marts.MART_NAMES
            ],
        )
    else:
        publish = spark.createDataFrame(
            [("publish", name, None, False) for name in marts.MART_NAMES], "stage string, name string, value bigint, ok boolean"
        )
    return load_rows.unionByName(views).unionByName(check_rows).unionByName(publish)


# Reports.


def season_final_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.season_final_table(built(spark, source_dir).team_sides)


def league_table_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.league_table_positions(loaded_warehouse(spark, source_dir).bronze(with_fields=True))


def standings_positions_by_matchday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.standings_positions_by_matchday(loaded_warehouse(spark, source_dir).bronze(with_fields=True))


def match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = loaded_warehouse(spark, source_dir).bronze(with_fields=True)
    return reports.match_report(bronze, read_league_names(spark, source_dir))


def team_season_record(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.team_season_record(built(spark, source_dir).fact_match)


def home_away_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.home_away_split(built(spark, source_dir).fact_match)


def referee_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.referee_workload(loaded_warehouse(spark, source_dir).bronze(with_fields=True))


def matches_per_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    m = built(spark, source_dir)
    return reports.matches_per_iso_week(m.fact_match, m.dim_date)


def standings_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    m = built(spark, source_dir)
    return reports.standings_invariants(m.fact_match, m.fact_standings)


def renamed_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.renamed_teams(built(spark, source_dir).dim_team)


def winner_score_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.winner_score_mismatch(built(spark, source_dir).fact_match)


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.head_to_head(built(spark, source_dir).fact_match)


def goals_by_matchday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.goals_by_matchday(built(spark, source_dir).fact_match)


def team_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.team_ratings(built(spark, source_dir).fact_match)


def team_form(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.team_form(built(spark, source_dir).team_sides)


# Current matches and corrections.


def latest_match_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every landing into the current-matches table; return the table."""
    warehouse = Warehouse.for_source(spark, source_dir)
    return current.merge_landings(warehouse, read_match_records(spark, source_dir))


def apply_match_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring stored matches up to date with later landings, within 30 days of their kickoff; return the corrected match fact."""
    return corrections.apply_corrections(loaded_warehouse(spark, source_dir), read_match_records(spark, source_dir))


def corrected_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return current.corrected_matches(read_match_records(spark, source_dir))


def rescheduled_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return current.rescheduled_matches(read_match_records(spark, source_dir))


def late_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return current.late_corrections(latest_match_versions(spark, source_dir))


# Profiling of the current files.


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.current_files(read_match_records(spark, source_dir))


def matches_by_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.matches_by_partition(_current(spark, source_dir))


def distinct_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.distinct_statuses(_current(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_profile(_current(spark, source_dir))


def referee_count_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.referee_count_share(_current(spark, source_dir))


def awarded_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.awarded_matches(_current(spark, source_dir))


def missing_half_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.missing_half_time(_current(spark, source_dir))


def preview_kickoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.preview_kickoffs(_current(spark, source_dir))


def update_lag_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.update_lag_percentile(_current(spark, source_dir))


def update_lag_by_league(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.update_lag_by_league(_current(spark, source_dir))


def approx_update_lag_by_league(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_update_lag_by_league(_current(spark, source_dir))


def envelope_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.envelope_summary(read_match_records(spark, source_dir))


def file_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.file_lineage(read_match_records(spark, source_dir))


def scan_flattened(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.scan_flattened(_current(spark, source_dir))


def row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows, current-file rows, distinct integer ids and stored bronze rows, in one row.

    The two sides are aggregated separately and stacked, so no join is needed.
    """
    records = read_match_records(spark, source_dir)
    latest = broadcast_if_small(records.groupBy("file_name").agg(F.max("fetched_at").alias("latest")))
    flagged = records.join(latest, "file_name").select(
        (F.col("fetched_at") == F.col("latest")).alias("is_current"),
        payload_id(F.col("payload")).alias("match_id"),
    )
    landed = flagged.agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if("is_current").alias("current_rows"),
        F.count_distinct("match_id").alias("distinct_ids"),
        F.lit(0).cast("bigint").alias("bronze_rows"),
    )
    stored = loaded_warehouse(spark, source_dir).bronze().agg(
        F.lit(0).cast("bigint").alias("landed_rows"),
        F.lit(0).cast("bigint").alias("current_rows"),
        F.lit(0).cast("bigint").alias("distinct_ids"),
        F.count(F.lit(1)).alias("bronze_rows"),
    )
    return landed.unionByName(stored).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("landed_rows", "current_rows", "distinct_ids", "bronze_rows")]
    )


def profile_match_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the current files and write their flattened wide table.

    Returns a long report: section, item, value — rows per partition, status
    counts, null shares, the 90th percentile update lag, referee-count shares and
    the rows written to `match_profile`.
    """
    warehouse = Warehouse.for_source(spark, source_dir)
    cur = _current(spark, source_dir)
    warehouse.overwrite("match_profile", profiling.scan_flattened(cur))
    written = warehouse.read("match_profile").agg(F.count(F.lit(1)).alias("n"))

    def section(name: str, df: DataFrame, item, value) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"), item.cast("string").alias("item"), value.cast("double").alias("value")
        )

    parts = [
        section(
            "matches_by_partition",
            profiling.matches_by_partition(cur),
            F.concat_ws("_", "file_league", "file_season"),
            F.col("n_matches"),
        ),
        section("status", profiling.distinct_statuses(cur), F.col("status"), F.col("n")),
        section("null_pct", profiling.null_profile(cur), F.col("column_name"), F.col("null_pct")),
        section("update_lag_p90_days", profiling.update_lag_percentile(cur), F.lit(None), F.col("p90_days")),
        section("referee_count_pct", profiling.referee_count_share(cur), F.col("n_referees"), F.col("pct")),
        section("rows_written", written, F.lit("match_profile"), F.col("n")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# Coverage.


def landing_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage.landing_inventory(read_landing_files(spark, source_dir))


def scan_competitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage.scan_competitions(read_competitions(spark, source_dir))


def available_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage.available_seasons(read_season_probes(spark, source_dir))


def seasons_in_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage.seasons_in_scope(available_seasons(spark, source_dir))


def plan_downloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage.plan_downloads(seasons_in_scope(spark, source_dir), read_landing_files(spark, source_dir))


def missing_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage.missing_partitions(read_competitions(spark, source_dir), read_landing_files(spark, source_dir))


# Export.


def export_match_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write bronze as one JSON envelope per league and season plus the manifest; read them back."""
    from touchline.plans import export

    warehouse = loaded_warehouse(spark, source_dir)
    out_dir = warehouse.path("export")
    export.export_match_files(
        warehouse.bronze(), coverage.available_seasons(read_season_probes(spark, source_dir)), out_dir
    )
    return export.read_exported_envelopes(spark, out_dir)


def landing_history_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and update lag over all landings, from profiles taken once per landing."""
    warehouse = Warehouse.for_source(spark, source_dir)
    return history.history_report(history.profile_landings(warehouse, read_match_records(spark, source_dir)))


def source_field_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field and JSON type that the source has sent, with its first and last fetch."""
    return source_fields.source_field_catalogue(read_match_records(spark, source_dir))


def referee_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referees probably listed under two ids."""
    return referees.referee_duplicates(model(spark, source_dir).bridge_match_referee)


def fixture_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected goals and result chances of every match still to play."""
    return forecasts.fixture_forecasts(loaded_warehouse(spark, source_dir).bronze(with_fields=True))
