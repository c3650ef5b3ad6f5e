"""The reference SQL of each query, and a helper that compares a job with it.

The SQL is DuckDB's dialect over the landed tables registered as views under
their own names. It is a test aid: jobs never run it.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

from touchline.plans import bronze_sql, coverage_sql, current_sql, model_sql, profiling_sql

LANDED_TABLES = ("match_records", "landing_files", "competitions", "season_probes", "league_names")

REFERENCE_SQL: dict[str, str] = {
    "load_report": bronze_sql.LOAD_REPORT_SQL,
    "stage_matches": model_sql.STAGE_MATCHES_SQL,
    "stage_competitions": model_sql.STAGE_COMPETITIONS_SQL,
    "stage_seasons": model_sql.STAGE_SEASONS_SQL,
    "stage_teams": model_sql.STAGE_TEAMS_SQL,
    "stage_match_referees": model_sql.STAGE_MATCH_REFEREES_SQL,
    "date_bounds": model_sql.DATE_BOUNDS_SQL,
    "date_spine": model_sql.DATE_SPINE_SQL,
    "dim_league": model_sql.DIM_LEAGUE_SQL,
    "dim_season": model_sql.DIM_SEASON_SQL,
    "dim_team": model_sql.DIM_TEAM_SQL,
    "dim_team_history": model_sql.DIM_TEAM_HISTORY_SQL,
    "dim_referee": model_sql.DIM_REFEREE_SQL,
    "dim_date": model_sql.DIM_DATE_SQL,
    "bridge_match_referee": model_sql.BRIDGE_MATCH_REFEREE_SQL,
    "fact_match": model_sql.FACT_MATCH_SQL,
    "team_sides": model_sql.TEAM_SIDES_SQL,
    "fact_standings": model_sql.FACT_STANDINGS_SQL,
    "season_final_table": model_sql.SEASON_FINAL_TABLE_SQL,
    "league_table_positions": model_sql.LEAGUE_TABLE_POSITIONS_SQL,
    "standings_positions_by_matchday": model_sql.STANDINGS_POSITIONS_BY_MATCHDAY_SQL,
    "match_report": model_sql.MATCH_REPORT_SQL,
    "team_season_record": model_sql.TEAM_SEASON_RECORD_SQL,
    "home_away_split": model_sql.HOME_AWAY_SPLIT_SQL,
    "referee_workload": model_sql.REFEREE_WORKLOAD_SQL,
    "matches_per_iso_week": model_sql.MATCHES_PER_ISO_WEEK_SQL,
    "standings_invariants": model_sql.STANDINGS_INVARIANTS_SQL,
    "renamed_teams": model_sql.RENAMED_TEAMS_SQL,
    "winner_score_mismatch": model_sql.WINNER_SCORE_MISMATCH_SQL,
    "check_unique_keys": model_sql.CHECK_UNIQUE_KEYS_SQL,
    "check_not_null_keys": model_sql.CHECK_NOT_NULL_KEYS_SQL,
    "check_relationships": model_sql.CHECK_RELATIONSHIPS_SQL,
    "check_accepted_values": model_sql.CHECK_ACCEPTED_VALUES_SQL,
    "check_non_negative_scores": model_sql.CHECK_NON_NEGATIVE_SCORES_SQL,
    "quality_report": model_sql.QUALITY_REPORT_SQL,
    "build_checked_warehouse": model_sql.BUILD_CHECKED_WAREHOUSE_SQL,
    "row_count_reconciliation": model_sql.ROW_COUNT_RECONCILIATION_SQL,
    "partition_slice": model_sql.PARTITION_SLICE_SQL,
    "export_match_files": model_sql.EXPORT_MATCH_FILES_SQL,
    "head_to_head": model_sql.HEAD_TO_HEAD_SQL,
    "team_form": model_sql.TEAM_FORM_SQL,
    "referee_duplicates": model_sql.REFEREE_DUPLICATES_SQL,
    "goals_by_matchday": model_sql.GOALS_BY_MATCHDAY_SQL,
    "matches_by_partition": profiling_sql.MATCHES_BY_PARTITION_SQL,
    "distinct_statuses": profiling_sql.DISTINCT_STATUSES_SQL,
    "update_lag_percentile": profiling_sql.UPDATE_LAG_PERCENTILE_SQL,
    "update_lag_by_league": profiling_sql.UPDATE_LAG_BY_LEAGUE_SQL,
    "referee_count_share": profiling_sql.REFEREE_COUNT_SHARE_SQL,
    "awarded_matches": profiling_sql.AWARDED_MATCHES_SQL,
    "missing_half_time": profiling_sql.MISSING_HALF_TIME_SQL,
    "preview_kickoffs": profiling_sql.PREVIEW_KICKOFFS_SQL,
    "envelope_summary": profiling_sql.ENVELOPE_SUMMARY_SQL,
    "file_lineage": profiling_sql.FILE_LINEAGE_SQL,
    "landing_inventory": coverage_sql.LANDING_INVENTORY_SQL,
    "scan_competitions": coverage_sql.SCAN_COMPETITIONS_SQL,
    "available_seasons": coverage_sql.AVAILABLE_SEASONS_SQL,
    "seasons_in_scope": coverage_sql.SEASONS_IN_SCOPE_SQL,
    "plan_downloads": coverage_sql.PLAN_DOWNLOADS_SQL,
    "missing_partitions": coverage_sql.MISSING_PARTITIONS_SQL,
    "latest_match_versions": current_sql.LATEST_MATCH_VERSIONS_SQL,
    "apply_match_corrections": current_sql.APPLY_MATCH_CORRECTIONS_SQL,
    "late_corrections": current_sql.LATE_CORRECTIONS_SQL,
    "rescheduled_matches": current_sql.RESCHEDULED_MATCHES_SQL,
}


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized_rows(rows) -> list[tuple]:
    """Rows as comparable tuples, in a canonical order."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def reference_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL with DuckDB over the landed tables of `tables_dir`."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, normalized_rows(result.fetchall())
