"""Reference SQL (DuckDB dialect) for the landing-coverage queries, used in tests."""

LANDING_INVENTORY_SQL = """
SELECT DISTINCT file_name, landed_at, round_even(size_bytes / 1024.0, 1) AS size_kb FROM landing_files"""

SCAN_COMPETITIONS_SQL = "SELECT competition_id, code, name, area.name AS area_name FROM competitions"

AVAILABLE_SEASONS_SQL = """
SELECT league_code,
       coalesce(list_sort(list_distinct(list(season_year) FILTER (WHERE http_status = 200)), 'DESC'),
                []::INTEGER[]) AS seasons
FROM season_probes GROUP BY league_code"""

SEASONS_IN_SCOPE_SQL = """
SELECT DISTINCT league_code, season_year FROM season_probes
WHERE http_status = 200 AND season_year IN (2023, 2024, 2025)"""

PLAN_DOWNLOADS_SQL = """
WITH s AS (
  SELECT DISTINCT league_code, season_year FROM season_probes
  WHERE http_status = 200 AND season_year IN (2023, 2024, 2025)
)
SELECT league_code, season_year FROM s
WHERE league_code || '_' || season_year || '.json' NOT IN (SELECT file_name FROM landing_files)"""

MISSING_PARTITIONS_SQL = """
WITH grid AS (
  SELECT DISTINCT c.code AS league_code, y.season_year
  FROM competitions c, (VALUES (2023), (2024), (2025)) y(season_year)
  WHERE c.type = 'LEAGUE' AND c.code IS NOT NULL
)
SELECT league_code, season_year FROM grid
WHERE league_code || '_' || season_year || '.json' NOT IN (SELECT file_name FROM landing_files)"""
