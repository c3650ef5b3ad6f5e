"""Reference SQL (DuckDB dialect) for the bronze load, used to test the Spark jobs.

It walks the landings one at a time, in order, with a recursive query that
carries the list of accepted landings: an independent statement of the load
rules that the set-based Spark plan must agree with. Queries over bronze start
with `BRONZE_CTE` and select from `bronze`.
"""

# Integer reading of a JSON text leaf: optional minus sign and digits, else null.
def int_sql(text: str, data_type: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {data_type}) END)"


BRONZE_CTE = f"""
WITH RECURSIVE
recs AS (
  SELECT file_name, fetched_at, payload,
         {int_sql("json_extract_string(payload, '$.id')")} AS match_id
  FROM match_records
),
landings AS (
  SELECT file_name, fetched_at,
         row_number() OVER (ORDER BY fetched_at, file_name) AS ord,
         bool_or(match_id IS NULL) AS bad
  FROM recs GROUP BY file_name, fetched_at
),
keyed AS (SELECT r.*, l.ord FROM recs r JOIN landings l USING (file_name, fetched_at)),
carried AS (
  SELECT ord, match_id, count(*) AS n FROM keyed WHERE match_id IS NOT NULL GROUP BY ord, match_id
),
holders AS (
  SELECT d.ord, d.match_id, list(c.ord) FILTER (WHERE c.ord IS NOT NULL) AS earlier
  FROM carried d LEFT JOIN carried c ON c.match_id = d.match_id AND c.ord < d.ord
  WHERE d.n > 1 GROUP BY d.ord, d.match_id
),
steps AS (
  SELECT l.ord, l.bad, coalesce(h.needs, []) AS needs
  FROM landings l
  LEFT JOIN (SELECT ord, list(coalesce(earlier, [])) AS needs FROM holders GROUP BY ord) h USING (ord)
),
walk(ord, accepted) AS (
  SELECT 0::BIGINT, []::BIGINT[]
  UNION ALL
  SELECT s.ord,
         CASE WHEN NOT s.bad
                   AND len(list_filter(s.needs, lambda e: len(list_intersect(e, w.accepted)) = 0)) = 0
              THEN list_append(w.accepted, s.ord) ELSE w.accepted END
  FROM walk w JOIN steps s ON s.ord = w.ord + 1
),
accepted AS (SELECT unnest(accepted) AS ord FROM (SELECT accepted FROM walk ORDER BY ord DESC LIMIT 1)),
firsts AS (
  SELECT k.*, row_number() OVER (PARTITION BY match_id ORDER BY ord) AS rn
  FROM keyed k WHERE match_id IS NOT NULL AND ord IN (SELECT ord FROM accepted)
),
bronze AS (
  SELECT match_id,
         json_extract_string(payload, '$.utcDate') AS utc_date,
         {int_sql("json_extract_string(payload, '$.matchday')", "INTEGER")} AS matchday,
         {int_sql("json_extract_string(payload, '$.homeTeam.id')")} AS home_team_id,
         {int_sql("json_extract_string(payload, '$.awayTeam.id')")} AS away_team_id,
         json_extract_string(payload, '$.lastUpdated') AS last_updated,
         json_extract_string(payload, '$.status') AS status,
         split_part(regexp_replace(file_name, '\\.json$', ''), '_', 1) AS file_league,
         split_part(regexp_replace(file_name, '\\.json$', ''), '_', 2) AS file_season,
         payload
  FROM firsts WHERE rn = 1
)
"""

BRONZE_MATCHES_SQL = BRONZE_CTE + "SELECT * FROM bronze"

LOAD_REPORT_SQL = BRONZE_CTE.rstrip() + """,
inserted AS (SELECT ord, count(*) AS n FROM firsts WHERE rn = 1 GROUP BY ord)
SELECT l.file_name, l.fetched_at, CAST(coalesce(i.n, 0) AS BIGINT) AS n_inserted,
       l.ord NOT IN (SELECT ord FROM accepted) AS rejected
FROM landings l LEFT JOIN inserted i USING (ord)"""
