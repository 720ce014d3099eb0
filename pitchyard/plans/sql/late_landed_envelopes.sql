-- Lines whose earliest landing is at or after the next run of the same table started.
WITH l AS (
  SELECT 'matches' AS endpoint, envelope_id, run_ts, object_path, landed_at FROM match_envelopes
  UNION ALL SELECT 'teams', envelope_id, run_ts, object_path, landed_at FROM team_envelopes
), g AS (
  SELECT endpoint, envelope_id, any_value(run_ts) AS run_ts, any_value(object_path) AS object_path,
         min(landed_at) AS landed_at
  FROM l GROUP BY 1, 2
), nxt AS (
  SELECT endpoint, run_ts, lead(run_ts) OVER (PARTITION BY endpoint ORDER BY run_ts) AS next_run_ts
  FROM (SELECT DISTINCT endpoint, run_ts FROM l)
)
SELECT g.endpoint, g.envelope_id,
       regexp_replace(split_part(g.object_path, '/', -1), '\.json$', '') AS source_name,
       timezone('UTC', g.run_ts) AS run_ts, timezone('UTC', n.next_run_ts) AS next_run_ts,
       timezone('UTC', g.landed_at) AS landed_at
FROM g JOIN nxt n USING (endpoint, run_ts)
WHERE n.next_run_ts IS NOT NULL AND g.landed_at >= n.next_run_ts
