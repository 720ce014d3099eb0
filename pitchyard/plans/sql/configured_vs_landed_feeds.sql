-- Configured leagues against leagues whose match feeds landed.
WITH c AS (SELECT DISTINCT value AS league FROM feed_config WHERE list_name = 'leagues'),
l AS (
  SELECT left(s, length(s) - 8) AS league, count(DISTINCT run_ts) AS runs_landed, max(run_ts) AS last_run_ts
  FROM (SELECT regexp_replace(split_part(object_path, '/', -1), '\.json$', '') AS s, run_ts FROM match_envelopes)
  WHERE s LIKE '%\_matches' ESCAPE '\'
  GROUP BY 1
)
SELECT coalesce(c.league, l.league) AS league, c.league IS NOT NULL AS configured,
       coalesce(l.runs_landed, 0) AS runs_landed, timezone('UTC', l.last_run_ts) AS last_run_ts
FROM c FULL OUTER JOIN l ON c.league = l.league
