-- Sources routed to the match or team models by name suffix, with their number of runs.
WITH s AS (
  SELECT regexp_replace(split_part(object_path, '/', -1), '\.json$', '') AS source_name, run_ts
  FROM (SELECT object_path, run_ts FROM match_envelopes UNION ALL SELECT object_path, run_ts FROM team_envelopes)
)
SELECT source_name,
       CASE WHEN source_name LIKE '%\_matches' ESCAPE '\' THEN left(source_name, length(source_name) - 8)
            ELSE left(source_name, length(source_name) - 6) END AS league,
       CASE WHEN source_name LIKE '%\_matches' ESCAPE '\' THEN 'matches' ELSE 'teams' END AS model,
       count(DISTINCT run_ts) AS runs
FROM s
WHERE source_name LIKE '%\_matches' ESCAPE '\' OR source_name LIKE '%\_teams' ESCAPE '\'
GROUP BY 1, 2, 3
