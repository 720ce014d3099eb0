-- Reported against delivered matches of every feed and run.
WITH lines AS (
  SELECT run_ts, regexp_replace(split_part(object_path, '/', -1), '\.json$', '') AS source_name,
         resultSet.count AS reported, matches
  FROM match_envelopes
), delivered AS (
  SELECT run_ts, source_name, count(DISTINCT x.id) AS delivered
  FROM (SELECT run_ts, source_name, unnest(matches) AS x FROM lines)
  GROUP BY run_ts, source_name
), reported AS (
  SELECT run_ts, source_name, max(reported) AS reported FROM lines GROUP BY run_ts, source_name
)
SELECT timezone('UTC', r.run_ts) AS run_ts, r.source_name, r.reported, coalesce(d.delivered, 0) AS delivered,
       r.reported - coalesce(d.delivered, 0) AS missing
FROM reported r LEFT JOIN delivered d ON d.run_ts = r.run_ts AND d.source_name = r.source_name
