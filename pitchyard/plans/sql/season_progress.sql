-- Remaining matches and status per run, source and reported totals.
SELECT DISTINCT timezone('UTC', run_ts) AS run_ts,
       regexp_replace(split_part(object_path, '/', -1), '\.json$', '') AS source_name,
       resultSet.count AS matches_total,
       resultSet.played AS matches_played,
       resultSet.count - resultSet.played AS matches_remaining,
       CASE WHEN resultSet.count - resultSet.played = 0 THEN 'FINISHED' ELSE 'ONGOING' END AS status
FROM match_envelopes
