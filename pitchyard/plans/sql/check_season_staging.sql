-- Per run, the four season checks on staged seasons.
WITH s AS (
  SELECT DISTINCT run_ts, m.season.id AS season_id, m.competition.id AS competition_id,
         CASE WHEN ltrim(m.season.winner) LIKE '{%' THEN json_extract_string(m.season.winner, '$.name')
              ELSE m.season.winner END AS winner_name,
         m.season.startDate AS start_date, m.season.endDate AS end_date,
         CASE WHEN regexp_replace(split_part(object_path, '/', -1), '\.json$', '') = 'CL_matches' THEN NULL
              ELSE m.season.currentMatchday END AS current_matchday,
         resultSet.played AS matches_played, resultSet.count - resultSet.played AS matches_remaining,
         resultSet.count AS matches_total,
         CASE WHEN resultSet.count - resultSet.played = 0 THEN 'FINISHED' ELSE 'ONGOING' END AS status
  FROM (SELECT *, unnest(matches) AS m FROM match_envelopes)
), runs AS (SELECT DISTINCT run_ts FROM match_envelopes)
SELECT timezone('UTC', runs.run_ts) AS run_ts, 'season_id' AS column_name, 'unique' AS check_name,
       (SELECT count(*) FROM (SELECT season_id FROM s WHERE s.run_ts = runs.run_ts AND season_id IS NOT NULL
                              GROUP BY season_id HAVING count(*) > 1)) AS failures
FROM runs
UNION ALL SELECT timezone('UTC', runs.run_ts), 'season_id', 'not_null', (SELECT count(*) FROM s WHERE s.run_ts = runs.run_ts AND season_id IS NULL) FROM runs
UNION ALL SELECT timezone('UTC', runs.run_ts), 'competition_id', 'not_null', (SELECT count(*) FROM s WHERE s.run_ts = runs.run_ts AND competition_id IS NULL) FROM runs
UNION ALL SELECT timezone('UTC', runs.run_ts), 'matches_total', 'not_null', (SELECT count(*) FROM s WHERE s.run_ts = runs.run_ts AND matches_total IS NULL) FROM runs
