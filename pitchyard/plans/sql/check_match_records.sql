-- Per run, the five match key checks on distinct match records.
WITH s AS (
  SELECT DISTINCT run_ts, regexp_replace(split_part(object_path, '/', -1), '\.json$', '') AS source_name,
         m.id AS match_id, m.utcDate, m.status, m.matchday, m.stage, m."group", m.area.id AS area_id,
         competition.id AS competition_id, m.season.id AS season_id, m.homeTeam.id, m.awayTeam.id,
         m.score.halfTime.home AS hh, m.score.halfTime.away AS ha, m.score.fullTime.home AS fh,
         m.score.fullTime.away AS fa, m.score.winner AS w, m.score.duration AS d
  FROM (SELECT *, unnest(matches) AS m FROM match_envelopes)
), runs AS (SELECT DISTINCT run_ts FROM match_envelopes)
SELECT timezone('UTC', runs.run_ts) AS run_ts, 'match_id' AS column_name, 'unique' AS check_name,
       (SELECT count(*) FROM (SELECT match_id FROM s WHERE s.run_ts = runs.run_ts AND match_id IS NOT NULL
                              GROUP BY match_id HAVING count(*) > 1)) AS failures
FROM runs
UNION ALL SELECT timezone('UTC', runs.run_ts), 'match_id', 'not_null', (SELECT count(*) FROM s WHERE s.run_ts = runs.run_ts AND match_id IS NULL) FROM runs
UNION ALL SELECT timezone('UTC', runs.run_ts), 'competition_id', 'not_null', (SELECT count(*) FROM s WHERE s.run_ts = runs.run_ts AND competition_id IS NULL) FROM runs
UNION ALL SELECT timezone('UTC', runs.run_ts), 'season_id', 'not_null', (SELECT count(*) FROM s WHERE s.run_ts = runs.run_ts AND season_id IS NULL) FROM runs
UNION ALL SELECT timezone('UTC', runs.run_ts), 'area_id', 'not_null', (SELECT count(*) FROM s WHERE s.run_ts = runs.run_ts AND area_id IS NULL) FROM runs
