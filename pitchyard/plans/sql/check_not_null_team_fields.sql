-- Per run, staged team rows missing an id, area or name.
WITH known AS (
  SELECT competition.id AS competition_id, min(run_ts) AS first_run_ts
  FROM match_envelopes WHERE len(matches) > 0 AND competition.id IS NOT NULL GROUP BY 1
), teams AS (SELECT run_ts, competition.id AS competition_id, unnest(teams) AS t FROM team_envelopes),
s AS (
  SELECT DISTINCT run_ts, t.id AS team_id, t.area.id AS area_id, t.name, t.crest, t.clubColors, t.founded, t.website,
         nullif(regexp_replace(replace(t.address, 'null', ''),
                               '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS address, t.venue
  FROM teams WHERE EXISTS (SELECT 1 FROM known k WHERE k.competition_id = teams.competition_id
                           AND k.first_run_ts <= teams.run_ts)
), runs AS (SELECT DISTINCT run_ts FROM team_envelopes)
SELECT timezone('UTC', runs.run_ts) AS run_ts, 'team_id' AS column_name,
       (SELECT count(*) FROM s WHERE s.run_ts = runs.run_ts AND team_id IS NULL) AS failures FROM runs
UNION ALL SELECT timezone('UTC', runs.run_ts), 'area_id', (SELECT count(*) FROM s WHERE s.run_ts = runs.run_ts AND area_id IS NULL) FROM runs
UNION ALL SELECT timezone('UTC', runs.run_ts), 'name', (SELECT count(*) FROM s WHERE s.run_ts = runs.run_ts AND name IS NULL) FROM runs
