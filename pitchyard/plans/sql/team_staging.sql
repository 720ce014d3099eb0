-- Per run, distinct teams of competitions that had a match record by then.
WITH known AS (
  SELECT competition.id AS competition_id, min(run_ts) AS first_run_ts
  FROM match_envelopes
  WHERE len(matches) > 0 AND competition.id IS NOT NULL
  GROUP BY 1
), teams AS (
  SELECT run_ts, competition.id AS competition_id, unnest(teams) AS t FROM team_envelopes
)
SELECT DISTINCT timezone('UTC', run_ts) AS run_ts,
       t.id AS team_id, t.area.id AS area_id, t.name, t.crest AS emblem, t.clubColors AS colors,
       t.founded AS foundation_year, t.website,
       nullif(regexp_replace(replace(t.address, 'null', ''),
                             '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS address,
       t.venue AS stadion
FROM teams
WHERE EXISTS (SELECT 1 FROM known k
              WHERE k.competition_id = teams.competition_id AND k.first_run_ts <= teams.run_ts)
