-- The open version of every team.
WITH known AS (
  SELECT competition.id AS competition_id, min(run_ts) AS first_run_ts
  FROM match_envelopes WHERE len(matches) > 0 AND competition.id IS NOT NULL GROUP BY 1
), team_rows AS (SELECT run_ts, competition.id AS competition_id, unnest(teams) AS t FROM team_envelopes),
staged AS (
  SELECT DISTINCT run_ts, t.id AS team_id, t.area.id AS area_id, t.name AS name, t.crest AS emblem,
         t.clubColors AS colors, t.founded AS foundation_year, t.website AS website,
         nullif(regexp_replace(replace(t.address, 'null', ''),
                               '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS address,
         t.venue AS stadion
  FROM team_rows
  WHERE EXISTS (SELECT 1 FROM known k WHERE k.competition_id = team_rows.competition_id
                AND k.first_run_ts <= team_rows.run_ts)
), usable AS (
  SELECT * FROM staged WHERE team_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY run_ts, team_id) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1
            OR (lag(name) OVER w) IS DISTINCT FROM name OR (lag(emblem) OVER w) IS DISTINCT FROM emblem
            OR (lag(colors) OVER w) IS DISTINCT FROM colors OR (lag(website) OVER w) IS DISTINCT FROM website
            OR (lag(address) OVER w) IS DISTINCT FROM address OR (lag(stadion) OVER w) IS DISTINCT FROM stadion
            OR (lag(area_id) OVER w) IS DISTINCT FROM area_id AS starts
  FROM usable WINDOW w AS (PARTITION BY team_id ORDER BY run_ts)
), history AS (
  SELECT team_id, area_id, name, emblem, colors, foundation_year, website, address, stadion,
         md5(CAST(team_id AS VARCHAR) || '|' || strftime(timezone('UTC', run_ts), '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
         timezone('UTC', run_ts) AS modified_date, timezone('UTC', run_ts) AS start_date,
         timezone('UTC', lead(run_ts) OVER (PARTITION BY team_id ORDER BY run_ts)) AS end_date
  FROM marked WHERE starts
)
SELECT * FROM history WHERE end_date IS NULL
