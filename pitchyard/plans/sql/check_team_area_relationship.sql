-- Per run, staged teams whose area is not in the area dimension of the latest passing payload before the run.
WITH known AS (
  SELECT competition.id AS competition_id, min(run_ts) AS first_run_ts
  FROM match_envelopes WHERE len(matches) > 0 AND competition.id IS NOT NULL GROUP BY 1
), team_rows AS (SELECT run_ts, competition.id AS competition_id, unnest(teams) AS t FROM team_envelopes),
staged AS (
  SELECT DISTINCT run_ts, t.id AS team_id, t.area.id AS area_id
  FROM team_rows
  WHERE EXISTS (SELECT 1 FROM known k WHERE k.competition_id = team_rows.competition_id
                AND k.first_run_ts <= team_rows.run_ts)
), p AS (SELECT DISTINCT ON (payload_id) payload_id, fetched_at, areas FROM area_payloads),
a AS (SELECT payload_id, x.id AS area_id, x.name AS name FROM (SELECT payload_id, unnest(areas) AS x FROM p)),
bad AS (SELECT payload_id FROM a GROUP BY payload_id
        HAVING count_if(area_id IS NULL) > 0 OR count_if(name IS NULL) > 0
            OR count(area_id) > count(DISTINCT area_id) OR count(name) > count(DISTINCT name)),
good AS (SELECT payload_id, fetched_at FROM p WHERE payload_id NOT IN (SELECT payload_id FROM bad)),
runs AS (SELECT DISTINCT run_ts FROM staged),
chosen AS (SELECT r.run_ts, arg_max(g.payload_id, struct_pack(f := g.fetched_at, p := g.payload_id)) AS payload_id
           FROM runs r JOIN good g ON g.fetched_at < r.run_ts GROUP BY r.run_ts)
SELECT DISTINCT timezone('UTC', s.run_ts) AS run_ts, s.team_id, s.area_id
FROM staged s LEFT JOIN chosen c ON c.run_ts = s.run_ts
WHERE s.area_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.payload_id = c.payload_id AND a.area_id = s.area_id)
