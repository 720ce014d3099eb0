-- Home or away teams that went from NULL to known since the previous run.
WITH r AS (SELECT DISTINCT run_ts, m.id AS match_id, m.homeTeam.id AS home, m.awayTeam.id AS away
           FROM (SELECT run_ts, unnest(matches) AS m FROM match_envelopes) WHERE m.id IS NOT NULL),
p AS (SELECT DISTINCT x.match_id, x.run_ts,
             (SELECT max(y.run_ts) FROM r y WHERE y.match_id = x.match_id AND y.run_ts < x.run_ts) AS prev
      FROM r x),
pairs AS (SELECT n.match_id, p.prev, n.run_ts, o.home AS oh, o.away AS oa, n.home AS nh, n.away AS na
          FROM r n JOIN p ON p.match_id = n.match_id AND p.run_ts = n.run_ts
          JOIN r o ON o.match_id = n.match_id AND o.run_ts = p.prev)
SELECT DISTINCT match_id, timezone('UTC', prev) AS previous_run_ts, timezone('UTC', run_ts) AS run_ts,
       'home' AS side, nh AS team_id FROM pairs WHERE oh IS NULL AND nh IS NOT NULL
UNION
SELECT DISTINCT match_id, timezone('UTC', prev), timezone('UTC', run_ts), 'away', na
FROM pairs WHERE oa IS NULL AND na IS NOT NULL
