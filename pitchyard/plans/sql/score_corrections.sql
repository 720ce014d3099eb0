-- Finished matches whose full-time score differs from the previous run that reported them.
WITH r AS (SELECT DISTINCT run_ts, m.id AS match_id, m.status AS status,
                  m.score.fullTime.home AS h, m.score.fullTime.away AS a
           FROM (SELECT run_ts, unnest(matches) AS m FROM match_envelopes) WHERE m.id IS NOT NULL),
p AS (SELECT DISTINCT x.match_id, x.run_ts,
             (SELECT max(y.run_ts) FROM r y WHERE y.match_id = x.match_id AND y.run_ts < x.run_ts) AS prev
      FROM r x)
SELECT DISTINCT n.match_id, timezone('UTC', p.prev) AS previous_run_ts, timezone('UTC', n.run_ts) AS run_ts,
       o.h AS old_home_goals, o.a AS old_away_goals, n.h AS new_home_goals, n.a AS new_away_goals
FROM r n JOIN p ON p.match_id = n.match_id AND p.run_ts = n.run_ts
JOIN r o ON o.match_id = n.match_id AND o.run_ts = p.prev
WHERE o.status = 'FINISHED' AND n.status = 'FINISHED'
  AND (o.h IS DISTINCT FROM n.h OR o.a IS DISTINCT FROM n.a)
