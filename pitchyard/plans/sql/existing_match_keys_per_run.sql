-- Match ids of a run already reported earlier, with the latest earlier run.
WITH k AS (SELECT DISTINCT run_ts, m.id AS match_id
           FROM (SELECT run_ts, unnest(matches) AS m FROM match_envelopes) WHERE m.id IS NOT NULL)
SELECT timezone('UTC', a.run_ts) AS run_ts, a.match_id, timezone('UTC', max(b.run_ts)) AS previous_run_ts
FROM k a JOIN k b ON b.match_id = a.match_id AND b.run_ts < a.run_ts
GROUP BY a.run_ts, a.match_id
