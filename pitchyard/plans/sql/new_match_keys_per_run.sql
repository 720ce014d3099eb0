-- Match ids of a run that no earlier run reported.
WITH k AS (SELECT DISTINCT run_ts, m.id AS match_id
           FROM (SELECT run_ts, unnest(matches) AS m FROM match_envelopes) WHERE m.id IS NOT NULL)
SELECT timezone('UTC', a.run_ts) AS run_ts, a.match_id FROM k a
WHERE NOT EXISTS (SELECT 1 FROM k b WHERE b.match_id = a.match_id AND b.run_ts < a.run_ts)
