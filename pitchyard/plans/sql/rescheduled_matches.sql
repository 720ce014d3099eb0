-- Matches whose kickoff moved since the previous run that reported them.
WITH r AS (SELECT DISTINCT run_ts, m.id AS match_id, m.utcDate AS k
           FROM (SELECT run_ts, unnest(matches) AS m FROM match_envelopes) WHERE m.id IS NOT NULL),
p AS (SELECT DISTINCT x.match_id, x.run_ts,
             (SELECT max(y.run_ts) FROM r y WHERE y.match_id = x.match_id AND y.run_ts < x.run_ts) AS prev
      FROM r x)
SELECT DISTINCT n.match_id, timezone('UTC', p.prev) AS previous_run_ts, timezone('UTC', n.run_ts) AS run_ts,
       timezone('UTC', o.k) AS old_kickoff, timezone('UTC', n.k) AS new_kickoff,
       (epoch_us(n.k) - epoch_us(o.k)) / 3600000000.0 AS shift_hours
FROM r n JOIN p ON p.match_id = n.match_id AND p.run_ts = n.run_ts
JOIN r o ON o.match_id = n.match_id AND o.run_ts = p.prev
WHERE o.k IS NOT NULL AND n.k IS NOT NULL AND o.k <> n.k
