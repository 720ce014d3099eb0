-- Envelope ids that landed more than once, per endpoint.
SELECT endpoint, envelope_id, count(*) AS copies,
       timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at
FROM (SELECT 'matches' AS endpoint, envelope_id, landed_at FROM match_envelopes
      UNION ALL SELECT 'teams', envelope_id, landed_at FROM team_envelopes)
GROUP BY 1, 2 HAVING count(*) > 1
