-- Calendar keys held by more than one distinct kickoff instant.
WITH k AS (
  SELECT DISTINCT timezone('UTC', m.utcDate) AS ts
  FROM (SELECT unnest(matches) AS m FROM match_envelopes)
  WHERE m.utcDate IS NOT NULL
)
SELECT CAST(strftime(ts, '%Y%m%d%H%M%S') AS BIGINT) AS datetime_id,
       count(*) AS instants, min(ts) AS first_instant, max(ts) AS last_instant
FROM k GROUP BY 1 HAVING count(*) > 1
