-- Per run, competitions staged more than once, with their number of areas.
WITH s AS (
  SELECT DISTINCT run_ts, competition.id AS competition_id, m.area.id AS area_id,
         competition.name AS name, competition.type AS type, competition.emblem AS emblem
  FROM (SELECT *, unnest(matches) AS m FROM match_envelopes)
)
SELECT timezone('UTC', run_ts) AS run_ts, competition_id, count(*) AS staged_rows, count(DISTINCT area_id) AS areas
FROM s WHERE competition_id IS NOT NULL
GROUP BY run_ts, competition_id HAVING count(*) > 1
