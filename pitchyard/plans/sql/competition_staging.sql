-- Per run, distinct competitions: identity from the line, area from each record.
SELECT DISTINCT timezone('UTC', run_ts) AS run_ts,
       competition.id AS competition_id,
       m.area.id AS area_id,
       competition.name AS name, competition.type AS type, competition.emblem AS emblem
FROM (SELECT *, unnest(matches) AS m FROM match_envelopes)
