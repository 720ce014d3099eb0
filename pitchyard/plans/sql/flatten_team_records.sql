-- One flat row per team record, renamed to the team dimension, address cleaned.
SELECT e.envelope_id,
       timezone('UTC', e.run_ts) AS run_ts,
       regexp_replace(split_part(e.object_path, '/', -1), '\.json$', '') AS source_name,
       e.competition.id AS competition_id,
       t.id AS team_id,
       t.area.id AS area_id,
       t.name,
       t.crest AS emblem,
       t.clubColors AS colors,
       t.founded AS foundation_year,
       t.website,
       nullif(regexp_replace(replace(t.address, 'null', ''),
                             '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS address,
       t.venue AS stadion
FROM (SELECT *, unnest(teams) AS t FROM team_envelopes) e
