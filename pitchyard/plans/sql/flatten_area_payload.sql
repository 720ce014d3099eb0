-- One row per area of every payload row, repeated payloads included.
SELECT p.payload_id,
       timezone('UTC', p.fetched_at) AS fetched_at,
       a.id AS area_id, a.name, a.flag, a.parentArea AS location
FROM (SELECT *, unnest(areas) AS a FROM area_payloads) p
