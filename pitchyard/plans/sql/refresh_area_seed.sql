-- The areas of the most recently fetched payload that passes the four area checks.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, fetched_at, areas FROM area_payloads),
a AS (SELECT payload_id, x.id AS area_id, x.name AS name, x.flag AS flag, x.parentArea AS location
      FROM (SELECT payload_id, unnest(areas) AS x FROM p)),
bad AS (SELECT payload_id FROM a GROUP BY payload_id
        HAVING count_if(area_id IS NULL) > 0 OR count_if(name IS NULL) > 0
            OR count(area_id) > count(DISTINCT area_id) OR count(name) > count(DISTINCT name)),
chosen AS (SELECT payload_id FROM p WHERE payload_id NOT IN (SELECT payload_id FROM bad)
           ORDER BY fetched_at DESC, payload_id DESC LIMIT 1)
SELECT area_id, name, flag, location FROM a WHERE payload_id IN (SELECT payload_id FROM chosen)
