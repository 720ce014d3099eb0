-- The four area checks of every distinct payload.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, areas FROM area_payloads),
a AS (SELECT payload_id, x.id AS area_id, x.name AS name FROM (SELECT payload_id, unnest(areas) AS x FROM p)),
c AS (
  SELECT p.payload_id,
         (SELECT count(*) FROM a WHERE a.payload_id = p.payload_id AND a.area_id IS NULL) AS null_id,
         (SELECT count(*) FROM a WHERE a.payload_id = p.payload_id AND a.name IS NULL) AS null_name,
         (SELECT count(*) FROM (SELECT area_id FROM a WHERE a.payload_id = p.payload_id AND area_id IS NOT NULL
                                GROUP BY area_id HAVING count(*) > 1)) AS dup_id,
         (SELECT count(*) FROM (SELECT name FROM a WHERE a.payload_id = p.payload_id AND name IS NOT NULL
                                GROUP BY name HAVING count(*) > 1)) AS dup_name
  FROM p
)
SELECT payload_id, 'area_id' AS column_name, 'not_null' AS check_name, null_id AS failures FROM c
UNION ALL SELECT payload_id, 'area_id', 'unique', dup_id FROM c
UNION ALL SELECT payload_id, 'name', 'not_null', null_name FROM c
UNION ALL SELECT payload_id, 'name', 'unique', dup_name FROM c
