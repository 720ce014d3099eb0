-- Every resource x league x endpoint as a feed path, plus one path per seed resource.
WITH r AS (SELECT DISTINCT value FROM feed_config WHERE list_name = 'resources'),
l AS (SELECT DISTINCT value FROM feed_config WHERE list_name = 'leagues'),
e AS (SELECT DISTINCT value FROM feed_config WHERE list_name = 'endpoints')
SELECT 'feed' AS kind, r.value AS resource, l.value AS league, e.value AS endpoint,
       '/' || r.value || '/' || l.value || '/' || e.value AS path
FROM r, l, e
UNION
SELECT DISTINCT 'seed', value, NULL, NULL, '/' || value FROM feed_config WHERE list_name = 'seed_resources'
