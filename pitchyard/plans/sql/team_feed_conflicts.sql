-- Per run, teams listed by two or more feeds whose columns take more than one value (NULL counts as a value).
WITH t AS (
  SELECT run_ts, regexp_replace(split_part(object_path, '/', -1), '\.json$', '') AS source_name,
         x.id AS team_id, x.area.id AS area_id, x.name AS name, x.crest AS emblem, x.clubColors AS colors,
         x.founded AS foundation_year, x.website AS website,
         nullif(regexp_replace(replace(x.address, 'null', ''),
                               '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS address,
         x.venue AS stadion
  FROM (SELECT run_ts, object_path, unnest(teams) AS x FROM team_envelopes)
), g AS (
  SELECT run_ts, team_id, count(DISTINCT source_name) AS feeds,
         count(DISTINCT address) + max(CASE WHEN address IS NULL THEN 1 ELSE 0 END) AS n_address,
         count(DISTINCT area_id) + max(CASE WHEN area_id IS NULL THEN 1 ELSE 0 END) AS n_area_id,
         count(DISTINCT colors) + max(CASE WHEN colors IS NULL THEN 1 ELSE 0 END) AS n_colors,
         count(DISTINCT emblem) + max(CASE WHEN emblem IS NULL THEN 1 ELSE 0 END) AS n_emblem,
         count(DISTINCT foundation_year) + max(CASE WHEN foundation_year IS NULL THEN 1 ELSE 0 END) AS n_foundation_year,
         count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS n_name,
         count(DISTINCT stadion) + max(CASE WHEN stadion IS NULL THEN 1 ELSE 0 END) AS n_stadion,
         count(DISTINCT website) + max(CASE WHEN website IS NULL THEN 1 ELSE 0 END) AS n_website
  FROM t WHERE team_id IS NOT NULL GROUP BY run_ts, team_id
), d AS (
  SELECT run_ts, team_id, feeds,
         list_filter([CASE WHEN n_address > 1 THEN 'address' END, CASE WHEN n_area_id > 1 THEN 'area_id' END,
                      CASE WHEN n_colors > 1 THEN 'colors' END, CASE WHEN n_emblem > 1 THEN 'emblem' END,
                      CASE WHEN n_foundation_year > 1 THEN 'foundation_year' END, CASE WHEN n_name > 1 THEN 'name' END,
                      CASE WHEN n_stadion > 1 THEN 'stadion' END, CASE WHEN n_website > 1 THEN 'website' END],
                     lambda x: x IS NOT NULL) AS differing
  FROM g WHERE feeds >= 2
)
SELECT timezone('UTC', run_ts) AS run_ts, team_id, feeds, differing FROM d WHERE len(differing) > 0
