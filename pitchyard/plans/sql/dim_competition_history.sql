-- Type-2 competition history after every run: a version starts when name, emblem or area differs from
-- the key's previous usable staged row (NULL-safe); type is not checked.
WITH staged AS (
  SELECT DISTINCT run_ts, competition.id AS competition_id, m.area.id AS area_id,
         competition.name AS name, competition.type AS type, competition.emblem AS emblem
  FROM (SELECT *, unnest(matches) AS m FROM match_envelopes)
), usable AS (
  SELECT * FROM staged WHERE competition_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY run_ts, competition_id) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1
            OR (lag(name) OVER w) IS DISTINCT FROM name OR (lag(emblem) OVER w) IS DISTINCT FROM emblem
            OR (lag(area_id) OVER w) IS DISTINCT FROM area_id AS starts
  FROM usable WINDOW w AS (PARTITION BY competition_id ORDER BY run_ts)
)
SELECT competition_id, area_id, name, type, emblem,
       md5(CAST(competition_id AS VARCHAR) || '|' || strftime(timezone('UTC', run_ts), '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       timezone('UTC', run_ts) AS modified_date, timezone('UTC', run_ts) AS start_date,
       timezone('UTC', lead(run_ts) OVER (PARTITION BY competition_id ORDER BY run_ts)) AS end_date
FROM marked WHERE starts
