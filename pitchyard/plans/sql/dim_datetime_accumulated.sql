-- Calendar accumulated run by run: each key keeps the earliest instant of the first run that reported it.
WITH k AS (
  SELECT DISTINCT run_ts, timezone('UTC', m.utcDate) AS ts
  FROM (SELECT run_ts, unnest(matches) AS m FROM match_envelopes) WHERE m.utcDate IS NOT NULL
), c AS (SELECT run_ts, ts, CAST(strftime(ts, '%Y%m%d%H%M%S') AS BIGINT) AS id FROM k),
f AS (SELECT id, min(run_ts) AS r FROM c GROUP BY id),
p AS (SELECT c.id, min(c.ts) AS ts FROM c JOIN f ON c.id = f.id AND c.run_ts = f.r GROUP BY c.id)
SELECT id AS datetime_id, ts AS utc_timestamp, CAST(ts AS DATE) AS utc_date, strftime(ts, '%H:%M:%S') AS utc_time,
       CAST(year(ts) AS BIGINT) AS year, CAST(quarter(ts) AS BIGINT) AS quarter, CAST(month(ts) AS BIGINT) AS month,
       CAST(day(ts) AS BIGINT) AS day, CAST(strftime(ts, '%U') AS BIGINT) AS week,
       CAST(dayofweek(ts) + 1 AS BIGINT) AS weekday, strftime(ts, '%A') AS weekday_name,
       CAST(hour(ts) AS BIGINT) AS hours, CAST(minute(ts) AS BIGINT) AS minutes, CAST(second(ts) AS BIGINT) AS seconds
FROM p
