-- One calendar row per distinct kickoff instant; weeks start on Sunday (%U).
WITH k AS (
  SELECT DISTINCT timezone('UTC', m.utcDate) AS ts
  FROM (SELECT unnest(matches) AS m FROM match_envelopes)
  WHERE m.utcDate IS NOT NULL
)
SELECT CAST(strftime(ts, '%Y%m%d%H%M%S') AS BIGINT) AS datetime_id,
       ts AS utc_timestamp,
       CAST(ts AS DATE) AS utc_date,
       strftime(ts, '%H:%M:%S') AS utc_time,
       CAST(year(ts) AS BIGINT) AS year,
       CAST(quarter(ts) AS BIGINT) AS quarter,
       CAST(month(ts) AS BIGINT) AS month,
       CAST(day(ts) AS BIGINT) AS day,
       CAST(strftime(ts, '%U') AS BIGINT) AS week,
       CAST(dayofweek(ts) + 1 AS BIGINT) AS weekday,
       strftime(ts, '%A') AS weekday_name,
       CAST(hour(ts) AS BIGINT) AS hours,
       CAST(minute(ts) AS BIGINT) AS minutes,
       CAST(second(ts) AS BIGINT) AS seconds
FROM k
