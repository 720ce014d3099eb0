-- Each request's first five scripted answers under the retry policy: a 429 at attempt n waits 2*2^n s,
-- any other answer decides (200 ok, else error), five 429s give up, a missing answer leaves it incomplete.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
a AS (SELECT run_ts, path, attempt, arg_min(http_status, response_id) AS st, arg_min(body_bytes, response_id) AS bb
      FROM r WHERE attempt < 5 GROUP BY run_ts, path, attempt),
req AS (SELECT DISTINCT run_ts, path FROM r),
s AS (
  SELECT req.run_ts, req.path,
         [a0.st, a1.st, a2.st, a3.st, a4.st] AS sts, [a0.bb, a1.bb, a2.bb, a3.bb, a4.bb] AS bbs
  FROM req
  LEFT JOIN a a0 ON a0.run_ts = req.run_ts AND a0.path = req.path AND a0.attempt = 0
  LEFT JOIN a a1 ON a1.run_ts = req.run_ts AND a1.path = req.path AND a1.attempt = 1
  LEFT JOIN a a2 ON a2.run_ts = req.run_ts AND a2.path = req.path AND a2.attempt = 2
  LEFT JOIN a a3 ON a3.run_ts = req.run_ts AND a3.path = req.path AND a3.attempt = 3
  LEFT JOIN a a4 ON a4.run_ts = req.run_ts AND a4.path = req.path AND a4.attempt = 4
), k AS (
  SELECT *, CASE WHEN sts[1] IS NULL OR sts[1] <> 429 THEN 0
                 WHEN sts[2] IS NULL OR sts[2] <> 429 THEN 1
                 WHEN sts[3] IS NULL OR sts[3] <> 429 THEN 2
                 WHEN sts[4] IS NULL OR sts[4] <> 429 THEN 3
                 WHEN sts[5] IS NULL OR sts[5] <> 429 THEN 4 END AS k
  FROM s
), d AS (SELECT *, CASE WHEN k IS NOT NULL THEN sts[k + 1] END AS sk, CASE WHEN k IS NOT NULL THEN bbs[k + 1] END AS bk FROM k)
SELECT timezone('UTC', run_ts) AS run_ts, path,
       CAST(CASE WHEN k IS NULL THEN 5 WHEN sk IS NULL THEN k ELSE k + 1 END AS INTEGER) AS attempts,
       CAST(CASE WHEN k IS NULL THEN 429 WHEN sk IS NULL THEN (CASE WHEN k = 0 THEN NULL ELSE 429 END) ELSE sk END AS INTEGER)
         AS final_status,
       CASE WHEN k IS NULL THEN 'rate_limited' WHEN sk IS NULL THEN 'incomplete' WHEN sk = 200 THEN 'ok' ELSE 'error' END
         AS outcome,
       CAST(CASE WHEN k IS NULL THEN 62 ELSE 2 * (pow(2, k) - 1) END AS BIGINT) AS wait_seconds,
       CASE WHEN sk = 200 THEN bk END AS body_bytes
FROM d
