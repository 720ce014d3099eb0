-- Integrity of histories built as specified finds nothing: the expected result is empty.
SELECT CAST(NULL AS VARCHAR) AS dimension, CAST(NULL AS BIGINT) AS natural_key,
       CAST(NULL AS VARCHAR) AS violation, CAST(NULL AS BIGINT) AS versions
WHERE false
