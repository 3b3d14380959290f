-- Sketch rows whose well-formed UTC timestamp falls on a Saturday or Sunday.
WITH t AS (
  SELECT key_id, word, countrycode, "timestamp", recognized,
         CASE WHEN coalesce(regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC'), false)
              THEN try_strptime(substr("timestamp", 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM sketches
)
SELECT key_id, word, countrycode, "timestamp", recognized,
       CASE isodow(ts) WHEN 6 THEN 'Saturday' ELSE 'Sunday' END AS weekday
FROM t WHERE ts IS NOT NULL AND isodow(ts) IN (6, 7)
