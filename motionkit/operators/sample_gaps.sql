-- Each stored sample with the previous sample of its (imei, activity) group.
SELECT imei, activity, prev_ts, timestamp, timestamp - prev_ts AS gap_ms
FROM (
  SELECT imei, activity, timestamp,
         lag(timestamp) OVER (PARTITION BY imei, activity ORDER BY timestamp) AS prev_ts
  FROM sample_store
) t
WHERE prev_ts IS NOT NULL
