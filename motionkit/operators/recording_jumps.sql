-- Gaps over 400 ms between consecutive samples of one (imei, activity) group.
SELECT imei, activity, prev_ts AS earlier, timestamp AS later, timestamp - prev_ts AS gap_ms
FROM (
  SELECT imei, activity, timestamp,
         lag(timestamp) OVER (PARTITION BY imei, activity ORDER BY timestamp) AS prev_ts
  FROM sample_store
) t
WHERE timestamp - prev_ts > 400
