WITH counts AS (
  SELECT f.imei, f.timestamp_start, f.timestamp_stop, s.activity AS sample_activity, count(*) AS n
  FROM feature_store f JOIN sample_store s
    ON s.imei = f.imei AND s.timestamp >= f.timestamp_start AND s.timestamp < f.timestamp_stop
  GROUP BY ALL
), usual AS (
  SELECT imei, timestamp_start, timestamp_stop, CAST(sum(n) OVER w AS BIGINT) AS n_samples, sample_activity
  FROM counts
  WINDOW w AS (PARTITION BY imei, timestamp_start, timestamp_stop)
  QUALIFY row_number() OVER (PARTITION BY imei, timestamp_start, timestamp_stop ORDER BY n DESC, sample_activity) = 1
)
SELECT f.imei, f.timestamp_start, f.timestamp_stop, f.activity, coalesce(u.n_samples, 0) AS n_samples, u.sample_activity,
       CASE WHEN u.n_samples IS NULL THEN 'no_samples' WHEN u.sample_activity <> f.activity THEN 'other_activity'
            ELSE 'ok' END AS finding
FROM feature_store f LEFT JOIN usual u USING (imei, timestamp_start, timestamp_stop)
