-- Labelled features of session windows from the samples they pair with.
WITH ordered AS (
  SELECT imei, activity, timestamp,
         timestamp - lag(timestamp) OVER (PARTITION BY imei, activity ORDER BY timestamp) AS gap
  FROM sample_store
), numbered AS (
  SELECT *, sum(CASE WHEN gap > 400 THEN 1 ELSE 0 END)
              OVER (PARTITION BY imei, activity ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session_no
  FROM ordered
), sessions AS (
  SELECT imei, activity, session_no, min(timestamp) AS session_start, max(timestamp) AS session_end,
         count(*) AS n_samples
  FROM numbered GROUP BY imei, activity, session_no
), groups AS (
  SELECT imei, activity, count(*) AS n, max(session_no) AS n_jumps FROM numbered GROUP BY imei, activity
), eligible_sessions AS (
SELECT s.imei, s.activity, s.session_start, s.session_end, CAST(s.n_samples AS INTEGER) AS n_samples,
       CAST(CASE WHEN g.n_jumps > 0 THEN floor((s.session_end - s.session_start) / 5000.0 + 0.5) ELSE floor((s.session_end - s.session_start) / 5000.0) END AS INTEGER) AS n_windows
FROM sessions s JOIN groups g USING (imei, activity)
WHERE g.n > 100
), windows AS (
  SELECT imei, activity, session_start, session_end, session_start + 5000 * j AS window_start,
         session_start + 5000 * j + 5000 AS window_end
  FROM eligible_sessions CROSS JOIN LATERAL (SELECT unnest(range(0, n_windows)) AS j) r
), pairs AS (
  SELECT w.imei, w.activity, w.window_start, w.window_end, s.timestamp, s.activity AS sample_activity, s.x, s.y, s.z
  FROM windows w JOIN sample_store s
    ON s.imei = w.imei AND s.timestamp >= w.window_start AND s.timestamp < w.window_end
)
, stats AS (
  SELECT *, avg(x::DOUBLE) OVER k AS mx, avg(y::DOUBLE) OVER k AS my, avg(z::DOUBLE) OVER k AS mz,
         0.9 * max(y::DOUBLE) OVER k AS threshold
  FROM pairs WINDOW k AS (PARTITION BY imei, activity, window_start)
)
SELECT imei, activity, window_start, any_value(window_end) AS window_end, CAST(count(*) AS INTEGER) AS n_samples,
       avg(x::DOUBLE) AS mean_x, avg(y::DOUBLE) AS mean_y, avg(z::DOUBLE) AS mean_z,
       coalesce(var_samp(x::DOUBLE), 0) AS variance_x, coalesce(var_samp(y::DOUBLE), 0) AS variance_y,
       coalesce(var_samp(z::DOUBLE), 0) AS variance_z,
       avg(abs(x::DOUBLE - mx)) AS avg_abs_diff_x, avg(abs(y::DOUBLE - my)) AS avg_abs_diff_y,
       avg(abs(z::DOUBLE - mz)) AS avg_abs_diff_z,
       avg(sqrt(x::DOUBLE * x::DOUBLE + y::DOUBLE * y::DOUBLE + z::DOUBLE * z::DOUBLE)) AS resultant,
       coalesce((max(CASE WHEN trunc(x::DOUBLE) > threshold THEN timestamp END)
                 - min(CASE WHEN trunc(x::DOUBLE) > threshold THEN timestamp END))
                / nullif(count(DISTINCT CASE WHEN trunc(x::DOUBLE) > threshold THEN timestamp END) - 1, 0), 0)
         AS avg_time_peak
FROM stats GROUP BY imei, activity, window_start
