-- Per (imei, activity): counts, time bounds, jumps, sessions, windows and eligibility.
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
)
, counted AS (
  SELECT s.*, g.n, g.n_jumps,
         CASE WHEN g.n_jumps > 0 THEN floor((s.session_end - s.session_start) / 5000.0 + 0.5) ELSE floor((s.session_end - s.session_start) / 5000.0) END AS n_windows
  FROM sessions s JOIN groups g USING (imei, activity)
)
SELECT imei, activity, max(n) AS n_samples, min(session_start) AS first_ts, max(session_end) AS last_ts,
       CAST(max(n_jumps) AS BIGINT) AS n_jumps, CAST(max(n_jumps) + 1 AS BIGINT) AS n_sessions,
       CAST(sum(n_windows) AS BIGINT) AS n_windows, max(n) > 100 AS eligible
FROM counted GROUP BY imei, activity
