-- Gap sessions of eligible (imei, activity) groups with their window count.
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
SELECT s.imei, s.activity, s.session_start, s.session_end, CAST(s.n_samples AS INTEGER) AS n_samples,
       CAST(CASE WHEN g.n_jumps > 0 THEN floor((s.session_end - s.session_start) / 5000.0 + 0.5) ELSE floor((s.session_end - s.session_start) / 5000.0) END AS INTEGER) AS n_windows
FROM sessions s JOIN groups g USING (imei, activity)
WHERE g.n > 100
