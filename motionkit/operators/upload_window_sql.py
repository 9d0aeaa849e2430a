"""Reference SQL (DuckDB dialect) for upload windows and their features.

Builds on :data:`motionkit.sources.upload_sql.DECODED_UPLOADS`; tests compare
each constant with the Spark implementation.
"""

from motionkit.sources.upload_sql import DECODED_UPLOADS

# Elements of ok uploads inside a kept window, with the window-wide statistics.
WINDOWED_ELEMENTS = DECODED_UPLOADS + """
, bounds AS (
  SELECT upload_id, min(timestamp) AS t0, max(timestamp) AS tmax FROM elements GROUP BY upload_id
), heads AS (
  SELECT upload_id, imei, height, weight, age, gender, activity, timestamp AS first_ts FROM elements WHERE pos = 0
), kept AS (
  SELECT e.*, b.t0 + 5000 * ((e.timestamp - b.t0) // 5000) AS window_start
  FROM elements e JOIN bounds b USING (upload_id)
  WHERE b.t0 + 5000 * ((e.timestamp - b.t0) // 5000) < b.tmax - 2500
), stats AS (
  SELECT *, avg(x::DOUBLE) OVER k AS mx, avg(y::DOUBLE) OVER k AS my, avg(z::DOUBLE) OVER k AS mz,
         0.9 * max(y::DOUBLE) OVER k AS threshold
  FROM kept WINDOW k AS (PARTITION BY upload_id, window_start)
), features AS (
  SELECT upload_id, window_start, window_start + 5000 AS window_end, CAST(count(*) AS INTEGER) AS n_samples,
         avg(x::DOUBLE) AS mean_x, avg(y::DOUBLE) AS mean_y, avg(z::DOUBLE) AS mean_z,
         coalesce(var_samp(x::DOUBLE), 0) AS variance_x, coalesce(var_samp(y::DOUBLE), 0) AS variance_y,
         coalesce(var_samp(z::DOUBLE), 0) AS variance_z,
         avg(abs(x::DOUBLE - mx)) AS avg_abs_diff_x, avg(abs(y::DOUBLE - my)) AS avg_abs_diff_y,
         avg(abs(z::DOUBLE - mz)) AS avg_abs_diff_z,
         avg(sqrt(x::DOUBLE * x::DOUBLE + y::DOUBLE * y::DOUBLE + z::DOUBLE * z::DOUBLE)) AS resultant,
         coalesce((max(CASE WHEN trunc(x::DOUBLE) > threshold THEN timestamp END)
                   - min(CASE WHEN trunc(x::DOUBLE) > threshold THEN timestamp END))
                  / nullif(count(DISTINCT CASE WHEN trunc(x::DOUBLE) > threshold THEN timestamp END) - 1, 0), 0)
           AS avg_time_peak,
         CAST(count(CASE WHEN trunc(x::DOUBLE) > threshold THEN 1 END) AS INTEGER) AS n_peaks,
         coalesce((max(CASE WHEN y::DOUBLE > threshold THEN timestamp END)
                   - min(CASE WHEN y::DOUBLE > threshold THEN timestamp END))
                  / nullif(count(DISTINCT CASE WHEN y::DOUBLE > threshold THEN timestamp END) - 1, 0), 0)
           AS avg_time_peak_y,
         CAST(count(CASE WHEN y::DOUBLE > threshold THEN 1 END) AS INTEGER) AS n_peaks_y
  FROM stats GROUP BY upload_id, window_start
), stamped AS (
  SELECT f.*, h.imei, h.height, h.weight, h.age, h.gender, h.activity,
         h.first_ts + 5000 * (row_number() OVER (PARTITION BY f.upload_id ORDER BY f.window_start) - 1) AS timestamp_start
  FROM features f JOIN heads h USING (upload_id)
)"""

UPLOAD_WINDOWS = WINDOWED_ELEMENTS + """
SELECT upload_id, window_start, window_end, n_samples FROM features
"""

WINDOW_FEATURES = WINDOWED_ELEMENTS + """
SELECT upload_id, window_start, window_end, n_samples, mean_x, mean_y, mean_z, variance_x, variance_y, variance_z,
       avg_abs_diff_x, avg_abs_diff_y, avg_abs_diff_z, resultant, avg_time_peak
FROM features
"""

AXIS_MEAN = WINDOWED_ELEMENTS + "\nSELECT upload_id, window_start, mean_x, mean_y, mean_z FROM features\n"

AXIS_VARIANCE = WINDOWED_ELEMENTS + "\nSELECT upload_id, window_start, variance_x, variance_y, variance_z FROM features\n"

AXIS_AVG_ABS_DIFF = WINDOWED_ELEMENTS + (
    "\nSELECT upload_id, window_start, avg_abs_diff_x, avg_abs_diff_y, avg_abs_diff_z FROM features\n")

RESULTANT = WINDOWED_ELEMENTS + "\nSELECT upload_id, window_start, resultant FROM features\n"

AVG_TIME_BETWEEN_PEAKS = WINDOWED_ELEMENTS + "\nSELECT upload_id, window_start, n_peaks, avg_time_peak FROM features\n"

PEAK_TIME_Y_SIGNAL = WINDOWED_ELEMENTS + (
    "\nSELECT upload_id, window_start, n_peaks_y AS n_peaks, avg_time_peak_y AS avg_time_peak FROM features\n")

PEAK_SAMPLES = WINDOWED_ELEMENTS + """
SELECT upload_id, window_start, pos, timestamp, x, y, threshold FROM stats WHERE trunc(x::DOUBLE) > threshold
"""

FEATURE_TIMESTAMPS = WINDOWED_ELEMENTS + """
SELECT upload_id, window_start, timestamp_start, timestamp_start + 5000 AS timestamp_stop FROM stamped
"""

ATTACH_UPLOAD_PROFILE = WINDOWED_ELEMENTS + """
SELECT upload_id, window_start, imei, height, weight, age, gender, activity FROM stamped
"""

UPLOAD_FEATURES = WINDOWED_ELEMENTS + """
SELECT s.upload_id, s.window_start, s.imei, s.height, s.weight, s.age, s.gender, s.activity,
       s.mean_x, s.mean_y, s.mean_z, s.variance_x, s.variance_y, s.variance_z,
       s.avg_abs_diff_x, s.avg_abs_diff_y, s.avg_abs_diff_z, s.resultant, s.avg_time_peak,
       s.timestamp_start, s.timestamp_start + 5000 AS timestamp_stop
FROM stamped s JOIN statuses u USING (upload_id)
WHERE u.endpoint = 'data'
"""
