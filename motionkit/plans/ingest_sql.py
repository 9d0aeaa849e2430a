"""Reference SQL (DuckDB dialect) for the storage job's first-write-wins results."""

from motionkit.operators.upload_window_sql import WINDOWED_ELEMENTS
from motionkit.sources.upload_sql import DECODED_UPLOADS

FEATURE_OUTPUT = ("imei, height, weight, age, gender, activity, mean_x, mean_y, mean_z, variance_x, variance_y, "
                  "variance_z, avg_abs_diff_x, avg_abs_diff_y, avg_abs_diff_z, resultant, avg_time_peak, "
                  "timestamp_start, timestamp_stop")

SAMPLE_OUTPUT = "imei, height, weight, age, gender, activity, timestamp, x, y, z"

# Feature rows of labelled uploads, and for each key the row of the first upload in arrival order.
FIRST_UPLOAD_FEATURES = WINDOWED_ELEMENTS + """
, data_features AS (
  SELECT s.*, s.timestamp_start + 5000 AS timestamp_stop, u.received_at
  FROM stamped s JOIN statuses u USING (upload_id)
  WHERE u.endpoint = 'data'
), first_features AS (
  SELECT * FROM data_features
  QUALIFY row_number() OVER (PARTITION BY imei, timestamp_start, timestamp_stop ORDER BY received_at, upload_id) = 1
)"""

REBUILD_TABLES_FROM_UPLOADS = FIRST_UPLOAD_FEATURES + f"""
SELECT {FEATURE_OUTPUT} FROM first_features
"""

# Elements of labelled uploads, and for each key the first element in arrival order.
FIRST_ELEMENTS = DECODED_UPLOADS + """
, data_elements AS (
  SELECT * FROM elements WHERE endpoint = 'data'
), first_elements AS (
  SELECT * FROM data_elements
  QUALIFY row_number() OVER (PARTITION BY imei, timestamp ORDER BY received_at, upload_id, pos) = 1
)"""

UPLOAD_DUPLICATE_REPORT = FIRST_ELEMENTS + """
, tagged AS (
  SELECT d.upload_id,
         CASE WHEN EXISTS (SELECT 1 FROM sample_store s WHERE s.imei = d.imei AND s.timestamp = d.timestamp)
                   THEN 'stored'
              WHEN EXISTS (SELECT 1 FROM first_elements f WHERE f.upload_id = d.upload_id AND f.pos = d.pos)
                   THEN 'new'
              ELSE 'repeat' END AS kind
  FROM data_elements d
)
SELECT upload_id, CAST(count(*) AS INTEGER) AS n_samples,
       CAST(count(*) FILTER (WHERE kind = 'new') AS INTEGER) AS n_new,
       CAST(count(*) FILTER (WHERE kind = 'stored') AS INTEGER) AS n_stored,
       CAST(count(*) FILTER (WHERE kind = 'repeat') AS INTEGER) AS n_repeat
FROM tagged GROUP BY upload_id
"""
