"""Reference SQL (DuckDB dialect) for scans and lookups of the stored tables."""

BUSIEST_DEVICE = "(SELECT imei FROM sample_store GROUP BY imei ORDER BY count(*) DESC, imei LIMIT 1)"

SAMPLE_COLUMNS = "imei, height, weight, age, gender, activity, timestamp, x, y, z"

FEATURE_COLUMNS = ("imei, height, weight, age, gender, activity, mean_x, mean_y, mean_z, variance_x, variance_y, "
                   "variance_z, avg_abs_diff_x, avg_abs_diff_y, avg_abs_diff_z, resultant, avg_time_peak, "
                   "timestamp_start, timestamp_stop")

FEATURE_ARRAY = ("[mean_x, mean_y, mean_z, variance_x, variance_y, variance_z, avg_abs_diff_x, avg_abs_diff_y, "
                 "avg_abs_diff_z, resultant, avg_time_peak]")

SCAN_SAMPLES = "SELECT imei, activity, timestamp, x, y, z FROM sample_store"

SCAN_TRAINING_FEATURES = ("SELECT activity, mean_x, mean_y, mean_z, variance_x, variance_y, variance_z, "
                          "avg_abs_diff_x, avg_abs_diff_y, avg_abs_diff_z, resultant, avg_time_peak FROM feature_store")

SAMPLES_IS_EMPTY = "SELECT count(*) = 0 AS is_empty FROM sample_store"

SAMPLES_BY_DEVICE = f"SELECT {SAMPLE_COLUMNS} FROM sample_store WHERE imei = {BUSIEST_DEVICE}"

FEATURES_BY_DEVICE = (f"SELECT {FEATURE_COLUMNS} FROM feature_store WHERE imei = "
                      "(SELECT imei FROM feature_store GROUP BY imei ORDER BY count(*) DESC, imei LIMIT 1)")

SAMPLES_IN_RANGE = f"""
WITH d AS (SELECT imei, min(timestamp) + 60000 AS lo FROM sample_store WHERE imei = {BUSIEST_DEVICE} GROUP BY imei)
SELECT {SAMPLE_COLUMNS} FROM sample_store s JOIN d USING (imei)
WHERE s.timestamp >= d.lo AND s.timestamp < d.lo + 3600000
"""

ACTIVITY_TIMESTAMPS = f"""
WITH d AS (SELECT {BUSIEST_DEVICE} AS imei),
a AS (SELECT activity FROM sample_store WHERE imei = (SELECT imei FROM d)
      GROUP BY activity ORDER BY count(*) DESC, activity LIMIT 1)
SELECT timestamp, row_number() OVER (ORDER BY timestamp) AS seq
FROM sample_store WHERE imei = (SELECT imei FROM d) AND activity = (SELECT activity FROM a)
"""

TIME_ORDERED_SAMPLES = ("SELECT imei, timestamp, row_number() OVER (PARTITION BY imei ORDER BY timestamp) AS seq "
                        "FROM sample_store")

DISTINCT_DEVICES_ACTIVITIES = """
SELECT DISTINCT 'imei' AS kind, imei AS value FROM sample_store
UNION ALL
SELECT DISTINCT 'activity' AS kind, CAST(activity AS BIGINT) AS value FROM sample_store
"""

ELIGIBLE_GROUPS = "SELECT imei, activity, count(*) AS n_samples FROM sample_store GROUP BY imei, activity HAVING count(*) > 100"

TIME_BOUNDS = ("SELECT imei, activity, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS n_samples "
               "FROM sample_store GROUP BY imei, activity")

LABELED_POINTS = (f"SELECT imei, timestamp_start, timestamp_stop, CAST(activity AS DOUBLE) AS label, "
                  f"{FEATURE_ARRAY} AS features FROM feature_store")
