"""Reference SQL (DuckDB dialect) for the upload outcome report and the feature drift report.

DuckDB's JSON reader is lenient where Spark's is strict (it takes bare NaN and
Infinity tokens and trailing commas), so the outcome SQL names those texts
malformed by pattern before looking at the parsed value.
"""

UPLOAD_OUTCOME_REPORT = r"""
WITH bodies AS (
  SELECT upload_id, endpoint, received_at, body, CAST(strlen(body) AS BIGINT) AS n_bytes,
         NOT json_valid(body)
           OR regexp_matches(body, '[:\[,][ \t\r\n]*[-+]?(NaN|Infinity)')
           OR regexp_matches(body, ',[ \t\r\n]*[\]\}]') AS malformed
  FROM upload_bodies
), shaped AS (
  SELECT *, NOT malformed AND json_type(body) = 'ARRAY'
            AND regexp_matches(body, '^[ \t\r\n]*\[') AND regexp_matches(body, '\][ \t\r\n]*$') AS is_array
  FROM bodies
), elements AS (
  SELECT upload_id, unnest(json_extract(body, '$[*]')) AS e FROM shaped WHERE is_array
), checked AS (
  SELECT upload_id,
         json_type(e) <> 'OBJECT' AS not_object,
         NOT (coalesce(json_type(e, '$.imei') IN ('NULL', 'BIGINT') OR (json_type(e, '$.imei') = 'UBIGINT' AND try_cast(json_extract_string(e, '$.imei') AS BIGINT) IS NOT NULL), true)
              AND coalesce(json_type(e, '$.timestamp') IN ('NULL', 'BIGINT') OR (json_type(e, '$.timestamp') = 'UBIGINT' AND try_cast(json_extract_string(e, '$.timestamp') AS BIGINT) IS NOT NULL), true)
              AND coalesce(json_type(e, '$.height') IN ('NULL', 'BIGINT') OR (json_type(e, '$.height') = 'UBIGINT' AND try_cast(json_extract_string(e, '$.height') AS BIGINT) IS NOT NULL), true)
              AND coalesce(json_type(e, '$.weight') IN ('NULL', 'BIGINT') OR (json_type(e, '$.weight') = 'UBIGINT' AND try_cast(json_extract_string(e, '$.weight') AS BIGINT) IS NOT NULL), true)
              AND coalesce(json_type(e, '$.age') IN ('NULL', 'BIGINT') OR (json_type(e, '$.age') = 'UBIGINT' AND try_cast(json_extract_string(e, '$.age') AS BIGINT) IS NOT NULL), true)
              AND coalesce(json_type(e, '$.gender') IN ('NULL', 'BIGINT') OR (json_type(e, '$.gender') = 'UBIGINT' AND try_cast(json_extract_string(e, '$.gender') AS BIGINT) IS NOT NULL), true)
              AND coalesce(json_type(e, '$.activity') IN ('NULL', 'BIGINT') OR (json_type(e, '$.activity') = 'UBIGINT' AND try_cast(json_extract_string(e, '$.activity') AS BIGINT) IS NOT NULL), true)
              AND coalesce(json_type(e, '$.x') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)
              AND coalesce(json_type(e, '$.y') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)
              AND coalesce(json_type(e, '$.z') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)) AS wrong_type,
         NOT (coalesce(json_type(e, '$.height') = 'NULL' OR try_cast(json_extract_string(e, '$.height') AS INTEGER) IS NOT NULL, true)
              AND coalesce(json_type(e, '$.weight') = 'NULL' OR try_cast(json_extract_string(e, '$.weight') AS INTEGER) IS NOT NULL, true)
              AND coalesce(json_type(e, '$.age') = 'NULL' OR try_cast(json_extract_string(e, '$.age') AS INTEGER) IS NOT NULL, true)
              AND coalesce(json_type(e, '$.gender') = 'NULL' OR try_cast(json_extract_string(e, '$.gender') AS INTEGER) IS NOT NULL, true)
              AND coalesce(json_type(e, '$.activity') = 'NULL' OR try_cast(json_extract_string(e, '$.activity') AS INTEGER) IS NOT NULL, true)
              AND coalesce(json_type(e, '$.x') = 'NULL' OR isfinite(try_cast(json_extract_string(e, '$.x') AS DOUBLE)), true)
              AND coalesce(json_type(e, '$.y') = 'NULL' OR isfinite(try_cast(json_extract_string(e, '$.y') AS DOUBLE)), true)
              AND coalesce(json_type(e, '$.z') = 'NULL' OR isfinite(try_cast(json_extract_string(e, '$.z') AS DOUBLE)), true)) AS out_of_range
  FROM elements
), per_upload AS (
  SELECT upload_id, bool_or(not_object) AS any_not_object, bool_or(wrong_type) AS any_wrong_type,
         bool_or(out_of_range) AS any_out_of_range
  FROM checked GROUP BY upload_id
), outcomes AS (
  SELECT s.endpoint, s.n_bytes,
         DATE '1970-01-01' + CAST(floor(epoch_us(s.received_at) / 86400000000) AS INTEGER) AS day,
         CASE WHEN s.is_array AND json_array_length(s.body) = 0 THEN 'empty'
              WHEN s.malformed THEN 'malformed'
              WHEN NOT s.is_array THEN 'not_array'
              WHEN p.any_not_object THEN 'not_object'
              WHEN p.any_wrong_type THEN 'wrong_type'
              WHEN p.any_out_of_range THEN 'out_of_range'
              ELSE 'ok' END AS outcome
  FROM shaped s LEFT JOIN per_upload p ON p.upload_id = s.upload_id
), counts AS (
  SELECT day, endpoint, outcome, count(*) AS n_uploads, CAST(sum(n_bytes) AS BIGINT) AS n_bytes
  FROM outcomes GROUP BY day, endpoint, outcome
)
SELECT day, endpoint, outcome, n_uploads, n_bytes,
       n_uploads / sum(n_uploads) OVER (PARTITION BY day, endpoint) AS share
FROM counts
"""

DEVICE_FEATURE_DRIFT = """
WITH daily AS (
  SELECT imei, activity,
         DATE '1970-01-01' + CAST(floor(timestamp_start / 86400000) AS INTEGER) AS day,
         count(*) AS n_windows,
         avg(mean_x) AS day_mean_x, avg(mean_y) AS day_mean_y, avg(mean_z) AS day_mean_z,
         avg(resultant) AS day_resultant, avg(avg_time_peak) AS day_avg_time_peak
  FROM feature_store
  GROUP BY 1, 2, 3
)
SELECT imei, activity, day, n_windows,
       day_mean_x, day_mean_y, day_mean_z, day_resultant, day_avg_time_peak,
       lag(day) OVER w AS prev_day,
       CAST(day - lag(day) OVER w AS INTEGER) AS days_since_prev,
       day_mean_x - lag(day_mean_x) OVER w AS delta_mean_x,
       day_mean_y - lag(day_mean_y) OVER w AS delta_mean_y,
       day_mean_z - lag(day_mean_z) OVER w AS delta_mean_z,
       day_resultant - lag(day_resultant) OVER w AS delta_resultant,
       day_avg_time_peak - lag(day_avg_time_peak) OVER w AS delta_avg_time_peak
FROM daily
WINDOW w AS (PARTITION BY imei, activity ORDER BY day)
"""
