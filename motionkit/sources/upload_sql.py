"""Reference SQL (DuckDB dialect) for upload validation and decoding.

Written independently of the Spark code path, with DuckDB's own JSON functions,
so that tests can compare the two. The constants build on each other: every
query starts from ``DECODED_UPLOADS`` (a WITH clause ending in ``elements``).
"""

# Per upload: the JSON elements of a well-formed array; per element: the decoded,
# zero-filled sample and whether it passes the type and range rules.
DECODED_UPLOADS = r"""
WITH bodies AS (
  SELECT upload_id, endpoint, received_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                   AND regexp_matches(body, '^[ \t\r\n]*\[') AND regexp_matches(body, '\][ \t\r\n]*$')
              THEN json_extract(body, '$[*]') END AS elems
  FROM upload_bodies
), raw_elements AS (
  SELECT upload_id, unnest(elems) AS e, unnest(generate_series(0, len(elems) - 1)) AS pos
  FROM bodies WHERE len(elems) > 0
), typed AS (
  SELECT upload_id, pos, e,
         json_type(e) = 'OBJECT' AS is_object,
         json_type(e, '$.imei') AS t_imei, json_type(e, '$.timestamp') AS t_timestamp,
         json_type(e, '$.height') AS t_height, json_type(e, '$.weight') AS t_weight,
         json_type(e, '$.age') AS t_age, json_type(e, '$.gender') AS t_gender,
         json_type(e, '$.activity') AS t_activity,
         json_type(e, '$.x') AS t_x, json_type(e, '$.y') AS t_y, json_type(e, '$.z') AS t_z
  FROM raw_elements
), checked AS (
  SELECT upload_id, pos, e,
         is_object
         AND coalesce(t_imei IN ('NULL', 'BIGINT', 'UBIGINT'), true)
         AND coalesce(t_timestamp IN ('NULL', 'BIGINT', 'UBIGINT'), true)
         AND coalesce(try_cast(json_extract_string(e, '$.imei') AS BIGINT) IS NOT NULL OR t_imei = 'NULL', true)
         AND coalesce(try_cast(json_extract_string(e, '$.timestamp') AS BIGINT) IS NOT NULL OR t_timestamp = 'NULL', true)
         AND coalesce(t_height IN ('NULL', 'BIGINT', 'UBIGINT') AND (t_height = 'NULL' OR try_cast(json_extract_string(e, '$.height') AS INTEGER) IS NOT NULL), true)
         AND coalesce(t_weight IN ('NULL', 'BIGINT', 'UBIGINT') AND (t_weight = 'NULL' OR try_cast(json_extract_string(e, '$.weight') AS INTEGER) IS NOT NULL), true)
         AND coalesce(t_age IN ('NULL', 'BIGINT', 'UBIGINT') AND (t_age = 'NULL' OR try_cast(json_extract_string(e, '$.age') AS INTEGER) IS NOT NULL), true)
         AND coalesce(t_gender IN ('NULL', 'BIGINT', 'UBIGINT') AND (t_gender = 'NULL' OR try_cast(json_extract_string(e, '$.gender') AS INTEGER) IS NOT NULL), true)
         AND coalesce(t_activity IN ('NULL', 'BIGINT', 'UBIGINT') AND (t_activity = 'NULL' OR try_cast(json_extract_string(e, '$.activity') AS INTEGER) IS NOT NULL), true)
         AND coalesce(t_x IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND (t_x = 'NULL' OR isfinite(try_cast(json_extract_string(e, '$.x') AS DOUBLE))), true)
         AND coalesce(t_y IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND (t_y = 'NULL' OR isfinite(try_cast(json_extract_string(e, '$.y') AS DOUBLE))), true)
         AND coalesce(t_z IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND (t_z = 'NULL' OR isfinite(try_cast(json_extract_string(e, '$.z') AS DOUBLE))), true)
         AS valid
  FROM typed
), statuses AS (
  SELECT b.upload_id, b.endpoint, b.received_at,
         CASE WHEN b.elems IS NULL THEN 'rejected'
              WHEN len(b.elems) = 0 THEN 'empty'
              WHEN (SELECT bool_and(c.valid) FROM checked c WHERE c.upload_id = b.upload_id) THEN 'ok'
              ELSE 'rejected' END AS status,
         coalesce(len(b.elems), 0) AS n_elems
  FROM bodies b
), elements AS (
  SELECT s.upload_id, s.endpoint, s.received_at, CAST(c.pos AS INTEGER) AS pos,
         coalesce(CAST(json_extract_string(c.e, '$.imei') AS BIGINT), 0) AS imei,
         coalesce(CAST(json_extract_string(c.e, '$.height') AS INTEGER), 0) AS height,
         coalesce(CAST(json_extract_string(c.e, '$.weight') AS INTEGER), 0) AS weight,
         coalesce(CAST(json_extract_string(c.e, '$.age') AS INTEGER), 0) AS age,
         coalesce(CAST(json_extract_string(c.e, '$.gender') AS INTEGER), 0) AS gender,
         coalesce(CAST(json_extract_string(c.e, '$.activity') AS INTEGER), 0) AS activity,
         coalesce(CAST(json_extract_string(c.e, '$.timestamp') AS BIGINT), 0) AS timestamp,
         coalesce(CAST(json_extract_string(c.e, '$.x') AS FLOAT), 0) AS x,
         coalesce(CAST(json_extract_string(c.e, '$.y') AS FLOAT), 0) AS y,
         coalesce(CAST(json_extract_string(c.e, '$.z') AS FLOAT), 0) AS z
  FROM statuses s JOIN checked c ON c.upload_id = s.upload_id
  WHERE s.status = 'ok'
)"""

VALIDATE_UPLOADS = DECODED_UPLOADS + """
SELECT upload_id, endpoint, status,
       CAST(CASE WHEN status = 'ok' THEN n_elems ELSE 0 END AS INTEGER) AS n_samples
FROM statuses
"""

READ_UPLOADS = DECODED_UPLOADS + """
SELECT upload_id, endpoint, pos, imei, height, weight, age, gender, activity, timestamp, x, y, z
FROM elements
"""
