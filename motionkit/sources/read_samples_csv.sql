-- Three-axis CSV lines that parse as three finite decimal numbers.
WITH lines AS (
  SELECT path, line_no, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS text
  FROM csv_exports WHERE starts_with(path, 'exports/axis/')
), split AS (
  SELECT path, line_no, text, string_split(text, ',') AS f FROM lines WHERE text <> ''
)
SELECT path, CAST(line_no AS INTEGER) AS line_no,
       CAST(trim(f[1]) AS DOUBLE) AS x, CAST(trim(f[2]) AS DOUBLE) AS y, CAST(trim(f[3]) AS DOUBLE) AS z
FROM split
WHERE len(f) = 3
  AND list_bool_and(list_transform(f, lambda v: regexp_matches(v, '^[ \t]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t]*$')))
  AND isfinite(TRY_CAST(trim(f[1]) AS DOUBLE)) AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE))
  AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE))
