WITH pieces AS (
  SELECT file, line_no, line, split_part(file, '/', 1) AS kind,
         TRY_CAST(regexp_extract(file, 'batch-([0-9]+)', 1) AS INTEGER) AS batch,
         string_split(regexp_replace(line, '\r$', ''), '::') AS f
  FROM feed_lines),
counted AS (
  SELECT *, coalesce(list_max(list_transform(f, lambda x, i: CASE WHEN x = '' THEN 0 ELSE i END)), 0) AS n FROM pieces),
judged AS (
  SELECT *,
    CASE WHEN n = 0 THEN 'blank'
         WHEN (kind = 'business' AND n < 3) OR (kind = 'review' AND n < 4) THEN 'too_few_fields'
         WHEN f[1] = '' OR (kind = 'review' AND (f[2] = '' OR f[3] = '')) THEN 'missing_id'
         WHEN kind = 'review' AND (CASE WHEN regexp_full_match(trim(f[4], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(f[4], ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(f[4], ' ' || chr(9) || chr(13)) AS DOUBLE) END) IS NULL THEN 'bad_rating' END AS reason
  FROM counted),
records AS (
  SELECT DISTINCT user_id, name, url, 'table' AS source, 0 AS batch, '' AS file, 0 AS line_no FROM reviewers
  UNION ALL
  SELECT f[1], CASE WHEN n >= 2 THEN f[2] END, CASE WHEN n >= 3 THEN f[3] END, 'feed', batch, file, line_no
  FROM judged WHERE kind = 'user' AND reason IS NULL)
SELECT user_id, name, url, source FROM records
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch DESC, file DESC, line_no DESC) = 1
