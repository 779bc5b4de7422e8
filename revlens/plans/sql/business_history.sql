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
pb AS (
  SELECT file, line_no, batch, f[1] AS business_id, f[2] AS full_address, f[3] AS categories,
         CASE WHEN len(f) > 3 AND regexp_replace(array_to_string(f[4:], '::'), '(::)+$', '') <> ''
              THEN regexp_replace(array_to_string(f[4:], '::'), '(::)+$', '') END AS extra
  FROM judged WHERE kind = 'business' AND reason IS NULL),
records AS (
  SELECT business_id, full_address, categories, extra, 0 AS batch, '' AS file, line_no FROM business WHERE business_id <> ''
  UNION ALL
  SELECT business_id, full_address, categories, extra, batch, file, line_no FROM pb),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(full_address) OVER w AS address_before, lag(categories) OVER w AS categories_before, lag(extra) OVER w AS extra_before
  FROM records WINDOW w AS (PARTITION BY business_id ORDER BY batch, file, line_no)),
starts AS (
  SELECT * FROM compared
  WHERE place = 1 OR full_address IS DISTINCT FROM address_before OR categories IS DISTINCT FROM categories_before OR extra IS DISTINCT FROM extra_before)
SELECT business_id, row_number() OVER v AS version, full_address, categories, extra, batch AS from_batch, lead(batch) OVER v AS to_batch
FROM starts WINDOW v AS (PARTITION BY business_id ORDER BY place)
