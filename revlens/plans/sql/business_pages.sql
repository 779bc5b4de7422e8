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
merged AS (
  SELECT business_id, full_address, categories, extra, source FROM (
    SELECT business_id, full_address, categories, extra, 'table' AS source, 0 AS src, 0 AS batch, '' AS file, line_no FROM business WHERE business_id <> ''
    UNION ALL
    SELECT business_id, full_address, categories, extra, 'feed', 1, batch, file, line_no FROM pb)
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY src DESC, batch DESC, file DESC, line_no DESC) = 1),
pr AS (
  SELECT file, line_no, batch, f[1] AS review_id, f[2] AS user_id, f[3] AS business_id, f[4] AS stars_raw,
         CASE WHEN regexp_full_match(trim(f[4], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(f[4], ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(f[4], ' ' || chr(9) || chr(13)) AS DOUBLE) END AS stars
  FROM judged WHERE kind = 'review' AND reason IS NULL),
appended AS (
  SELECT review_id, user_id, business_id, stars FROM review
  UNION ALL
  SELECT * FROM (SELECT DISTINCT review_id, user_id, business_id, stars_raw AS stars FROM pr
                 EXCEPT SELECT review_id, user_id, business_id, stars FROM review)),
rated AS (
  SELECT business_id, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, count(rating) AS ratings, avg(rating) AS avg_rating
  FROM (SELECT business_id, user_id, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating FROM appended)
  GROUP BY business_id),
tokens AS (
  SELECT *, CASE WHEN length(categories) >= 6 THEN list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda x: x <> '') ELSE [] END AS names
  FROM merged)
SELECT business_id, full_address, list_filter(names, lambda x, i: list_position(names, x) = i) AS categories,
       coalesce(reviews, 0) AS reviews, coalesce(reviewers, 0) AS reviewers, coalesce(ratings, 0) AS ratings, avg_rating
FROM tokens LEFT JOIN rated USING (business_id)
