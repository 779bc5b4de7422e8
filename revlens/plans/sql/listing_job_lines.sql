WITH pieces AS (
  SELECT file, line_no, split_part(file, '/', 1) AS kind, TRY_CAST(regexp_extract(file, 'batch-([0-9]+)', 1) AS INTEGER) AS batch,
         regexp_replace(line, '\r$', '') AS record, string_split(regexp_replace(line, '\r$', ''), '::') AS f
  FROM feed_lines),
counted AS (
  SELECT *, coalesce(list_max(list_transform(f, lambda x, i: CASE WHEN x = '' THEN 0 ELSE i END)), 0) AS n FROM pieces),
places AS (
  SELECT batch, file, line_no, record, CASE WHEN n > 0 THEN f[1] ELSE '' END AS business_id,
         CASE WHEN n > 1 THEN f[2] END AS full_address, CASE WHEN n > 2 THEN f[3] END AS categories
  FROM counted WHERE kind = 'business'),
rated AS (
  SELECT user_id, business_id, stars, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating
  FROM (SELECT CASE WHEN n > 1 THEN f[2] END AS user_id, CASE WHEN n > 2 THEN f[3] END AS business_id, CASE WHEN n > 3 THEN f[4] END AS stars
        FROM counted WHERE kind = 'review')),
top AS (
  SELECT business_id, CAST(CAST(avg(rating) AS FLOAT) AS VARCHAR) AS average FROM rated
  WHERE business_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY business_id ORDER BY avg(rating) DESC, business_id LIMIT 10),
latest AS (
  SELECT business_id, full_address FROM places WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY batch DESC, file DESC, line_no DESC) = 1),
cats AS (
  SELECT DISTINCT unnest(CASE WHEN length(categories) >= 6 THEN list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda t: t <> '') END) AS category
  FROM places WHERE contains(full_address, 'Palo Alto'))
SELECT 'categories_in_place' AS job, category || chr(9) AS line FROM cats
UNION ALL SELECT 'top_rated_businesses', business_id || chr(9) || average FROM top
UNION ALL SELECT DISTINCT 'top_rated_business_details', record || chr(9) || average FROM places JOIN top USING (business_id)
UNION ALL SELECT 'ratings_in_place', coalesce(user_id, '') || chr(9) || stars FROM rated JOIN latest USING (business_id)
  WHERE contains(full_address, 'Stanford') AND stars IS NOT NULL
