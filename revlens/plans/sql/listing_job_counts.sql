WITH cats AS (
  SELECT DISTINCT unnest(CASE WHEN length(categories) >= 6 THEN list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda t: t <> '') END) AS category FROM business WHERE contains(full_address, 'Palo Alto')),
rated AS (
  SELECT review_id, user_id, business_id, stars, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating FROM review),
top AS (
  SELECT business_id, avg(rating) AS avg_rating FROM rated
  WHERE business_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY business_id ORDER BY avg_rating DESC, business_id LIMIT 10),
details AS (
  SELECT DISTINCT b.business_id, b.full_address, b.categories, b.extra, CAST(CAST(CAST(t.avg_rating AS FLOAT) AS VARCHAR) AS DOUBLE) AS avg_rating
  FROM business b JOIN top t USING (business_id)),
latest AS (
  SELECT business_id, full_address, categories, extra, line_no FROM business
  WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
ratings AS (
  SELECT r.user_id, r.stars AS rating FROM review r JOIN latest l USING (business_id)
  WHERE contains(l.full_address, 'Stanford') AND r.stars IS NOT NULL)
SELECT 'categories_in_place' AS job, count(*) AS lines FROM cats
UNION ALL SELECT 'top_rated_businesses', count(*) FROM top
UNION ALL SELECT 'top_rated_business_details', count(*) FROM details
UNION ALL SELECT 'ratings_in_place', count(*) FROM ratings
