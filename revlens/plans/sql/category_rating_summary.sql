WITH latest AS (
  SELECT business_id, full_address, categories, extra, line_no FROM business
  WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
rated AS (
  SELECT review_id, user_id, business_id, stars, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating FROM review),
cats AS (SELECT DISTINCT business_id, unnest(CASE WHEN length(categories) >= 6 THEN list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda t: t <> '') END) AS category FROM latest),
per_business AS (SELECT business_id, sum(rating) AS s, count(rating) AS c FROM rated WHERE business_id IS NOT NULL AND rating IS NOT NULL GROUP BY business_id)
SELECT category, count(*) AS businesses, coalesce(sum(c), 0) AS reviews, sum(s) / sum(c) AS avg_rating
FROM cats LEFT JOIN per_business USING (business_id) GROUP BY category
