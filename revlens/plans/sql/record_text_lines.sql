WITH rated AS (
  SELECT review_id, user_id, business_id, stars, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating FROM review),
top AS (
  SELECT business_id, avg(rating) AS avg_rating FROM rated
  WHERE business_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY business_id ORDER BY avg_rating DESC, business_id LIMIT 10),
details AS (
  SELECT DISTINCT b.business_id, b.full_address, b.categories, b.extra, CAST(CAST(CAST(t.avg_rating AS FLOAT) AS VARCHAR) AS DOUBLE) AS avg_rating
  FROM business b JOIN top t USING (business_id))
SELECT CASE WHEN full_address IS NULL THEN business_id
            WHEN categories IS NULL THEN business_id || '::' || full_address
            WHEN extra IS NULL THEN business_id || '::' || full_address || '::' || categories
            ELSE business_id || '::' || full_address || '::' || categories || '::' || extra END
       || chr(9) || CAST(CAST(avg_rating AS FLOAT) AS VARCHAR) AS line
FROM details
