WITH rated AS (
  SELECT review_id, user_id, business_id, stars, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating FROM review)
SELECT user_id, count(*) AS reviews,
       count(CASE WHEN business_id IS NOT NULL THEN rating END) AS rated,
       avg(CASE WHEN business_id IS NOT NULL THEN rating END) AS avg_rating,
       count(DISTINCT business_id) AS businesses
FROM rated WHERE user_id IS NOT NULL GROUP BY user_id
