WITH rated AS (
  SELECT review_id, user_id, business_id, stars, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating FROM review),
top AS (
  SELECT business_id, avg(rating) AS avg_rating FROM rated
  WHERE business_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY business_id ORDER BY avg_rating DESC, business_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, business_id) AS INTEGER) AS position,
       business_id || chr(9) || CAST(CAST(avg_rating AS FLOAT) AS VARCHAR) AS line
FROM top
