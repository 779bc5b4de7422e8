WITH rated AS (
  SELECT review_id, user_id, business_id, stars, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating FROM review),
counted AS (SELECT * FROM rated WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rating IS NOT NULL),
means AS (SELECT business_id, avg(rating) AS m FROM counted GROUP BY business_id)
SELECT user_id, count(*) AS rated, avg(rating - m) AS bias FROM counted JOIN means USING (business_id) GROUP BY user_id
