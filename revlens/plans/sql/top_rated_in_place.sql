WITH latest AS (
  SELECT business_id, full_address, categories, extra, line_no FROM business
  WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
rated AS (
  SELECT review_id, user_id, business_id, stars, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating FROM review)
SELECT l.business_id, l.full_address, avg(r.rating) AS avg_rating, count(r.rating) AS review_count
FROM latest l JOIN rated r USING (business_id)
WHERE contains(l.full_address, 'Palo Alto') AND r.rating IS NOT NULL
GROUP BY l.business_id, l.full_address ORDER BY avg_rating DESC, l.business_id LIMIT 10
