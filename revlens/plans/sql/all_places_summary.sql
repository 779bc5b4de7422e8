WITH latest AS (
  SELECT business_id, full_address FROM business WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
places AS (
  SELECT DISTINCT regexp_extract(full_address, '(?s)^.*[\p{Ll}0-9](\p{Lu}.*),[^,]*$', 1) AS place FROM latest),
rated AS (
  SELECT business_id, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating FROM review),
located AS (SELECT p.place, l.business_id FROM places p JOIN latest l ON contains(l.full_address, p.place) WHERE p.place <> '')
SELECT x.place, count(DISTINCT x.business_id) AS businesses, count(r.business_id) AS reviews, count(r.rating) AS rated, avg(r.rating) AS avg_rating
FROM located x LEFT JOIN rated r USING (business_id) GROUP BY x.place
