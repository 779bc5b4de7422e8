WITH latest AS (
  SELECT business_id, full_address, categories, extra, line_no FROM business
  WHERE business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
rated AS (
  SELECT review_id, user_id, business_id, stars, CASE WHEN regexp_full_match(trim(stars, ' ' || chr(9) || chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE))
     THEN TRY_CAST(trim(stars, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS rating FROM review),
places AS (SELECT * FROM (VALUES ('Palo Alto'), ('Stanford'), ('Menlo Park'), ('Las Vegas')) v(place)),
located AS (SELECT p.place, l.business_id FROM places p JOIN latest l ON contains(l.full_address, p.place))
SELECT p.place,
       (SELECT count(*) FROM located x WHERE x.place = p.place) AS businesses,
       (SELECT count(*) FROM located x JOIN rated r USING (business_id) WHERE x.place = p.place) AS reviews,
       (SELECT count(r.rating) FROM located x JOIN rated r USING (business_id) WHERE x.place = p.place) AS rated,
       (SELECT avg(r.rating) FROM located x JOIN rated r USING (business_id) WHERE x.place = p.place) AS avg_rating
FROM places p
